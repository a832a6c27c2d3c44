"""Table-agnostic DataFrame operators used by the retail plans."""
