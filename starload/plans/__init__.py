"""The retail star expressed with the generic operators."""
