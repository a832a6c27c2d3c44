"""Column expressions shared by the plans; all are built-in Spark functions."""
