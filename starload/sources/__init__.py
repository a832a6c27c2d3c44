"""Reading the lake and writing staged copies, warehouse tables and JDBC targets."""
