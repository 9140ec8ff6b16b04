"""Reading and writing the sales tables: Parquet, JDBC and report sinks."""
