"""Table readers and writers for Parquet folders, databases, CSV, the lake and the warehouse."""
