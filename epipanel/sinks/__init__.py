"""Writers: catalog tables, Parquet folders, message topics and search indexes."""
