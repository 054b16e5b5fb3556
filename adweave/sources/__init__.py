"""Feed readers for typed Parquet tables, raw file directories and file archives."""
