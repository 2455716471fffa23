"""Table storage: plain Parquet folders, with small commit files marking the current version."""
