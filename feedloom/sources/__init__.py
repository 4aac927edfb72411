"""Data sources and sinks: URLs, folders, CSV files, Parquet tables and databases."""
