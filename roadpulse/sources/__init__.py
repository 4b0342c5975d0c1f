"""Report data sources: Parquet tables, text files and streaming input directories."""
