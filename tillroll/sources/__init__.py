"""Readers and writers: Parquet tables, headered CSV files and shop uploads."""
