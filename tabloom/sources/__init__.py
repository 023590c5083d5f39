"""Readers and writers: Parquet tables, CSV files, CSV files stored as lines."""
