"""Readers and writers: Parquet tables, CSV text and files, the warehouse."""
