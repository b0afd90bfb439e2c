"""Readers and writers: Parquet tables, CSV feeds, catalog tables and JSON Lines."""
