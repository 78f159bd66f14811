"""Readers and writers: Parquet tables, JSON review files, the results table."""
