"""Readers and writers: Parquet tables, CSV staging files and tab-separated dumps."""
