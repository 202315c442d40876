"""Readers and writers: Parquet tables, monthly CSV files, ZIP archives and text reports."""
