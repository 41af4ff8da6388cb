"""Readers and writers: text logs, Parquet tables, reports and databases."""
