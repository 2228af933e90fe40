"""Readers and writers: Parquet tables, CSV exports, trial logs, databases and stored results."""
