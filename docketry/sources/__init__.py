"""Readers and writers: Parquet tables, CSV exports, the archive, databases and documents."""
