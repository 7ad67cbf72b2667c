"""Readers and writers: CSV exports, Parquet tables, snapshots and search documents."""
