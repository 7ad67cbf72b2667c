"""Structured Streaming queries that incrementally update tables from files, rows and API calls."""
