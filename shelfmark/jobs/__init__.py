"""Runnable jobs: each reads tables from ``data_dir``, applies operators and returns a DataFrame.

Jobs that write tables also accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB queries, which the tests
use as an independent reference implementation.
"""
