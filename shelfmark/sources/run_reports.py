"""Persistent reports of the rows written and skipped by each job run."""

import itertools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.sources import folders

_log = logging.getLogger(__name__)


class RunReport:
    """Report for a new run. Entries are written immediately, so they survive an interruption."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._entries = itertools.count()
        self._folder = f"{folder}/run={1 + len(folders.find(spark, folder, 'run=*'))}"

    def add(self, table_name: str, n_written: int, n_skipped: int) -> None:
        """Record the row counts of one commit."""
        _log.info("%s: %d rows written, %d skipped", table_name, n_written, n_skipped)
        entry_path = f"{self._folder}/{next(self._entries):06d}.json"
        counts = {"n_written": n_written, "n_skipped": n_skipped}
        folders.write_metadata(self._spark, entry_path, table_name=table_name, **counts)


def read_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total ``n_written`` and ``n_skipped`` per ``run`` and ``table_name``."""
    entries = spark.read.json(
        folder, "table_name string, n_written bigint, n_skipped bigint"
    )
    count_cols = ["n_written", "n_skipped"]
    group_cols = [name for name in entries.columns[::-1] if name not in count_cols]
    return entries.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
