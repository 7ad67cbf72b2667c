"""Tables that a stream updates incrementally, without a full rewrite per batch."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.plans.ranking import latest_per_key
from shelfmark.session import BATCHES_PER_COMPACTION, get_setting
from shelfmark.sources import folders
from shelfmark.sources.snapshots import get_latest_snapshot_path, write_snapshot

MergeFunction = Callable[[DataFrame], DataFrame]

_CHANGES, _WHOLE = "changes", "whole"


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read Parquet table, stored as per-batch changes that ``merge`` combines.

    ``merge`` must give the same result however earlier batches were merged, and leave a single
    batch unchanged. The table is periodically compacted into a full snapshot to bound read cost.
    Writes are idempotent: replaying a batch replaces it, so a restart creates no duplicates.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: MergeFunction

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Write one batch of changes, compacting if needed. Pass this to ``foreachBatch``."""
        self._write_part(changes, batch_id, _CHANGES)
        if len(self._live_parts(batch_id + 1)) > get_setting(
            self.spark, BATCHES_PER_COMPACTION
        ):
            self._write_part(self.read(before=batch_id + 1), batch_id, _WHOLE)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch id ``before``."""
        parts = self._live_parts(before)
        rows = self._scan(parts)
        columns = rows.drop("batch_id").columns
        return (self.merge(rows) if len(parts) > 1 else rows).select(*columns)

    def read_unmerged(self, before: int | None = None) -> DataFrame:
        """Read stored rows with their ``batch_id``, superseded ones included, without a shuffle."""
        return self._scan(self._live_parts(before))

    def _write_part(self, rows: DataFrame, batch_id: int, kind: str) -> None:
        with_batch_id = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        write_snapshot(with_batch_id, self._part(batch_id, kind))

    def _live_parts(self, before: int | None) -> list[str]:
        """Return the paths of the latest full snapshot and all subsequent changes.

        Paths are looked up by name, newest first, so a batch never lists superseded parts.
        """
        if before is None:
            names = map(posixpath.basename, folders.find(self.spark, self.path, "*-*"))
            before = max((int(name.partition("-")[0]) for name in names), default=0)
        change_paths = []
        for batch_id in reversed(range(before)):
            if snapshot_path := get_latest_snapshot_path(
                self.spark, self._part(batch_id, _WHOLE)
            ):
                return [snapshot_path, *change_paths]
            if change_path := get_latest_snapshot_path(
                self.spark, self._part(batch_id, _CHANGES)
            ):
                change_paths.insert(0, change_path)
        return change_paths

    def _part(self, batch_id: int, kind: str) -> str:
        """Return a part's path, named by the number of batches applied, zero-padded for sorting."""
        return f"{self.path}/{batch_id + 1:012d}-{kind}"

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(*parts)


def make_upsert_merge(*keys: str) -> MergeFunction:
    """Return a merge function for full-row upserts that keeps the latest row per key."""
    return lambda rows: latest_per_key(rows, keys, "batch_id")
