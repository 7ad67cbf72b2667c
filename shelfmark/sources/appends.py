"""Idempotent, resumable appends to Parquet tables."""

import itertools
import secrets
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfmark.sources import folders


class AppendResult(NamedTuple):
    """Counts of rows written and rows skipped as already present, and the resulting table."""

    written: int
    skipped: int
    table: DataFrame


def build_key_range_filters(rows: DataFrame, key: str, n_ranges: int) -> list[Column]:
    """Build filters that split the rows into roughly equal parts by a non-null column.

    Numeric keys are split by range, so scanning one part skips the files of the others. Other keys
    are split by hash.
    """
    if n_ranges == 1:
        return [F.lit(True)]
    if not isinstance(rows.schema[key].dataType, NumericType):
        return [
            F.pmod(F.xxhash64(key), F.lit(n_ranges)) == bucket
            for bucket in range(n_ranges)
        ]
    quantiles = [index / n_ranges for index in range(1, n_ranges)]
    bounds = sorted(set(rows.agg(F.percentile_approx(key, quantiles)).first()[0] or []))
    bound_filters = [
        F.lit(False),
        *(F.col(key) <= bound for bound in bounds),
        F.lit(True),
    ]
    return [
        current & ~previous for previous, current in itertools.pairwise(bound_filters)
    ]


def append(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append all rows in a single commit and return the row count."""
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("n_rows")).write.mode(
        "append"
    )
    # Writes with the same attempt id share a staging directory. Use a random id to avoid
    # committing files left behind by a killed write.
    writer = writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return observation.get["n_rows"]


def append_missing(
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    *,
    parts: Sequence[Column] = (),
    on_commit: Callable[[int, int], None] | None = None,
) -> AppendResult:
    """Append rows whose key is not yet in the table. Existing files are never modified.

    ``key`` must be unique and non-null, and concurrent writers are not supported. Each filter in
    ``parts`` (see ``build_key_range_filters``) is committed separately, so an interruption loses
    only the current part. ``on_commit`` receives each part's written and skipped row counts.
    """
    reader, parts = rows.sparkSession.read.schema(rows.schema), parts or [F.lit(True)]
    existing_keys, key_counts = None, {}
    if folders.has_glob_match(rows.sparkSession, path, "*.parquet"):
        existing_keys = reader.parquet(path).select(*key)
        part_index = F.coalesce(
            *(F.when(part, index) for index, part in enumerate(parts))
        )
        key_counts = _count_new_and_existing_keys(
            rows.withColumn("_part", part_index), existing_keys, key
        )

    n_written = 0
    for index, part in enumerate(parts):
        n_new, n_existing = key_counts.get(index, (0, 0))
        if existing_keys is None or n_new:
            pending = (
                rows.join(existing_keys, list(key), "left_anti") if n_existing else rows
            )
            n_new = append(pending.filter(part).select(*rows.columns), path)
        n_written += n_new
        if on_commit:
            on_commit(n_new, n_existing)
    n_skipped = sum(n_existing for _, n_existing in key_counts.values())
    return AppendResult(n_written, n_skipped, reader.parquet(path))


def _count_new_and_existing_keys(
    incoming: DataFrame, existing_keys: DataFrame, key: Sequence[str]
) -> dict[int, tuple[int, int]]:
    """Count the new and existing keys in each part.

    Comparing only the keys first means full rows are shuffled only for parts that contain both.
    """
    joined = incoming.join(
        existing_keys.withColumn("_stored", F.lit(True)), list(key), "left"
    )
    counts = joined.groupBy("_part").agg(
        F.count_if(F.isnull("_stored")), F.count("_stored")
    )
    return {
        part_index: (n_new, n_existing)
        for part_index, n_new, n_existing in counts.collect()
    }
