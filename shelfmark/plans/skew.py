"""Skew-aware joins and shuffles that distribute hot keys across multiple tasks.

Adaptive query execution (AQE) splits a skewed join only when both inputs come directly from a
shuffle, and it detects skew by input size. Here one input is usually an aggregate, or the skew is
in the output, so hot keys are salted explicitly. Salts are deterministic hashes of row ids, so a
retried task sends every row to the same partition. Without hot keys, the plan is a regular join.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import ROWS_PER_TASK_CONF, get_setting

# Limits how many keys are collected and broadcast. Any further key has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the threshold, when estimating row counts per key.
_SAMPLED_PER_TASK = 100
# Comparing two rows within a task is much cheaper than shuffling one.
_PAIRS_PER_ROW = 100


@dataclass(frozen=True)
class HotKeys:
    """Mapping from the hash of each hot value of ``keys`` to its number of salt buckets."""

    keys: Sequence[str]
    parts: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.parts)

    def on(self, *keys: str) -> "HotKeys":
        """Return the same hot values bound to other key columns of the same types."""
        return HotKeys(keys, self.parts)

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with regular keys and those with hot keys."""
        with_bucket_counts = self._with_parts(rows)
        is_hot = F.col("_parts") > 1
        return with_bucket_counts.filter(~is_hot).drop(
            "_parts"
        ), with_bucket_counts.filter(is_hot).drop("_parts")

    def scatter(self, rows: DataFrame, row_id: str, salt_col: str) -> DataFrame:
        """Add ``salt_col``, assigning each row to one of its key's salt buckets."""
        salt = F.pmod(F.xxhash64(row_id), F.col("_parts"))
        return self._with_parts(rows).withColumn(salt_col, salt).drop("_parts")

    def replicate(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Add ``salt_col``, replicating each row once per salt bucket of its key."""
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
        return self._with_parts(rows).withColumn(salt_col, all_salts).drop("_parts")

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        columns = {"_hash": list(self.parts), "_parts": list(self.parts.values())}
        bucket_counts = F.broadcast(
            rows.sparkSession.createDataFrame(pa.table(columns))
        )
        joined = rows.join(
            bucket_counts, F.xxhash64(*self.keys) == F.col("_hash"), "left"
        )
        return joined.drop("_hash").fillna(1, "_parts")


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    threshold: int | None = None,
    max_rows: int | None = None,
) -> HotKeys:
    """Find keys with more than ``threshold`` rows (default: the rows-per-task setting).

    Row counts are estimated from a sample of the key columns. The estimates affect only
    partitioning, never which rows are processed. ``max_rows`` is a known upper bound on the
    table's row count; sampling is skipped if it does not exceed the threshold.
    """
    threshold = threshold or get_setting(rows.sparkSession, ROWS_PER_TASK_CONF)
    if max_rows is not None and max_rows <= threshold:
        return HotKeys(keys, {})
    return _find_hot_join_keys([rows], keys, threshold)[0]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_id: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with one or a few rows per key.

    ``how`` is inner, left, left_semi or left_anti. ``row_id`` names a column that varies within a
    key. Pass ``hot`` if the hot keys are already known or are cheaper to find in an upstream table.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how)
    salted = hot.scatter(rows, row_id, "_salt")
    return salted.join(hot.replicate(lookup, "_salt"), [*keys, "_salt"], how).drop(
        "_salt"
    )


@contextmanager
def repeated_lookups(
    rows: DataFrame, keys: Sequence[str], *, row_id: str
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a reusable ``lookup_join`` over materialized rows that takes ``lookup`` and ``how``.

    The rows are shuffled and sorted once and then cached, so each join shuffles only the lookup
    side. If an executor is lost, its partitions are recomputed from the materialized rows.
    """
    spark, n_rows = rows.sparkSession, rows.count()
    hot = find_hot_keys(rows, keys, max_rows=n_rows)
    join_keys = [*keys, "_salt"] if hot else list(keys)
    n_tasks = min(
        shuffle_partitions(spark), 1 + n_rows // get_setting(spark, ROWS_PER_TASK_CONF)
    )
    salted = hot.scatter(rows, row_id, "_salt") if hot else rows
    cached = (
        salted.repartition(n_tasks, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join(lookup: DataFrame, how: str = "inner") -> DataFrame:
        return cached.join(
            hot.replicate(lookup, "_salt") if hot else lookup, join_keys, how
        ).drop("_salt")

    try:
        yield join
    finally:
        cached.unpersist()


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Perform a many-to-many inner join where both sides may be skewed.

    Salting both sides splits a hot key's matches into a grid of independently joined tiles. Both
    inputs are read twice, so materialize any that are expensive to compute.
    """
    hot_left, hot_right = _find_hot_join_keys(
        [left, right], keys, max_tile_rows(left.sparkSession)
    )
    salt_cols = []
    if hot_left:
        left, right = hot_left.scatter(left, left_id, "_row"), hot_left.replicate(
            right, "_row"
        )
        salt_cols.append("_row")
    if hot_right:
        left, right = hot_right.replicate(left, "_col"), hot_right.scatter(
            right, right_id, "_col"
        )
        salt_cols.append("_col")
    # Tiles have small inputs but are expensive to join, so AQE must not coalesce them by size.
    left, right = (
        _repartition_by_keys(rows, [*keys, *salt_cols]) for rows in (left, right)
    )
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def cluster_by(rows: DataFrame, hot: HotKeys, *, row_id: str) -> DataFrame:
    """Repartition by key to write fewer files, salting hot keys across several partitions."""
    if not hot:
        return _repartition_by_keys(rows, hot.keys)
    return _repartition_by_keys(
        hot.scatter(rows, row_id, "_salt"), [*hot.keys, "_salt"]
    ).drop("_salt")


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits so that expensive downstream work uses every core."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores) if 2 * rows.rdd.getNumPartitions() < n_cores else rows
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on same-named columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def max_tile_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that each side of a many-to-many join sends to one task."""
    return math.isqrt(_PAIRS_PER_ROW * get_setting(spark, ROWS_PER_TASK_CONF))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_join_keys(
    sides: Sequence[DataFrame], keys: Sequence[str], threshold: int
) -> list[HotKeys]:
    """Find the hot keys on each side of a join, prioritizing those with the most matches."""
    fraction = min(1.0, _SAMPLED_PER_TASK / threshold)
    samples = (
        rows.select(F.xxhash64(*keys).alias("hash"), F.lit(side).alias("side")).sample(
            fraction, 0
        )
        for side, rows in enumerate(sides)
    )
    estimated_counts = [
        F.count_if(F.col("side") == side) / fraction for side in range(len(sides))
    ]
    bucket_counts = (F.ceil(count / threshold) for count in estimated_counts)
    cost = math.prod(F.greatest(count, F.lit(1)) for count in estimated_counts)
    top_keys = (
        reduce(DataFrame.union, samples)
        .groupBy("hash")
        .agg(F.array(*bucket_counts).alias("parts"), cost.alias("cost"))
        .filter(F.array_max("parts") > 1)
        .orderBy(F.desc("cost"))
        .take(MAX_HOT_KEYS)
    )
    max_buckets = 4 * shuffle_partitions(sides[0].sparkSession)
    return [
        HotKeys(
            keys,
            {key: min(n[side], max_buckets) for key, n, _ in top_keys if n[side] > 1},
        )
        for side in range(len(sides))
    ]


def _repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)
