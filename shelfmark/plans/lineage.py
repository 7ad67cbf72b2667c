"""Materialization helpers that avoid recomputing intermediate results."""

import functools
from collections.abc import Callable
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import BROADCAST_BYTES_CONF, get_setting
from shelfmark.sources.folders import TemporaryFolder, temporary_scope

# Per-row and per-field size in a broadcast hash table, excluding variable-length data.
_ROW_BYTES, _CELL_BYTES = 48, 8

_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing the DataFrame to shared storage and reading it back.

    The result survives executor loss. Parquet also gives downstream steps column pruning and
    accurate size statistics for join planning.
    """
    return _store(rows, TemporaryFolder(rows.sparkSession))


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read again."""
    for df in dfs:
        _materialized_folders.pop(df).remove()


def keeping_only_the_result(
    compute: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and clean up its intermediate data."""

    @functools.wraps(compute)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        folder = TemporaryFolder(SparkSession.active())
        with temporary_scope():
            return _store(compute(*args, **kwargs), folder)

    return wrapper


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and collect named aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows in the same pass."""
    materialized_df, metrics = materialize_and_measure(rows, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a flat DataFrame and add a broadcast hint if its size is within the threshold.

    Without the hint, Spark detects that an aggregate is small only after shuffling both join sides.
    """
    spark = rows.sparkSession
    byte_lengths = (
        F.zeroifnull(F.octet_length(name)) for name in _variable_length_columns(rows)
    )
    row_bytes = sum(byte_lengths, F.lit(_fixed_row_bytes(rows)).cast("bigint"))
    materialized_df, metrics = materialize_and_measure(rows, n_bytes=F.sum(row_bytes))
    can_broadcast = (metrics["n_bytes"] or 0) <= get_setting(
        spark, BROADCAST_BYTES_CONF
    )
    return F.broadcast(materialized_df) if can_broadcast else materialized_df


def prepare_semi_join_keys(keys_df: DataFrame) -> DataFrame:
    """Prepare the right side of a semi or anti join.

    The keys should be cheap to read and may contain duplicates. Fixed-width keys within the
    broadcast threshold only need a row count, so they skip materialization and size measurement.
    """
    max_rows = get_setting(
        keys_df.sparkSession, BROADCAST_BYTES_CONF
    ) // _fixed_row_bytes(keys_df)
    if not _variable_length_columns(keys_df) and keys_df.count() <= max_rows:
        return F.broadcast(keys_df)
    return broadcast_if_small(keys_df.distinct())


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it once per row.

    Catalyst inlines an expression into every filter on its result. Wrapping the expression in a
    generator blocks that predicate pushdown.
    """
    return F.explode(F.array(expr))


def _store(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    rows.write.parquet(f"{folder.path}/rows")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder.path}/rows"
    )
    _materialized_folders[materialized_df] = folder
    return materialized_df


def _variable_length_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype in ("string", "binary")]


def _fixed_row_bytes(rows: DataFrame) -> int:
    return _ROW_BYTES + _CELL_BYTES * len(rows.columns)
