"""Summary aggregations across multiple tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_per_table(
    tables: Mapping[str, DataFrame], keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key with per-table row counts (``n_<table>``) and any extra aggregates.

    Using a union instead of joins needs only one pre-aggregated shuffle and avoids join
    fan-out.
    """
    unioned_df = union_by_name(
        df.withColumn("_table", F.lit(name)) for name, df in tables.items()
    )
    counts = (F.count_if(F.col("_table") == name).alias(f"n_{name}") for name in tables)
    return unioned_df.groupBy(*keys).agg(*counts, *extra_aggs)


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the four tables' control totals per ``uniq_id`` to reconcile a load with its input."""
    return count_per_table(
        tables,
        ["uniq_id"],
        F.max("price").alias("max_price"),
        F.sum(F.col("stock").cast("decimal(20,0)"))
        .try_cast("bigint")
        .alias("total_stock"),
        F.sum("note").alias("sum_note"),
        F.max("date_clean").alias("last_review"),
        F.min("prix").alias("min_prix"),
    )
