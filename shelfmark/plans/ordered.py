"""Row numbers and running aggregates over groups of any size.

A window sorts an entire group in one task, which is fine for regular groups. Hot-key groups and
ungrouped tables are range partitioned instead: each partition is processed independently, then
combined with a summary of the preceding partitions. There is at most one summary per shuffle
partition plus one per hot key, which bounds the broadcast size.

``order`` must have no ties within a group, for example by ending in a unique ID.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfmark.plans.lineage import materialize
from shelfmark.plans.skew import HotKeys, find_hot_keys, null_safe_join

Order = Sequence[Column | str]


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str = "position",
    *,
    start: int = 1,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a bigint column of consecutive row numbers within each group, beginning at ``start``."""

    def number_with_window(regular_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return regular_df.withColumn(output_col, row_number.cast("bigint") - 1 + start)

    def number_with_range_partitions(partitioned_df: DataFrame) -> DataFrame:
        partition_stats = partitioned_df.groupBy("_slice", *keys).agg(
            F.count("*").alias("_size"), F.min("_place").alias("_first")
        )
        n_preceding = F.coalesce(
            F.sum("_size").over(_preceding_window(keys, ["_slice"])), F.lit(0)
        )
        offsets = partition_stats.select(
            "_slice", *keys, (n_preceding - F.col("_first")).alias("_shift")
        )
        joined_df = null_safe_join(
            partitioned_df, F.broadcast(offsets), ["_slice", *keys]
        )
        return joined_df.withColumn(
            output_col, F.col("_place") + F.col("_shift") + start
        ).drop("_shift")

    return _dispatch_by_group_size(
        df, keys, order, hot, number_with_window, number_with_range_partitions
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    ``sums`` maps new column names to expressions to sum, giving 0 if there are no preceding rows.
    ``latest`` maps new column names to expressions whose last non-null value is carried forward.
    """
    sums, latest = sums or {}, latest or {}

    def build_running_aggs(
        window: WindowSpec, exprs: Mapping[str, Column | str]
    ) -> dict[str, Column]:
        return {
            **{
                name: F.coalesce(F.sum(exprs[name]).over(window), F.lit(0))
                for name in sums
            },
            **{
                name: F.last(exprs[name], ignorenulls=True).over(window)
                for name in latest
            },
        }

    def aggregate_with_window(regular_df: DataFrame) -> DataFrame:
        return regular_df.withColumns(
            build_running_aggs(_preceding_window(keys, order), {**sums, **latest})
        )

    def aggregate_with_range_partitions(partitioned_df: DataFrame) -> DataFrame:
        partition_keys = ["_slice", *keys]
        carry_cols = {name: f"_carried_{name}" for name in (*sums, *latest)}
        summaries = partitioned_df.groupBy(*partition_keys).agg(
            *(F.sum(expr).alias(carry_cols[name]) for name, expr in sums.items()),
            *(
                last_non_null(expr, ["_place"]).alias(carry_cols[name])
                for name, expr in latest.items()
            ),
        )
        preceding_aggs = build_running_aggs(
            _preceding_window(keys, ["_slice"]), carry_cols
        )
        carry_df = summaries.withColumns(
            {carry_cols[name]: expr for name, expr in preceding_aggs.items()}
        )
        local_aggs_df = partitioned_df.withColumns(
            build_running_aggs(
                _preceding_window(partition_keys, ["_place"]), {**sums, **latest}
            )
        )
        return (
            null_safe_join(local_aggs_df, F.broadcast(carry_df), partition_keys)
            .withColumns({name: F.col(name) + F.col(carry_cols[name]) for name in sums})
            .withColumns({name: F.coalesce(name, carry_cols[name]) for name in latest})
            .drop(*carry_cols.values())
        )

    return _dispatch_by_group_size(
        df, keys, order, hot, aggregate_with_window, aggregate_with_range_partitions
    )


def last_non_null(value: Column, order: Sequence[str]) -> Column:
    """Return an aggregate expression for the last non-null value in the given order."""
    return F.max_by(value, F.when(value.isNotNull(), F.struct(*order)))


def _dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    hot: HotKeys | None,
    window_fn: Callable[[DataFrame], DataFrame],
    range_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def process_large_groups(large_df: DataFrame) -> DataFrame:
        return range_fn(_range_partition(large_df, [*keys, *order])).drop(
            "_slice", "_place"
        )

    if not keys:
        return process_large_groups(df)
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return window_fn(df)
    regular_df, hot_df = hot.separate(df)
    return window_fn(regular_df).unionByName(process_large_groups(hot_df))


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range partition and sort the DataFrame, adding partition and row IDs.

    ``_slice`` increases with the sort order, and ``_place`` is consecutive within a partition.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    # Range boundaries vary between evaluations, so materialize to keep the partition IDs stable.
    return materialize(sorted_df.withColumns(id_cols))


def _preceding_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
