"""Top-N selection for tables, groups and batches of requests against ranked lists."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.plans.lineage import materialize, materialize_and_measure
from shelfmark.plans.ordered import Order, number_rows
from shelfmark.plans.skew import lookup_join, max_tile_rows, tiled_join
from shelfmark.session import ROWS_PER_TASK_CONF, get_setting

_PAGE_BITS = 5


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_col`` for each key, plus any extra aggregates.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order_col).alias("_newest"), *extra_aggs
    )
    return latest_df.select("*", "_newest.*").drop("_newest")


def top_n_rows(df: DataFrame, order: Order, limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows in order (all if None), with a 1-based ``position``.

    A single-partition window is used only when the result is known to fit in one task.
    """
    if limit is None:
        limit = df.count()
    if limit > get_setting(df.sparkSession, ROWS_PER_TASK_CONF):
        return _limit_by_position(number_rows(df, [], order), limit).orderBy("position")
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).withColumn("position", position)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group in order, with a 1-based ``position``.

    Up to ``max_pushdown_limit``, Spark truncates each group to ``limit`` rows per task before the
    shuffle, which mitigates skew from hot keys. Larger limits fall back to numbering all rows.
    """
    if limit > max_pushdown_limit(df.sparkSession):
        return _limit_by_position(number_rows(materialize(df), keys, order), limit)
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def max_pushdown_limit(spark: SparkSession) -> int:
    """Return the largest per-group limit that Spark applies before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def answer_by_limit_size(
    requests: DataFrame, handler: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Call ``handler`` with each batch of requests and its maximum ``limit``, and union the results.

    Limits above the pushdown threshold require ranking entire lists. Those requests form a separate
    batch, so the remaining requests still benefit from limit pushdown before the shuffle.
    """
    limit = F.col("limit")
    threshold = max_pushdown_limit(requests.sparkSession)
    requests, max_limits = materialize_and_measure(
        requests,
        short=F.max(F.when(limit <= threshold, limit)),
        long=F.max(F.when(limit > threshold, limit)),
    )
    results = handler(requests.filter(limit <= threshold), max_limits["short"] or 0)
    if max_limits["long"] is None:
        return results
    return results.unionByName(
        handler(requests.filter(limit > threshold), max_limits["long"])
    )


def join_top_n(
    requests: DataFrame,
    ranked_df: DataFrame,
    keys: Sequence[str],
    *,
    row_id: str,
    longest: int | None = None,
) -> DataFrame:
    """Join each request to the ranked rows for its key whose ``position`` is at most its ``limit``.

    Positions are bucketed by digit count, which caps join fan-out at ten times the requested rows
    regardless of list length. ``longest`` is an upper bound on list length, if known.
    """
    digit_buckets = F.explode(
        F.sequence(F.lit(1), F.length(F.col("limit").cast("string")))
    )
    requests = requests.withColumn("_digits", digit_buckets)
    ranked_df = ranked_df.withColumn(
        "_digits", F.length(F.col("position").cast("string"))
    )
    join_keys = [*keys, "_digits"]
    if longest is not None and longest <= max_tile_rows(requests.sparkSession):
        joined_df = lookup_join(requests, ranked_df, join_keys, row_id=row_id)
    else:
        joined_df = tiled_join(
            requests,
            materialize(ranked_df),
            join_keys,
            left_id=row_id,
            right_id="position",
        )
    return joined_df.filter(F.col("position") <= F.col("limit")).drop("_digits")


def join_rank_ranges(
    requests: DataFrame, ranked_df: DataFrame, *, row_id: str
) -> DataFrame:
    """Join each request to rows with a dense ``rank`` from its ``first`` to ``last``, inclusive.

    Ranks are bucketed into pages, which turns the range join into an equi-join on the page.
    """
    first_page = F.shiftright("first", _PAGE_BITS)
    last_page = F.shiftright("last", _PAGE_BITS)
    request_pages = requests.filter(F.col("first") <= F.col("last")).withColumn(
        "_page", F.explode(F.sequence(first_page, last_page))
    )
    paged_df = ranked_df.withColumn("_page", F.shiftright("rank", _PAGE_BITS))
    joined_df = lookup_join(request_pages, paged_df, ["_page"], row_id=row_id)
    return joined_df.filter(F.col("rank").between(F.col("first"), F.col("last"))).drop(
        "_page"
    )


def _limit_by_position(numbered_df: DataFrame, limit: int) -> DataFrame:
    position = F.col("position")
    return numbered_df.filter(position <= limit).withColumn(
        "position", position.cast("int")
    )
