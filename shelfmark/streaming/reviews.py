"""Scores and alerts updated incrementally from a stream of reviews.

Reviews arrive out of date order, so these queries set no watermark and never drop late data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.dates import start_of_week
from shelfmark.operators.products import product_categories
from shelfmark.operators.reviews import (
    LOW_SCORES,
    merge_score_totals,
    mean_note,
    scores_per_category,
)
from shelfmark.plans.lineage import materialize
from shelfmark.sources.increments import IncrementalTable, make_upsert_merge
from shelfmark.streaming.running import for_each_batch

ALERT_WEEKS = 4
MIN_LOW_SCORES = 2

# Longer spans mean fewer but wider state rows. Changing this invalidates existing checkpoints.
_WINDOWS_PER_SPAN = 2 * ALERT_WEEKS


def track_daily_scores(
    reviews: DataFrame, products: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain review counts and scores per category and day. ``products`` is a static table.

    Each micro-batch writes additive partial aggregates, so the query is stateless and can
    pre-aggregate a heavily reviewed product to one row per day before the join.
    """
    table = _daily_table(reviews.sparkSession, out_dir)
    categories = materialize(product_categories(products))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(scores_per_category(batch_df, categories, "date_clean"), batch_id)

    scores = reviews.select("uniq_id", "date_clean", "note")
    return for_each_batch(scores, process_batch, table.path, every)


def read_daily_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by ``track_daily_scores``."""
    totals = _daily_table(spark, out_dir).read()
    return totals.select("category", "date_clean", "n_reviews", "n_scored", mean_note())


def track_low_scores(
    reviews: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain total and low score counts per product in four-week windows starting each Monday.

    Consecutive sliding windows are grouped into spans with one state row each, so a review is
    shuffled at most twice rather than once per window. A batch writes the windows of updated spans.
    """
    last_start = start_of_week("date_clean")
    first_start = F.date_sub(last_start, 7 * (ALERT_WEEKS - 1))
    span_starts = F.array_distinct(
        F.array(_span_start(first_start), _span_start(last_start))
    )
    windows = (
        reviews.filter(F.isnotnull("note") & F.isnotnull("date_clean"))
        .withColumn("span_start", F.explode(span_starts))
        .groupBy("uniq_id", "span_start")
        .agg(
            F.array(*map(_build_window_aggregates, range(_WINDOWS_PER_SPAN))).alias(
                "windows"
            )
        )
        .select("uniq_id", F.inline("windows"))
    )
    # The low score count never decreases, but the low score ratio can drop and clear an alert. So
    # the count threshold is applied on write and the ratio threshold on read.
    alert_candidates = windows.filter(F.col("n_low") >= MIN_LOW_SCORES)
    table = _window_table(reviews.sparkSession, out_dir)
    return for_each_batch(alert_candidates, table.write, table.path, every)


def read_low_score_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the windows from ``track_low_scores`` in which at least half of the scores are low."""
    return (
        _window_table(spark, out_dir)
        .read()
        .filter(2 * F.col("n_low") >= F.col("n_scored"))
    )


def _span_start(window_start: Column) -> Column:
    """Return the start date of the span containing the window that starts on the given Monday."""
    epoch_week = F.floor(F.unix_date(window_start) / 7).cast("int")
    return F.date_sub(window_start, 7 * F.pmod(epoch_week, _WINDOWS_PER_SPAN))


def _build_window_aggregates(n_before: int) -> Column:
    """Build the aggregate struct for the window at zero-based index ``n_before`` in its span."""
    window_start = F.date_add("span_start", 7 * n_before)
    in_window = F.datediff("date_clean", window_start).between(0, 7 * ALERT_WEEKS - 1)
    return F.struct(
        window_start.alias("window_start"),
        F.count_if(in_window).alias("n_scored"),
        F.count_if(in_window & F.col("note").isin(*LOW_SCORES)).alias("n_low"),
    )


def _daily_table(spark: SparkSession, out_dir: str) -> IncrementalTable:
    def merge_daily_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy("category", "date_clean").agg(*merge_score_totals())

    schema = "category string, date_clean date, n_reviews bigint, n_scored bigint, sum_note double"
    return IncrementalTable(
        spark, f"{out_dir}/daily_review_scores", schema, merge_daily_totals
    )


def _window_table(spark: SparkSession, out_dir: str) -> IncrementalTable:
    schema = "uniq_id string, window_start date, n_scored bigint, n_low bigint"
    merge = make_upsert_merge("uniq_id", "window_start")
    return IncrementalTable(spark, f"{out_dir}/low_score_alerts", schema, merge)
