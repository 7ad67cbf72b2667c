"""Approximate aggregations using mergeable sketches, which need fixed memory per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import words
from shelfmark.operators.products import with_category
from shelfmark.operators.reviews import reviews_with_author
from shelfmark.plans.lineage import evaluate_once

# Maximum relative standard error of a distinct count, chosen to make a 5% error very unlikely.
_DISTINCT_ERROR = 0.01
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Counters per potentially frequent phrase. Bounds the count error to about one eighth of the
# reporting threshold.
_COUNTERS_PER_PHRASE = 18
_MAX_COUNTERS = 100_000
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def approx_distinct_reviewers(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the number of distinct reviewers per category, by year and across all years."""
    dated_reviews = reviews_with_author(reviews).filter(F.isnotnull("date_clean"))
    projected_df = dated_reviews.select(
        "review_id",
        "uniq_id",
        F.xxhash64("reviewer").alias("author"),
        F.year("date_clean").alias("year"),
    )
    # Each review also counts toward a null year, which represents the all-years rollup.
    categorised_df = with_category(projected_df, products, row_id="review_id")
    exploded_df = categorised_df.withColumn(
        "review_year", F.explode(F.array("year", F.lit(None)))
    )
    # Unlike hll_sketch_agg, approx_count_distinct gives an estimate independent of row order.
    return exploded_df.groupBy("category", "review_year").agg(
        F.count("*").alias("n_reviews"),
        F.approx_count_distinct("author", _DISTINCT_ERROR).alias("approx_reviewers"),
    )


def approx_offer_price_quantiles(
    offers: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate offer price percentiles for each category."""
    priced_offers = offers.filter(F.isnotnull("prix"))
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        with_category(priced_offers, products, row_id="offer_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("n_offers"),
            F.percentile_approx("prix", probabilities, _QUANTILE_ACCURACY).alias(
                "prices"
            ),
        )
    )
    percentile_prices = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "prices"))
    return quantiles.select(
        "*", percentile_prices.alias("percent", "approx_prix")
    ).select("category", "percent", "n_offers", "approx_prix")


def approx_frequent_review_phrases(
    reviews: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return word bigrams whose estimated share of all bigrams is at least ``min_share``.

    Only sketches are shuffled, never the bigrams themselves.
    """
    if min_share < (min_supported_share := _COUNTERS_PER_PHRASE / _MAX_COUNTERS):
        raise ValueError(f"a sketch cannot tell shares below {min_supported_share}")
    n_counters = round(_COUNTERS_PER_PHRASE / min_share)
    next_word = F.get("words", F.col("index") + 1)
    bigrams = (
        reviews.select(evaluate_once(words("commentaire")).alias("words"))
        .select("words", F.posexplode("words").alias("index", "word"))
        .select(F.concat("word", F.lit(" "), next_word).alias("phrase"))
    )
    partial_sketches = (
        bigrams.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.count("phrase").alias("n"),
            F.expr(f"approx_top_k_accumulate(phrase, {n_counters})").alias("sketch"),
        )
    )
    # Combining zero sketches fails, so group by a constant to produce no groups on empty input.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("n").alias("n_total"),
        F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {n_counters})"))
    return (
        merged_sketch.select(estimates.alias("phrase", "approx_count"), "n_total")
        .filter(F.isnotnull("phrase"))
        .filter(F.col("approx_count") >= min_share * F.col("n_total"))
    )
