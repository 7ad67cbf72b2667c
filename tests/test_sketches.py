"""Test that sketch estimates stay within their documented error bounds."""

import bisect

import pytest
from pyspark.sql import functions as F

from shelfmark.jobs import reports
from shelfmark.jobs.shared_sql import (
    CATEGORISED_REVIEWS,
    CURRENT_PRODUCTS,
    trimmed_or_null,
    words,
)
from shelfmark.operators.sketches import (
    approx_distinct_reviewers,
    approx_frequent_review_phrases,
)
from shelfmark.sources.tables import read_table
from tests.helpers import arrow_to_tuples, run_duckdb, collect_tuples


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, data_root):
    if request.param == "large":
        return str(data_root / "sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_reviewer_estimates_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT category, year(date_clean), count(*), count(DISTINCT author)
        FROM (SELECT *, {trimmed_or_null("qui")} AS author FROM {CATEGORISED_REVIEWS})
        WHERE author IS NOT NULL AND date_clean IS NOT NULL
        GROUP BY category, ROLLUP (year(date_clean))"""
    exact_counts = {
        row[:2]: row[2:] for row in arrow_to_tuples(run_duckdb(data_dir, sql))
    }
    estimates = collect_tuples(reports.approx_distinct_reviewers(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for category, year, n_reviews, estimate in estimates:
        assert n_reviews == exact_counts[category, year][0]
        assert estimate == pytest.approx(
            exact_counts[category, year][1], rel=0.05, abs=2
        )


def test_distinct_reviewer_estimates_ignore_duplicates_and_row_order(spark, data_root):
    reviews_df, products_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("reviews", "produits")
    )
    estimates, estimates_with_duplicates = (
        set(
            collect_tuples(approx_distinct_reviewers(df, products_df).drop("n_reviews"))
        )
        for df in (reviews_df, reviews_df.union(reviews_df).repartition(5))
    )
    assert estimates == estimates_with_duplicates


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, data_dir):
    sql = f"""
        SELECT category, list(prix ORDER BY prix)
        FROM vendeurs LEFT JOIN {CURRENT_PRODUCTS} USING (uniq_id)
        WHERE prix IS NOT NULL GROUP BY category"""
    prices_by_category = dict(arrow_to_tuples(run_duckdb(data_dir, sql)))
    estimates = collect_tuples(reports.approx_offer_price_quantiles(spark, data_dir))
    assert (
        len({row[:2] for row in estimates})
        == len(estimates)
        == 5 * len(prices_by_category)
    )
    for category, percentile, n_offers, estimate in estimates:
        prices = prices_by_category[category]
        assert n_offers == len(prices) and estimate in prices
        assert (
            100 * bisect.bisect_right(prices, estimate) >= (percentile - 1) * n_offers
        )
        assert 100 * bisect.bisect_left(prices, estimate) <= (percentile + 1) * n_offers


def test_reports_frequent_phrases_and_excludes_rare_phrases(spark, data_dir):
    sql = f"""
        SELECT phrase, count(*) FROM (
            SELECT unnest([w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))]) AS phrase
            FROM (SELECT {words("commentaire")} AS w FROM reviews))
        GROUP BY phrase"""
    exact_counts = dict(arrow_to_tuples(run_duckdb(data_dir, sql)))
    total = sum(exact_counts.values())
    estimates = collect_tuples(reports.approx_frequent_review_phrases(spark, data_dir))
    frequent_phrases = {
        phrase for phrase, count in exact_counts.items() if count >= 0.002 * total
    }
    assert frequent_phrases <= {row[0] for row in estimates}
    for phrase, estimate, n_total in estimates:
        assert n_total == total and exact_counts[phrase] >= 0.001 * total
        assert abs(estimate - exact_counts[phrase]) <= 0.0005 * total


def test_finds_frequent_phrase_when_cardinality_exceeds_sketch_capacity(spark):
    body = F.when(F.col("id") % 500 == 0, "Well, MADE").otherwise(
        F.concat(F.lit("no "), "id")
    )
    reviews_df = spark.range(1_000_000).select(body.alias("commentaire"))
    estimates = collect_tuples(approx_frequent_review_phrases(reviews_df))
    assert estimates == [("well made", pytest.approx(2000, abs=500), 1_000_000)]


def test_sketch_grows_for_lower_frequency_thresholds_up_to_max_capacity(spark):
    body = F.when(F.col("id") % 4_000 == 0, "well made").otherwise(
        F.concat(F.lit("no "), "id")
    )
    reviews_df = spark.range(400_000).select(body.alias("commentaire"))
    assert collect_tuples(
        approx_frequent_review_phrases(reviews_df, 0.0002), "phrase"
    ) == [("well made",)]
    with pytest.raises(ValueError, match="shares below"):
        approx_frequent_review_phrases(reviews_df, 0.00001)
