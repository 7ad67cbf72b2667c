"""Jobs that run catalog queries, individually or in batches from the API request log."""

import datetime
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import lookups, requests, unnesting
from shelfmark.operators.lookups import DEFAULT_LIMIT
from shelfmark.plans.lineage import materialize
from shelfmark.plans.skew import cluster_by, find_hot_keys
from shelfmark.sources.folders import resolve_output_folder
from shelfmark.sources.snapshots import write_snapshot
from shelfmark.sources.tables import DataDir, read_store, read_table

# Default product id for single-product jobs.
FEATURED_PRODUCT = "b5e1d07c3a9f42e68c10f7a2d94b6e33"

# Products whose Q&A contains the search text, with recent review count and lowest offer price.
ASKED_ABOUT_QUERY = """
    WITH asked AS (
        SELECT uniq_id, count(*) AS n_questions
        FROM questions WHERE contains(conversation, :text) GROUP BY uniq_id
    ), recent AS (
        SELECT uniq_id, count(*) AS n_reviews
        FROM reviews WHERE date_clean >= CAST(:day AS DATE) GROUP BY uniq_id
    ), offered AS (
        SELECT uniq_id, min(prix) AS min_prix FROM vendeurs GROUP BY uniq_id
    )
    SELECT uniq_id, n_questions, coalesce(n_reviews, 0) AS n_reviews, min_prix
    FROM asked
    JOIN (SELECT DISTINCT uniq_id FROM produits) USING (uniq_id)
    LEFT JOIN recent USING (uniq_id)
    LEFT JOIN offered USING (uniq_id)
"""
ASKED_ABOUT_ARGS = {"text": "What's", "day": "2022-01-01"}


def products_per_category(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the products in each top-level category, largest first."""
    return lookups.products_per_category(read_table(spark, data_dir, "produits"))


def top_manufacturers(
    spark: SparkSession, data_dir: DataDir, *, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """List the manufacturers with the most products, with their mean price."""
    return lookups.top_manufacturers(read_table(spark, data_dir, "produits"), limit)


def products_in_price_range(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    low: float = 10.0,
    high: float = 19.25,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """List the most expensive products within a price range, with their stock."""
    products = read_table(spark, data_dir, "produits")
    return lookups.products_in_price_range(products, low, high, limit)


def seller_price_spread(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    min_spread: float = 0.0,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """List the min, max and spread of offer prices for products with spread over ``min_spread``."""
    return lookups.seller_price_spread(
        read_table(spark, data_dir, "vendeurs"), min_spread, limit
    )


def price_spread_from_export(
    spark: SparkSession, data_dir: DataDir, *, min_spread: float = 0.0
) -> DataFrame:
    """List all products in a raw export whose offer price spread exceeds ``min_spread``."""
    offers = unnesting.build_offers(read_table(spark, data_dir, "catalog_raw"))
    return lookups.spreads_above(offers, min_spread)


def search_conversations(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    text: str = "battery",
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Find the Q&A conversations that contain ``text``."""
    return lookups.search_conversations(
        read_table(spark, data_dir, "questions"), text, limit
    )


def offers_for_product(
    spark: SparkSession, data_dir: DataDir, *, product_id: str = FEATURED_PRODUCT
) -> DataFrame:
    """List every seller offer for one product, by descending price."""
    return lookups.offers_for_product(
        read_table(spark, data_dir, "vendeurs"), product_id
    )


def reviews_on_date(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    day: datetime.date = datetime.date(2022, 12, 28),
) -> DataFrame:
    """List the titles, ratings and bodies of all reviews written on the given date."""
    return lookups.reviews_on_date(read_table(spark, data_dir, "reviews"), day)


def run_sql(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    query: str | None = None,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a parameterized SQL query over the four tables, defaulting to an example query."""
    if query is None:
        query = ASKED_ABOUT_QUERY
        args = {**ASKED_ABOUT_ARGS, **(args or {})}
    return lookups.run_sql(spark, read_store(spark, data_dir), query, args)


def validate_read_requests(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Validate the parameters of logged read requests and quarantine invalid requests."""
    validated = materialize(
        requests.check_requests(_load_read_requests(spark, data_dir))
    )
    invalid = validated.filter(~F.col("valid")).drop("valid")
    write_snapshot(invalid, f"{resolve_output_folder(spark, out_dir)}/invalid_requests")
    return validated.select("request_id", "route", "valid", "invalid_params")


def answer_price_range_requests(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the most expensive products within the bounds of each logged price-range request."""
    products = read_table(spark, data_dir, "produits")
    return requests.answer_price_range_requests(
        _load_read_requests(spark, data_dir), products
    )


def answer_spread_requests(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return price spreads for each logged spread request, applying its threshold and limit."""
    offers = read_table(spark, data_dir, "vendeurs")
    return requests.answer_spread_requests(_load_read_requests(spark, data_dir), offers)


def answer_search_requests(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the matching Q&A conversations for each logged search request."""
    questions = read_table(spark, data_dir, "questions")
    return requests.answer_search_requests(
        _load_read_requests(spark, data_dir), questions
    )


def answer_offer_requests(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return all offers for the product in each logged offer request, by descending price."""
    offers = read_table(spark, data_dir, "vendeurs")
    return requests.answer_offer_requests(_load_read_requests(spark, data_dir), offers)


def answer_manufacturer_requests(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top manufacturers for each logged manufacturer request, applying its limit."""
    products = read_table(spark, data_dir, "produits")
    return requests.answer_manufacturer_requests(
        _load_read_requests(spark, data_dir), products
    )


def extract_requested_review_days(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Write the reviews for every requested date, partitioned by date."""
    reviews = read_table(spark, data_dir, "reviews")
    extract = requests.reviews_of_requested_days(
        _load_read_requests(spark, data_dir), reviews
    )
    clustered = cluster_by(
        extract, find_hot_keys(reviews, ["date_clean"]), row_id="review_id"
    )
    output_path = f"{resolve_output_folder(spark, out_dir)}/requested_review_days"
    return write_snapshot(clustered, output_path, partition_by="date_clean")


def _load_read_requests(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "api_reads")
