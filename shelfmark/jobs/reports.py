"""Reports on products, sellers and reviews."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import assortment, dashboard, reviews, sellers, sketches
from shelfmark.sources.folders import resolve_output_folder, temporary_scope
from shelfmark.sources.snapshots import write_snapshot
from shelfmark.sources.tables import DataDir, read_store, read_table


@temporary_scope()
def catalog_dashboard(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Refresh the dashboard tables as a single snapshot partitioned by panel."""
    panels = dashboard.dashboard_panels(read_store(spark, data_dir))
    return write_snapshot(
        panels, f"{resolve_output_folder(spark, out_dir)}/dashboard", "panel"
    )


def product_overview(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Build one denormalized row per product with review, question and offer aggregates."""
    overview = assortment.product_overview(read_store(spark, data_dir))
    return write_snapshot(
        overview, f"{resolve_output_folder(spark, out_dir)}/product_overview"
    )


def category_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up product count, stock and stock value at every level of the category hierarchy."""
    return assortment.category_rollup(_read_products(spark, data_dir))


def catalog_facets(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count products for every combination of category, condition and price band."""
    return assortment.catalog_facets(_read_products(spark, data_dir))


def manufacturer_share(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute manufacturer shares, ranks and market concentration per category."""
    return assortment.manufacturer_share(_read_products(spark, data_dir))


def top_rated_per_category(
    spark: SparkSession, data_dir: DataDir, *, limit: int = 10
) -> DataFrame:
    """List the top-rated in-stock products in each category."""
    products = _read_products(spark, data_dir)
    return assortment.top_rated_per_category(
        products, _read_reviews(spark, data_dir), limit
    )


def score_products_by_text(
    spark: SparkSession, data_dir: DataDir, *, search: str = "wooden truck battery"
) -> DataFrame:
    """Score products by full-text relevance to the search terms."""
    return assortment.score_products_by_text(_read_products(spark, data_dir), search)


def cheapest_offers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each product's cheapest offer with the best competing price and the list price."""
    return sellers.cheapest_offers(
        _read_products(spark, data_dir), _read_offers(spark, data_dir)
    )


def seller_scorecard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score each seller by product range, price relative to market and how often it is cheapest."""
    return sellers.seller_scorecard(_read_offers(spark, data_dir))


def seller_rivals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find seller pairs that compete on the same products and compare their prices."""
    return sellers.seller_rivals(_read_offers(spark, data_dir))


def monthly_review_trend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare review volume and mean rating month over month for each category."""
    return reviews.monthly_review_trend(
        _read_reviews(spark, data_dir), _read_products(spark, data_dir)
    )


def rolling_product_rating(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each product's 30-day rolling and cumulative ratings."""
    return reviews.rolling_product_rating(_read_reviews(spark, data_dir))


def latest_reviews(
    spark: SparkSession, data_dir: DataDir, *, limit: int = 3
) -> DataFrame:
    """Return the latest reviews of each product for display on its page."""
    return reviews.latest_reviews(_read_reviews(spark, data_dir), limit)


def review_bursts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Detect date ranges in which a product receives a spike in top ratings."""
    return reviews.review_bursts(_read_reviews(spark, data_dir))


def reviewer_profiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile each reviewer: activity, mean rating and peer ratings of the same products."""
    return reviews.reviewer_profiles(_read_reviews(spark, data_dir))


def complaint_terms(
    spark: SparkSession, data_dir: DataDir, *, limit: int = 10
) -> DataFrame:
    """Find the terms that best distinguish negative from positive reviews in each category."""
    return reviews.complaint_terms(
        _read_reviews(spark, data_dir), _read_products(spark, data_dir), limit
    )


def unanswered_questions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the products with unanswered customer questions."""
    return reviews.unanswered_questions(read_table(spark, data_dir, "questions"))


def approx_distinct_reviewers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the distinct reviewer count per category, by year and overall."""
    return sketches.approx_distinct_reviewers(
        _read_reviews(spark, data_dir), _read_products(spark, data_dir)
    )


def approx_offer_price_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute approximate offer price quantiles for each category."""
    offers = _read_offers(spark, data_dir)
    return sketches.approx_offer_price_quantiles(
        offers, _read_products(spark, data_dir)
    )


def approx_frequent_review_phrases(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the most frequent bigrams across all review bodies, with approximate counts."""
    return sketches.approx_frequent_review_phrases(_read_reviews(spark, data_dir))


def _read_products(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "produits")


def _read_reviews(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _read_offers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "vendeurs")
