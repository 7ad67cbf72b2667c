"""Common catalog queries and ad hoc SQL.

A ``limit`` of None means no limit. Ties are always broken, so results are deterministic.
"""

import datetime
from collections.abc import Mapping
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.numbers import round_to_tenth
from shelfmark.functions.text import contains_wildcard_pattern
from shelfmark.plans.ordered import Order
from shelfmark.plans.ranking import top_n_rows

DEFAULT_LIMIT = 10

CONVERSATION_ORDER = ("uniq_id", "num_echange", "question_id")


def product_price_desc_order() -> Order:
    """Return the sort order for listing products by descending price."""
    return [F.desc("price"), F.asc_nulls_last("uniq_id"), "id_prod"]


def offer_price_desc_order() -> Order:
    """Return the sort order for listing a product's offers by descending price."""
    return [F.desc_nulls_last("prix"), "num_offre", "offer_id"]


def products_per_category(products: DataFrame) -> DataFrame:
    """Count products per top-level category, largest first. Null counts as its own category."""
    counts = products.groupBy("categorie_1").agg(F.count("*").alias("nombre"))
    order_by = [F.desc("nombre"), F.asc_nulls_last("categorie_1")]
    return top_n_rows(counts, order_by, None).select(
        "position", "nombre", "categorie_1"
    )


def top_manufacturers(
    products: DataFrame, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """Return the top manufacturers by product count, with the mean of their non-null prices."""
    manufacturer_stats = products.groupBy("manufacturer").agg(
        F.count("*").alias("nb_produits"), F.avg("price").alias("prix_moyen")
    )
    order_by = [F.desc("nb_produits"), F.asc_nulls_last("manufacturer")]
    return top_n_rows(manufacturer_stats, order_by, limit).select(
        "position", *manufacturer_stats.columns
    )


def products_in_price_range(
    products: DataFrame, low: float, high: float, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """Return the highest-priced products in ``[low, high]``. Only the output price is rounded."""
    candidates = products.filter(F.col("price").between(low, high)).select(
        "id_prod", "uniq_id", "product_name", "price", "stock"
    )
    return top_n_rows(candidates, product_price_desc_order(), limit).select(
        "position",
        "product_name",
        round_to_tenth(F.col("price")).alias("prix"),
        "stock",
    )


def price_spreads(offers: DataFrame) -> DataFrame:
    """Compute the price count, min, max and spread for each ``uniq_id`` with a priced offer.

    The spread ``ecart`` is computed before rounding. Streaming DataFrames are also supported.
    """
    min_price = F.min("prix")
    max_price = F.max("prix")
    spreads = offers.groupBy("uniq_id").agg(
        F.count("prix").alias("n_priced"),
        round_to_tenth(min_price).alias("mini"),
        round_to_tenth(max_price).alias("maxi"),
        round_to_tenth(max_price - min_price).alias("ecart"),
    )
    return spreads.filter(F.col("n_priced") > 0)


def spreads_above(offers: DataFrame, min_spread: float = 0.0) -> DataFrame:
    """Return all products whose rounded price spread strictly exceeds ``min_spread``, unordered."""
    return price_spreads(offers).filter(F.col("ecart") > min_spread).drop("n_priced")


def seller_price_spread(
    offers: DataFrame, min_spread: float = 0.0, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """Return up to ``limit`` products whose price spread exceeds ``min_spread``, ordered by id."""
    spreads = spreads_above(offers, min_spread)
    id_order = F.asc_nulls_last("uniq_id")
    if limit is None:
        return spreads.orderBy(id_order)
    return top_n_rows(spreads, [id_order], limit).drop("position")


def search_conversations(
    questions: DataFrame, text: str, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """Return the first ``limit`` conversations that contain ``text``.

    Matching is case-sensitive. ``%`` and ``_`` are wildcards.
    """
    matches = questions.filter(contains_wildcard_pattern(F.col("conversation"), text))
    top_matches = top_n_rows(matches, CONVERSATION_ORDER, limit)
    return top_matches.select("position", "uniq_id", "conversation")


def offers_for_product(offers: DataFrame, product_id: str) -> DataFrame:
    """Return all offers for one ``uniq_id``, ordered by descending price with nulls last."""
    ranked = top_n_rows(
        offers.filter(F.col("uniq_id") == product_id), offer_price_desc_order(), None
    )
    return ranked.select("position", "prix", "revendeur", "uniq_id")


def reviews_on_date(reviews: DataFrame, day: datetime.date) -> DataFrame:
    """Return the title, score, date and body of every review written on ``day``."""
    matches = reviews.filter(F.col("date_clean") == F.lit(day.isoformat()).cast("date"))
    return matches.select("resume", "note", "date_clean", "commentaire")


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    query: str,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run a SQL query against them.

    ``args`` are bound to ``:name`` parameter markers, which prevents SQL injection. Commands such
    as DROP or INSERT are rejected. This is not a sandbox: a query can read anything the session
    can access, including files referenced by path.
    """
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
    except ParseException as error:
        # The query grammar rejects semicolons, but an error at one means the input began as a query.
        if error.getMessageParameters().get("error") != "';'":
            raise
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args or {}))
