"""Data quality checks and cleanup for the stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import fingerprint, normalize_text, trim_to_null
from shelfmark.operators.products import current_products, find_duplicate_rows
from shelfmark.operators.reviews import (
    merge_score_totals,
    mean_note,
    score_totals,
    deduplicate_reloads,
)
from shelfmark.operators.unnesting import FIELD_SEPARATOR
from shelfmark.plans.lineage import broadcast_if_small, evaluate_once
from shelfmark.plans.ordered import with_preceding_aggregates
from shelfmark.plans.skew import HotKeys, find_hot_keys, lookup_join
from shelfmark.schemas import BODY_PIECES, PRODUCT_FIELDS


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Return the latest row per ``uniq_id``, with ``n_copies`` and a ``conflicting`` flag.

    Rows with a null ``uniq_id`` cannot be matched, so they are all retained.
    """
    with_duplicate_info = products.join(
        find_duplicate_rows(products), "id_prod", "left"
    )
    duplicate_stats = (
        with_duplicate_info.filter(F.isnotnull("newest"))
        .select(F.col("newest").alias("id_prod"), _product_digest().alias("digest"))
        .groupBy("id_prod")
        .agg(
            F.count("*").alias("n_copies"),
            (F.min("digest") != F.max("digest")).alias("conflicting"),
        )
    )
    deduplicated = (
        with_duplicate_info.filter(F.coalesce("newest", "id_prod") == F.col("id_prod"))
        .join(broadcast_if_small(duplicate_stats), "id_prod", "left")
        .fillna({"n_copies": 1, "conflicting": False})
    )
    return deduplicated.select("id_prod", "n_copies", "conflicting", *PRODUCT_FIELDS)


def flag_surviving_ids(products: DataFrame, deletes: DataFrame) -> DataFrame:
    """Return each stored ``uniq_id``, with ``survives`` true if any of its rows is not deleted."""
    deleted_ids = deletes.select("id_prod", F.lit(True).alias("deleted")).distinct()
    flagged = products.filter(F.isnotnull("uniq_id")).join(
        deleted_ids, "id_prod", "left"
    )
    return flagged.groupBy("uniq_id").agg(
        F.bool_or(F.isnull("deleted")).alias("survives")
    )


def mark_orphans(
    children: DataFrame, parent_status: DataFrame, *, row_id: str
) -> DataFrame:
    """Add the ``reason`` each child row is orphaned, or null if it has a parent product."""
    reason = (
        F.when(F.isnull("uniq_id"), "no_id")
        .when(F.isnull("survives"), "unknown")
        .when(~F.col("survives"), "deleted")
    )
    joined = lookup_join(children, parent_status, ["uniq_id"], "left", row_id=row_id)
    return joined.select(*children.columns, reason.alias("reason"))


def reconcile_review_counts(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each product's declared review count and rating with its stored reviews."""
    declared = current_products(
        products,
        F.col("number_of_reviews").alias("declared_reviews"),
        F.col("average_review_rating").alias("declared_rating"),
    )
    stored = (
        deduplicate_reloads(reviews, "note")
        .groupBy("uniq_id")
        .agg(F.count("*").alias("stored_reviews"), F.avg("note").alias("stored_rating"))
    )
    n_declared = F.col("declared_reviews")
    n_stored = F.col("stored_reviews")
    status = (
        F.when(n_declared.isNull(), "undeclared")
        .when(n_stored < n_declared, "missing")
        .when(n_stored == n_declared, "complete")
        .otherwise("excess")
    )
    joined = declared.join(stored, "uniq_id", "left").fillna(0, "stored_reviews")
    return joined.select(
        "uniq_id",
        n_declared,
        n_stored,
        "declared_rating",
        "stored_rating",
        status.alias("status"),
    )


def repair_review_bodies(reviews: DataFrame) -> DataFrame:
    """Reassemble bodies split on ``//`` during unnesting, and trim titles, authors and bodies."""
    return reviews.select(
        "review_id",
        "uniq_id",
        trim_to_null("resume").alias("resume"),
        trim_to_null("qui").alias("qui"),
        trim_to_null(F.concat_ws(FIELD_SEPARATOR, *BODY_PIECES)).alias("commentaire"),
        sum(F.isnotnull(piece).cast("int") for piece in BODY_PIECES).alias("n_pieces"),
    )


def normalise_manufacturers(products: DataFrame) -> DataFrame:
    """Map each manufacturer name to its most frequent case or whitespace variant."""
    variants = (
        products.groupBy("manufacturer")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("folded", evaluate_once(normalize_text("manufacturer")))
        .filter(F.col("folded") != "")
    )
    canonical_names = variants.groupBy("folded").agg(
        F.min(F.struct(-F.col("n_rows"), "manufacturer"))["manufacturer"].alias(
            "canonical"
        ),
        F.sum("n_rows").alias("n_group"),
    )
    mapped = lookup_join(variants, canonical_names, ["folded"], row_id="manufacturer")
    return mapped.select("manufacturer", "canonical", "n_rows", "n_group")


def offer_price_outliers(
    offers: DataFrame, factor: float = 3.0, min_offers: int = 3
) -> DataFrame:
    """Find offers more than ``factor`` times above or below their product's exact median price."""
    price = F.col("prix")
    median = F.col("median_prix")
    priced_offers = offers.filter(F.isnotnull("uniq_id") & (price > 0))
    hot_keys = find_hot_keys(priced_offers, ["uniq_id"])
    medians = _median_prices(priced_offers, hot_keys).filter(
        F.col("n_offers") >= min_offers
    )
    side = F.when(price > factor * median, "high").when(factor * price < median, "low")
    joined = lookup_join(
        priced_offers, medians, ["uniq_id"], row_id="offer_id", hot=hot_keys
    )
    flagged = joined.select(
        "offer_id", "uniq_id", "revendeur", price, median, side.alias("side")
    )
    return flagged.filter(F.isnotnull("side"))


def copied_reviews(
    reviews: DataFrame, min_length: int = 80, min_products: int = 3
) -> DataFrame:
    """Find long review bodies duplicated across products, ignoring case and whitespace.

    Hashes are shuffled instead of the text, which is then fetched from one review per body.
    """
    per_product = (
        reviews.withColumn("body", evaluate_once(normalize_text("commentaire")))
        .filter(F.length("body") >= min_length)
        .groupBy(F.unhex(F.sha2("body", 256)).alias("digest"), "uniq_id")
        .agg(
            *score_totals(),
            F.min("review_id").alias("review_id"),
            F.min("date_clean").alias("first_day"),
            F.max("date_clean").alias("last_day"),
        )
    )
    per_body = per_product.groupBy("digest").agg(
        *merge_score_totals(),
        F.count("*").alias("n_products"),
        F.min("review_id").alias("review_id"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    duplicates = broadcast_if_small(
        per_body.filter(F.col("n_products") >= min_products).drop("digest")
    )
    body = normalize_text("commentaire").alias("body")
    return reviews.join(duplicates, "review_id").select(
        body, "n_reviews", "n_products", mean_note(), "first_day", "last_day"
    )


def _product_digest() -> Column:
    # Add zero to normalize -0.0 to 0.0: they compare equal but serialize differently.
    fields = [
        (F.col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in PRODUCT_FIELDS.items()
    ]
    return fingerprint(F.to_json(F.struct(*fields)))


def _median_prices(priced_offers: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute exact medians from a cumulative count over each product's distinct prices.

    The built-in ``median`` would hold all prices of a product in one task's memory.
    """
    counts = priced_offers.groupBy("uniq_id", "prix").agg(F.count("*").alias("n_at"))
    totals = counts.groupBy("uniq_id").agg(F.sum("n_at").alias("n_offers"))
    cumulative = with_preceding_aggregates(
        counts, ["uniq_id"], ["prix"], sums={"n_below": F.col("n_at")}, hot=hot_keys
    )
    n_below = F.col("n_below")
    n_at_or_below = F.col("n_below") + F.col("n_at")
    median_rows = lookup_join(
        cumulative, totals, ["uniq_id"], row_id="prix", hot=hot_keys
    ).filter(F.col("n_offers").between(2 * n_below, 2 * n_at_or_below))
    return median_rows.groupBy("uniq_id", "n_offers").agg(
        F.avg("prix").alias("median_prix")
    )
