"""Product assortment reports: overviews, categories, manufacturers and search relevance."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.text import concat_matching_names, trim_to_null, words
from shelfmark.operators.products import current_products, top_category
from shelfmark.plans.lineage import evaluate_once, materialize, materialize_and_measure
from shelfmark.plans.ranking import top_n_per_group
from shelfmark.plans.skew import lookup_join
from shelfmark.schemas import CATEGORY_LEVELS

# Lower bounds of the price bands, in pounds.
PRICE_BANDS = (0, 5, 10, 20, 50, 100)

# Standard BM25 parameters: term frequency saturation (k1) and length normalisation (b).
BM25_K1, BM25_B = 1.2, 0.75


def product_overview(store: Mapping[str, DataFrame]) -> DataFrame:
    """Return one wide row per product with aggregates of its reviews, questions and offers."""
    reviews = (
        store["reviews"]
        .groupBy("uniq_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.avg("note").alias("mean_note"),
            F.max("date_clean").alias("last_review"),
        )
    )
    questions = (
        store["questions"].groupBy("uniq_id").agg(F.count("*").alias("n_questions"))
    )
    offers = (
        store["vendeurs"]
        .groupBy("uniq_id")
        .agg(
            F.count("*").alias("n_offers"),
            F.count_distinct(F.nullif("revendeur", F.lit(""))).alias("n_sellers"),
            F.min("prix").alias("min_prix"),
            F.max("prix").alias("max_prix"),
        )
    )
    overview = current_products(store["produits"], "product_name", "price").drop(
        "id_prod"
    )
    for summary in (reviews, questions, offers):
        overview = overview.join(summary, "uniq_id", "left")
    return overview.fillna(0, ["n_reviews", "n_questions", "n_offers", "n_sellers"])


def category_rollup(products: DataFrame) -> DataFrame:
    """Aggregate products, stock and stock value at every category tree node, including the root.

    Paths are truncated before the first null or empty level.
    """
    price, stock = F.col("price"), F.col("stock")
    levels = [trim_to_null(name) for name in CATEGORY_LEVELS]
    null_indices = (
        F.when(F.get("levels", index).isNull(), index)
        for index in range(len(levels) + 1)
    )
    path_depth = F.coalesce(*null_indices)
    nodes = (
        products.withColumn("levels", F.array(*levels))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), path_depth)))
        .withColumn("path", F.array_join(F.slice("levels", 1, F.col("depth")), " > "))
    )
    return nodes.groupBy("depth", "path").agg(
        F.count("*").alias("n_products"),
        F.count_if(stock > 0).alias("n_in_stock"),
        F.avg(price).alias("mean_price"),
        F.sum(F.when((price > 0) & (stock > 0), price * stock).otherwise(0.0)).alias(
            "stock_value"
        ),
    )


def price_band() -> Column:
    """Return the lower bound of a row's price band, or null for a null or negative price."""
    bands = (F.when(F.col("price") >= band, band) for band in reversed(PRICE_BANDS))
    return F.coalesce(*bands).alias("price_band")


def catalog_facets(products: DataFrame) -> DataFrame:
    """Count products over the cube of category, condition and price band."""
    facets = products.select(top_category(), "type_stock", price_band())
    is_grouped = {name: F.grouping(name) == 0 for name in facets.columns}
    # Pre-aggregate at the finest grain so that the cube expands counts instead of every input row.
    base_counts = facets.groupBy(*facets.columns).count()
    counts = base_counts.cube(*facets.columns).agg(
        concat_matching_names(is_grouped).alias("facets"),
        F.sum("count").alias("n_products"),
    )
    return counts.select("facets", *facets.columns, "n_products")


def manufacturer_share(products: DataFrame) -> DataFrame:
    """Compute manufacturer share and rank per category, plus the category's concentration (HHI)."""
    n_products = F.col("n_products")
    n_makers = F.col("n_makers")
    # A struct join key also matches rows with a null category.
    tier_key = F.struct("category", "n_products").alias("tier")
    counts = materialize(
        current_products(products, top_category(), "manufacturer")
        .filter(F.isnotnull("manufacturer"))
        .groupBy("category", "manufacturer")
        .agg(F.count("*").alias("n_products"))
    )
    # Window over distinct product counts rather than manufacturers to keep partitions small:
    # n products yield at most about sqrt(2n) distinct counts.
    category_window = Window.partitionBy("category")
    n_larger = (
        F.sum(n_makers).over(category_window.orderBy(n_products.desc())) - n_makers
    )
    tiers = (
        counts.groupBy("category", "n_products")
        .agg(F.count("*").alias("n_makers"))
        .withColumn(
            "share", n_products / F.sum(n_products * n_makers).over(category_window)
        )
        .select(
            tier_key,
            "share",
            (n_larger + 1).cast("int").alias("share_rank"),
            F.sum(n_makers * F.col("share") ** 2)
            .over(category_window)
            .alias("concentration"),
        )
    )
    ranked = lookup_join(
        counts.select("*", tier_key), tiers, ["tier"], row_id="manufacturer"
    )
    return ranked.drop("tier")


def top_rated_per_category(
    products: DataFrame, reviews: DataFrame, limit: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Return each category's top-rated in-stock products with at least ``min_ratings`` ratings."""
    ratings = (
        reviews.groupBy("uniq_id")
        .agg(F.count("note").alias("n_scored"), F.avg("note").alias("mean_note"))
        .filter(F.col("n_scored") >= min_ratings)
    )
    current = current_products(products, top_category(), "product_name", "stock")
    eligible = current.filter(F.col("stock") > 0).join(ratings, "uniq_id")
    order = [F.desc("mean_note"), F.desc("n_scored"), "uniq_id"]
    return top_n_per_group(eligible, ["category"], order, limit).select(
        "category", "position", "uniq_id", "product_name", "n_scored", "mean_note"
    )


def score_products_by_text(products: DataFrame, query: str) -> DataFrame:
    """Compute the BM25 score of each product whose name or description contains a query term."""
    terms = F.array_distinct(words(F.lit(query)))
    length = F.size("words")
    term_freqs = F.transform(
        terms, lambda term: length - F.size(F.array_remove("words", term))
    )
    # Scan the text once, keeping only document lengths and query term frequencies.
    documents, corpus_stats = materialize_and_measure(
        products.withColumn(
            "words",
            evaluate_once(words(F.concat_ws(" ", "product_name", "description"))),
        ).select("id_prod", length.alias("length"), term_freqs.alias("frequencies")),
        size=F.count("*"),
        mean_length=F.avg("length"),
    )
    term_freq = F.col("frequency")
    doc_freq = F.col("n_holding")
    hits = documents.select(
        "id_prod", "length", F.posexplode("frequencies").alias("term", "frequency")
    ).filter(term_freq > 0)
    doc_freqs = hits.groupBy("term").agg(F.count("*").alias("n_holding"))

    idf = F.log(1 + (corpus_stats["size"] - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = (
        1 - BM25_B + BM25_B * F.col("length") / F.lit(corpus_stats["mean_length"])
    )
    term_score = idf * (BM25_K1 + 1) * term_freq / (term_freq + BM25_K1 * length_norm)
    return (
        hits.join(F.broadcast(doc_freqs), "term")
        .groupBy("id_prod")
        .agg(
            F.count("*").cast("int").alias("n_matched"),
            F.sum(term_score).alias("score"),
        )
    )
