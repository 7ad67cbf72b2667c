"""Detection of products relisted under a different id with a near-duplicate name.

The similarity join is exact. It uses prefix filtering (Xiao et al., WWW 2008) on word pairs (Wang,
Li and Feng, SIGMOD 2012): two sufficiently similar names must share two words in their prefixes
(their rarest words). Only those candidates are compared, never all pairs within a manufacturer.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import distinct_words, normalize_text
from shelfmark.operators.graphs import connected_components
from shelfmark.operators.products import current_products
from shelfmark.plans.lineage import broadcast_if_small, materialize
from shelfmark.plans.skew import lookup_join, tiled_join
from shelfmark.schemas import TABLE_IDS

# Prevents floating-point error from rounding an integer word count up to the next integer.
_ROUNDING_TOLERANCE = 1e-9
# Names with more words than this use single-word blocking keys.
_LONG_NAME_THRESHOLD = 20


def match_relisted_products(
    products: DataFrame, min_similarity: float = 0.8
) -> DataFrame:
    """Pair same-manufacturer products whose names have Jaccard similarity >= ``min_similarity``."""
    product_names, names = _products_by_name(products)
    exact_matches = names.filter(F.col("count") > 1).select(
        F.col("name").alias("name_a"),
        F.col("name").alias("name_b"),
        F.lit(1.0).alias("similarity"),
    )
    pairs = _find_similar_names(names, min_similarity).unionByName(exact_matches)
    for side, row_id in (("a", "name_b"), ("b", "id_a")):
        ids = product_names.select("name", "uniq_id").toDF(f"name_{side}", f"id_{side}")
        pairs = tiled_join(
            materialize(pairs),
            ids,
            [f"name_{side}"],
            left_id=row_id,
            right_id=f"id_{side}",
        )
    is_canonical_pair = (F.col("name_a") != F.col("name_b")) | (
        F.col("id_a") < F.col("id_b")
    )
    return pairs.filter(is_canonical_pair).select(
        F.least("id_a", "id_b").alias("uniq_id_a"),
        F.greatest("id_a", "id_b").alias("uniq_id_b"),
        "similarity",
    )


def find_master_listings(products: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Map each ``uniq_id`` to the oldest product in its connected component of similar listings.

    That product is the ``master_id``, and ``n_listings`` counts the products mapped to it.
    Components are computed over names, so products with the same name are never joined pairwise.
    """
    product_names, names = _products_by_name(products)
    edges = _find_similar_names(names, min_similarity).select("name_a", "name_b")
    components = connected_components(edges.toDF("source", "target")).toDF(
        "name", "group"
    )
    product_components = lookup_join(
        product_names, components, ["name"], "left", row_id="uniq_id"
    )
    group_key = F.coalesce("group", "name")
    fallback_key = F.when(group_key.isNull(), F.col("uniq_id"))
    listings = materialize(
        current_products(products)
        .join(product_components, "uniq_id", "left")
        .select("uniq_id", "id_prod", F.array(group_key, fallback_key).alias("group"))
    )
    masters = listings.groupBy("group").agg(
        F.min_by("uniq_id", "id_prod").alias("master_id"),
        F.count("*").alias("n_listings"),
    )
    return lookup_join(listings, masters, ["group"], row_id="uniq_id").drop(
        "group", "id_prod"
    )


def merge_listings(
    store: Mapping[str, DataFrame], masters: DataFrame
) -> dict[str, DataFrame]:
    """Return the four tables with relistings dropped and child rows remapped to ``master_id``."""
    id_map = masters.filter(F.col("uniq_id") != F.col("master_id")).select(
        "uniq_id", "master_id"
    )
    id_map = broadcast_if_small(id_map)

    def merge_table(name: str) -> DataFrame:
        joined = lookup_join(
            store[name], id_map, ["uniq_id"], "left", row_id=TABLE_IDS[name]
        )
        retained = (
            joined.filter(F.isnull("master_id")) if name == "produits" else joined
        )
        return retained.withColumn("uniq_id", F.coalesce("master_id", "uniq_id"))[
            store[name].columns
        ]

    return {name: merge_table(name) for name in store}


def _products_by_name(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the products with a manufacturer and a name, and their distinct normalized names."""
    product_names = materialize(
        current_products(products, "product_name", "manufacturer")
        .select(
            "uniq_id",
            normalize_text("manufacturer", space="").alias("maker"),
            F.sort_array(distinct_words("product_name")).alias("words"),
        )
        .filter((F.col("maker") != "") & (F.size("words") > 0))
        .withColumn("name", F.concat_ws(" ", "maker", "words"))
    )
    return product_names, materialize(
        product_names.groupBy("name", "maker", "words").count()
    )


def _find_similar_names(names: DataFrame, min_similarity: float) -> DataFrame:
    """Pair distinct names that meet ``min_similarity``, with the shorter one as ``name_a``."""
    if not 0.5 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0.5 and at most 1")
    ranked = _sort_words_by_frequency(names)
    # The shorter name of a pair needs a higher overlap ratio, so it needs fewer blocking keys.
    # It also determines the key type, so the longer name emits every type a match could use.
    shorter = _build_blocking_keys(
        ranked, "a", 2 * min_similarity / (1 + min_similarity), _LONG_NAME_THRESHOLD
    )
    longer = _build_blocking_keys(
        ranked, "b", min_similarity, math.ceil(_LONG_NAME_THRESHOLD / min_similarity)
    )
    size_a = F.size("words_a")
    size_b = F.size("words_b")
    overlap = F.size(F.array_intersect("words_a", "words_b"))
    return (
        tiled_join(shorter, longer, ["key"], left_id="name_a", right_id="name_b")
        .filter(
            (size_a < size_b)
            | ((size_a == size_b) & (F.col("name_a") < F.col("name_b")))
        )
        .select(
            "name_a",
            "name_b",
            (overlap / (size_a + size_b - overlap)).alias("similarity"),
        )
        .filter(F.col("similarity") >= min_similarity)
        .distinct()
    )


def _sort_words_by_frequency(names: DataFrame) -> DataFrame:
    """Sort each name's words by ascending document frequency within its manufacturer."""
    tokens = names.select("name", "maker", F.explode("words").alias("word"))
    join_keys = ["maker", "word"]
    with_counts = lookup_join(
        tokens, tokens.groupBy(*join_keys).count(), join_keys, row_id="name"
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    return materialize(
        with_counts.groupBy("name", "maker").agg(sorted_words.alias("words"))
    )


def _build_blocking_keys(
    ranked: DataFrame, side: str, min_overlap_ratio: float, max_words_for_pairs: int
) -> DataFrame:
    """Build blocking keys by hashing every word pair in each name's prefix.

    Long names would produce too many pairs, so they use single-word keys.
    """
    n_words = F.size("words")
    max_unmatched = n_words - F.ceil(n_words * min_overlap_ratio - _ROUNDING_TOLERANCE)
    rarer_words = _prefix_words(
        F.when(n_words <= max_words_for_pairs, F.col("index")).otherwise(0)
    )
    single_word_sentinel = F.array_repeat(
        F.lit(""), (n_words > _LONG_NAME_THRESHOLD).cast("int")
    )
    return (
        ranked.select(
            "*", F.posexplode(_prefix_words(max_unmatched + 2)).alias("index", "word")
        )
        .withColumn("partner", F.explode(F.concat(rarer_words, single_word_sentinel)))
        .select(
            F.xxhash64("maker", "partner", "word").alias("key"),
            F.col("name").alias(f"name_{side}"),
            F.col("words").alias(f"words_{side}"),
        )
    )


def _prefix_words(n_words: Column) -> Column:
    return F.slice("words", 1, n_words.cast("int"))
