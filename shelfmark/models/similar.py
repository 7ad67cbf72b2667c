"""Approximate nearest-neighbour search for products, by cosine similarity of TF-IDF vectors.

High similarity comes from words with a high weight in both products. The search builds an inverted
index with posting lists sorted by weight, and compares each product with the top postings of its
highest-weighted words. The word count and posting depth grow until results for a probe sample are
close to brute force. With all words and full posting lists, the search is exact.
"""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import words
from shelfmark.models import cosines
from shelfmark.operators.products import current_products
from shelfmark.plans.lineage import (
    evaluate_once,
    materialize,
    materialize_and_count,
    materialize_and_measure,
    release,
)
from shelfmark.plans.ordered import number_rows
from shelfmark.plans.ranking import top_n_per_group
from shelfmark.plans.skew import (
    find_hot_keys,
    lookup_join,
    ensure_parallelism,
    max_tile_rows,
)

_log = logging.getLogger(__name__)

# Pickle the cosines module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(cosines)

_N_PROBES = 200


def similar_products(
    products: DataFrame,
    limit: int = 5,
    n_words: int = 5,
    target_share: float = 0.99,
    depth: int = 256,
) -> DataFrame:
    """Return the top ``limit`` matches found for each product, with their exact ``similarity``.

    Candidates are the top ``depth`` postings of each of a product's ``n_words`` highest-weighted
    words. Both values are doubled until the probes' total similarity reaches ``target_share`` of
    the brute-force total. The probes are the 200 products with the lowest hash of ``uniq_id``.
    The search is exact for catalogs of at most ``depth`` products.
    """
    text = F.concat_ws(" ", "product_name", "description").alias("text")
    current, n_products = materialize_and_count(
        current_products(products, text).drop("id_prod")
    )
    indexed = number_rows(current, [], ["uniq_id"], "product")
    id_lookup = indexed.select("product", "uniq_id")
    vectors, stats = materialize_and_measure(
        _build_unit_vectors(indexed, n_products), most_words=F.max(F.size("words"))
    )
    max_words = stats["most_words"] or 1
    top_k = max(limit, 1)
    depth = max(depth, top_k + 1)
    n_words = max_words if n_products <= depth else max(n_words, 1)

    probe_ids = id_lookup.orderBy(F.xxhash64("uniq_id"), "uniq_id").limit(_N_PROBES)
    probes = materialize(vectors.join(F.broadcast(probe_ids), "product", "left_semi"))
    exact_score = _sum_top_similarities(
        _brute_force_matches(probes, vectors, top_k), top_k
    )
    while True:
        postings = materialize(_top_products_per_word(vectors, depth))
        if n_words >= max_words and depth >= n_products:
            break
        score = _sum_top_similarities(
            _search(probes, vectors, postings, n_words, top_k), top_k
        )
        _log.info(
            "%d words, %d deep: the probes reach %.2f of %.2f",
            n_words,
            depth,
            score,
            exact_score,
        )
        if score >= target_share * exact_score:
            break
        release(postings)
        n_words = min(2 * n_words, max_words)
        depth = min(2 * depth, n_products)
    return _restore_product_ids(
        _top_matches(_search(vectors, vectors, postings, n_words, top_k), top_k),
        id_lookup,
        limit,
    )


def _build_unit_vectors(documents: DataFrame, n_products: int) -> DataFrame:
    """Build an L2-normalised TF-IDF vector per product, as ``words`` indices and ``weights``.

    Words unique to one product contribute to the norm and are then dropped.
    """
    tokens = documents.select("product", F.explode(words("text")).alias("term"))
    term_counts = materialize(tokens.groupBy("product", "term").count())
    terms = term_counts.groupBy("term").agg(F.count("*").alias("n_holders"))
    doc_freq = F.col("n_holders")
    vocabulary = materialize(
        number_rows(terms.filter(doc_freq < n_products), [], ["term"], "word")
    )
    tf_idf = F.col("count") * F.log(n_products / doc_freq)
    entry = F.struct("word", tf_idf.alias("weight"), (doc_freq > 1).alias("is_shared"))
    squared_weights = F.transform("entries.weight", lambda x: x * x)
    return (
        lookup_join(term_counts, vocabulary, ["term"], row_id="product")
        .groupBy("product")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .withColumn("length", evaluate_once(F.sqrt(_array_sum(squared_weights))))
        .withColumn("entries", F.filter("entries", lambda x: x["is_shared"]))
        .select(
            "product",
            F.col("entries.word").alias("words"),
            F.transform("entries.weight", lambda x: x / F.col("length")).alias(
                "weights"
            ),
        )
    )


def _top_products_per_word(vectors: DataFrame, depth: int) -> DataFrame:
    """Return the top ``depth`` products by weight for each ``word``."""
    postings = vectors.select("product", F.inline(F.arrays_zip("words", "weights")))
    top_postings = top_n_per_group(
        postings, ["words"], [F.desc("weights"), "product"], depth
    )
    return top_postings.select("product", F.col("words").alias("word"))


def _search(
    query_vectors: DataFrame,
    vectors: DataFrame,
    postings: DataFrame,
    n_words: int,
    limit: int,
) -> DataFrame:
    """Find each query's nearest neighbours in the postings of each of its highest-weighted words.

    Vectors are shuffled once per word, not once per pair. Hot words are salted into tiles.
    """
    top_words = F.slice(
        F.sort_array(F.arrays_zip("weights", "words"), asc=False), 1, n_words
    )
    queries = query_vectors.withColumn("word", F.explode(top_words["words"]))
    matched_postings = postings.join(
        queries.select("word").distinct(), "word", "left_semi"
    )
    candidates = matched_postings.join(vectors, "product")

    tile_rows = max_tile_rows(vectors.sparkSession)
    tile_key = ["word"]
    if hot_keys := find_hot_keys(queries, ["word"], tile_rows):
        queries = hot_keys.scatter(queries, "product", "row")
        candidates = hot_keys.replicate(candidates, "row")
        tile_key.append("row")
    if hot_keys := find_hot_keys(postings, ["word"], tile_rows):
        queries = hot_keys.replicate(queries, "col")
        candidates = hot_keys.scatter(candidates, "product", "col")
        tile_key.append("col")
    # Most tiles are tiny, so batch them to reduce Python call overhead.
    n_bundles = 1 + (query_vectors.count() * n_words + postings.count()) // tile_rows
    return (
        queries.withColumn("asks", F.lit(True))
        .unionByName(candidates.withColumn("asks", F.lit(False)))
        .withColumn("bundle", F.pmod(F.xxhash64(*tile_key), F.lit(n_bundles)))
        .groupBy("bundle")
        .applyInArrow(
            lambda table: cosines.nearest_in_tiles(table, tile_key, limit),
            cosines.MATCHES_SCHEMA,
        )
    )


def _brute_force_matches(
    probes: DataFrame, vectors: DataFrame, limit: int
) -> DataFrame:
    """Find the exact nearest neighbours of a small probe set within each batch of vectors."""
    queries = probes.toArrow().combine_chunks()

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from cosines.nearest(
                queries, pa.table(batch).sort_by("product"), limit
            )

    return ensure_parallelism(vectors).mapInArrow(
        search_batches, cosines.MATCHES_SCHEMA
    )


def _top_matches(matches: DataFrame, limit: int) -> DataFrame:
    """Return each product's top matches, deduplicating pairs found through multiple words."""
    deduplicated = matches.repartition("product").distinct()
    rounded = deduplicated.withColumn(
        "rounded", F.rint(F.col("similarity") * cosines.TIE_SCALE)
    )
    return top_n_per_group(rounded, ["product"], [F.desc("rounded"), "other"], limit)


def _sum_top_similarities(matches: DataFrame, limit: int) -> float:
    # Sum as integers so that the result does not depend on row order.
    total = (
        _top_matches(matches, limit)
        .agg(F.sum(F.col("rounded").cast("bigint")))
        .first()[0]
    )
    return (total or 0) / cosines.TIE_SCALE


def _restore_product_ids(
    matches: DataFrame, id_lookup: DataFrame, limit: int
) -> DataFrame:
    """Rank the matches and map product indices back to their original ids."""
    pairs = matches.select("product", "other", "similarity")
    ranked = materialize(
        top_n_per_group(pairs, ["product"], [F.desc("similarity"), "other"], limit)
    )
    neighbours = lookup_join(
        ranked, id_lookup.toDF("other", "similar_id"), ["other"], row_id="product"
    )
    return neighbours.join(id_lookup, "product").select(
        "uniq_id", "position", "similar_id", "similarity"
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
