"""Recommend products based on review history.

Products that share reviewers are clustered into interest groups. A product's score for a reviewer
is the number of products they reviewed in its group, multiplied by the product's share of that
group's audience. The top-scoring products are therefore the most popular ones in each group, so
the exact top N can be found without scoring every reviewer-product pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.models.common import evaluate_against_baseline
from shelfmark.operators.graphs import modularity_communities
from shelfmark.operators.reviews import reviews_with_author
from shelfmark.plans.lineage import (
    broadcast_if_small,
    prepare_semi_join_keys,
    materialize,
    materialize_and_count,
)
from shelfmark.plans.ordered import number_rows
from shelfmark.plans.ranking import top_n_per_group
from shelfmark.plans.skew import find_hot_keys, lookup_join, shuffle_partitions
from shelfmark.session import ROWS_PER_TASK_CONF, get_setting

# Reviewers with at least this many products have their latest one held out.
MIN_PRODUCTS_TO_HOLD_OUT = 3

# Standard modularity (resolution 1) would merge niches into groups too broad for personalization.
RESOLUTION = 5.0

_PAIR_KEYS = ["reviewer", "uniq_id"]


def review_history(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews to one row per ``reviewer`` and ``uniq_id``, and materialize the result.

    ``held_out`` flags rows excluded from training; ``is_tested`` flags all rows of their reviewers.
    """
    regular_rows, hot_rows = _split_hot_reviewers(
        reviews_with_author(reviews).select(*_PAIR_KEYS, "review_id")
    )
    pairs = (
        df.groupBy(*_PAIR_KEYS).agg(F.max("review_id").alias("review_id"))
        for df in (regular_rows.repartition("reviewer"), hot_rows)
    )
    history = _with_reviewer_totals(
        *pairs, n_products=F.count("*"), latest_id=F.max("review_id")
    )
    is_tested = F.col("n_products") >= MIN_PRODUCTS_TO_HOLD_OUT
    held_out = is_tested & F.col("review_id").eqNullSafe(F.col("latest_id"))
    return materialize(
        history.select(
            *_PAIR_KEYS, held_out.alias("held_out"), is_tested.alias("is_tested")
        )
    )


def recommend_products(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return each reviewer's top ``limit`` unseen products, backfilled by global popularity."""
    training = _get_training_pairs(history)
    reviewer_counts, n_products = materialize_and_count(
        _count_reviewers_per_product(training)
    )
    products = _build_interest_groups(training, reviewer_counts)
    product_ranks = products.select("uniq_id", "first", "last", "place")
    seen = lookup_join(training, product_ranks, ["uniq_id"], "left", row_id="reviewer")
    group_candidates = _first_unseen_ranks(seen, limit)

    candidate_counts = group_candidates.groupBy("reviewer").agg(
        F.sum(F.size("places")).alias("n_new")
    )
    fallback_reviewers = prepare_semi_join_keys(
        candidate_counts.filter(F.col("n_new") < limit).select("reviewer")
    )
    fallback_history = training.join(fallback_reviewers, "reviewer", "left_semi")
    fallback_candidates, popular = _get_popular_candidates(
        fallback_history, reviewer_counts, limit, first=n_products + 1
    )

    # A zero share ranks global fallback products below any product from an interest group.
    rankings = products.drop("first", "last").unionByName(
        popular.withColumn("share", F.lit(0.0))
    )
    return _top_unseen_products(
        group_candidates.unionByName(fallback_candidates), rankings, limit
    )


def evaluate_recommendations(
    history: DataFrame, recommended: DataFrame, limit: int = 10
) -> DataFrame:
    """Compare the hit rate on held-out products with a popularity baseline."""
    training = _get_training_pairs(history)
    held_out = history.filter("held_out")
    tested_history = _get_training_pairs(history.filter("is_tested"))
    popular = _lookup_ranked_products(
        *_get_popular_candidates(
            tested_history, materialize(_count_reviewers_per_product(training)), limit
        )
    )
    # Few recommendations are hits, so prefilter them by pair hash before the shuffle.
    pair_hash = F.xxhash64(*_PAIR_KEYS).alias("pair_hash")
    held_out_hashes = prepare_semi_join_keys(held_out.select(pair_hash))
    for name, df in {"model": recommended, "popular": popular}.items():
        likely_hits = df.select(*_PAIR_KEYS, pair_hash).join(
            held_out_hashes, "pair_hash", "left_semi"
        )
        held_out = held_out.join(
            likely_hits.select(*_PAIR_KEYS, F.lit(1).alias(name)), _PAIR_KEYS, "left"
        )

    def hit_rate(hit_col: str) -> Column:
        return F.try_divide(F.count(hit_col), F.count("*"))

    return evaluate_against_baseline(
        held_out, "hit rate", hit_rate("model"), hit_rate("popular")
    )


def _get_training_pairs(history: DataFrame) -> DataFrame:
    return history.filter(~F.col("held_out")).select(*_PAIR_KEYS)


def _count_reviewers_per_product(training: DataFrame) -> DataFrame:
    return training.groupBy("uniq_id").agg(F.count("*").alias("audience"))


def _split_hot_reviewers(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows between regular reviewers and hot reviewers with too many rows for one task."""
    hot_keys = find_hot_keys(df, ["reviewer"])
    return hot_keys.separate(df) if hot_keys else (df, df.limit(0))


def _with_reviewer_totals(
    regular_rows: DataFrame, hot_rows: DataFrame, **aggs: Column
) -> DataFrame:
    """Add the named per-reviewer aggregates to the regular and hot rows, and return their union."""
    window = Window.partitionBy("reviewer")
    with_totals = regular_rows.withColumns(
        {name: agg.over(window) for name, agg in aggs.items()}
    )
    hot_totals = hot_rows.groupBy("reviewer").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    return with_totals.unionByName(hot_rows.join(F.broadcast(hot_totals), "reviewer"))


def _build_interest_groups(
    training: DataFrame, reviewer_counts: DataFrame
) -> DataFrame:
    """Return each product's ``audience``, ``share`` of its group's audience and rank (``place``).

    The groups' popularity rankings are concatenated, each spanning ranks ``first`` to ``last``.
    """
    # Link each reviewer's products to one anchor product, connecting them with one edge per review.
    anchor = F.min(F.struct(F.xxhash64(*_PAIR_KEYS), "uniq_id"))
    edges = (
        _with_reviewer_totals(*_split_hot_reviewers(training), anchor=anchor)
        .select(
            F.col("uniq_id").alias("source"), F.col("anchor.uniq_id").alias("target")
        )
        .withColumn("weight", F.lit(1))
        .filter(F.col("source") != F.col("target"))
    )
    communities = modularity_communities(edges, RESOLUTION)
    groups = communities.withColumnRenamed("vertex", "uniq_id")
    with_groups = reviewer_counts.join(groups, "uniq_id", "left")
    products = with_groups.withColumn("group", F.coalesce("group", "uniq_id"))
    ranked = number_rows(
        products, [], ["group", F.desc("audience"), "uniq_id"], "place"
    )
    group_totals = ranked.groupBy("group").agg(
        F.sum("audience").alias("total"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )
    share = (F.col("audience") / F.col("total")).alias("share")
    return materialize(
        lookup_join(
            ranked, materialize(group_totals), ["group"], row_id="uniq_id"
        ).select("uniq_id", "audience", share, "first", "last", "place")
    )


def _get_popular_candidates(
    seen: DataFrame, reviewer_counts: DataFrame, limit: int, first: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return each reviewer's top unseen ranks by global popularity, and the ranking itself."""
    ranking = number_rows(
        reviewer_counts, [], [F.desc("audience"), "uniq_id"], "place", start=first
    )
    seen_ranks = lookup_join(
        seen, ranking.drop("audience"), ["uniq_id"], "left", row_id="reviewer"
    )
    rank_bounds = {
        "first": F.lit(first),
        "last": F.lit(first + reviewer_counts.count() - 1),
    }
    return _first_unseen_ranks(seen_ranks.withColumns(rank_bounds), limit), ranking


def _first_unseen_ranks(seen: DataFrame, limit: int) -> DataFrame:
    """Return ``n_known`` and the top ``limit`` unseen ranks (``places``) per reviewer and ranking.

    The n-th unseen product is at position n, plus one for each seen product with fewer than n
    unseen products ahead of it. Only ``limit`` counts are needed, regardless of history size.
    """
    keys = ["reviewer", "first", "last"]
    first_rank = F.col("first")
    seen_ranks = materialize(seen.select(*keys, "place"))
    numbered = number_rows(
        seen_ranks, keys, [F.asc_nulls_last("place")], "known_ahead", start=0
    )
    unseen_ahead = F.least(
        F.col("place") - first_rank - F.col("known_ahead"), F.lit(limit)
    )
    run_lengths = numbered.groupBy(*keys, unseen_ahead.alias("new_ahead")).count()
    reviewer_runs = run_lengths.groupBy(*keys).agg(
        F.sum("count").alias("n_known"),
        F.collect_list(F.struct("new_ahead", "count")).alias("runs"),
    )

    def get_nth_unseen_rank(n: Column) -> Column:
        def skip_seen_run(acc: Column, run: Column) -> Column:
            return acc + F.when(run["new_ahead"] < n, run["count"]).otherwise(0)

        return F.aggregate("runs", (first_rank + n - 1).cast("bigint"), skip_seen_run)

    unseen_ranks = F.transform(
        F.sequence(F.lit(1), F.lit(max(limit, 1))), get_nth_unseen_rank
    )
    valid_ranks = F.filter(unseen_ranks, lambda rank: rank <= F.col("last"))
    return materialize(
        reviewer_runs.select("reviewer", "n_known", valid_ranks.alias("places"))
    )


def _lookup_ranked_products(candidates: DataFrame, rankings: DataFrame) -> DataFrame:
    """Look up the product at each rank in a reviewer's ``places``.

    Rows are repartitioned by reviewer before the ranks are exploded. Few distinct ranks are needed,
    so their products can usually be broadcast, which avoids shuffling the exploded candidates.
    """
    spark = candidates.sparkSession
    rank = F.explode("places").alias("place")
    n_partitions = max(
        shuffle_partitions(spark),
        candidates.count() // get_setting(spark, ROWS_PER_TASK_CONF),
    )
    product_lookup = rankings.join(
        prepare_semi_join_keys(materialize(candidates.select(rank).distinct())),
        "place",
        "left_semi",
    )
    exploded = candidates.repartition(n_partitions, "reviewer").select(
        "reviewer", "n_known", rank
    )
    return exploded.join(broadcast_if_small(product_lookup), "place")


def _top_unseen_products(
    candidates: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    score = F.max(F.col("n_known") * F.col("share")).alias("score")
    scored = (
        _lookup_ranked_products(candidates, rankings)
        .groupBy(*_PAIR_KEYS, "audience")
        .agg(score)
    )
    sort_keys = [F.desc("score"), F.desc("audience"), "uniq_id"]
    top_products = top_n_per_group(scored, ["reviewer"], sort_keys, limit)
    return top_products.select("reviewer", "position", "uniq_id")
