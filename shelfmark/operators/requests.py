"""Validation and per-route batch processing of logged read requests.

Requests are never cross joined with the data. Each route rewrites its predicate as an equi-join on
a rank, tree node, substring or id, so cost scales only with input and output size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import parse_iso_date
from shelfmark.functions.numbers import round_to_tenth
from shelfmark.functions.text import null_unless_matches, concat_matching_names
from shelfmark.operators import lookups
from shelfmark.operators.substring_search import match_searches
from shelfmark.operators.summaries import union_by_name
from shelfmark.plans.lineage import (
    keeping_only_the_result,
    materialize,
    materialize_and_count,
)
from shelfmark.plans.ordered import with_preceding_aggregates, number_rows
from shelfmark.plans.ranking import (
    top_n_per_group,
    answer_by_limit_size,
    join_top_n,
    join_rank_ranges,
)
from shelfmark.plans.skew import find_hot_keys, lookup_join, max_tile_rows, tiled_join

ROUTE_PARAMETERS = {
    "categories": (),
    "manufacturers": ("nb",),
    "offers": ("uniq_id",),
    "price_range": ("mini", "maxi", "nb"),
    "product": ("id_prod",),
    "reviews": ("date_comm",),
    "search": ("mot", "nb"),
    "spread": ("ecart", "nb"),
}

_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_ROW_LIMIT_PATTERN = "[0-9]{1,9}"
# Growth factor for the upper bound of each successive range of exchanges searched.
_RANGE_GROWTH = 8


def check_requests(reads: DataFrame) -> DataFrame:
    """Deduplicate requests, list their missing or malformed parameters and add a ``valid`` flag."""
    route = F.col("route")
    invalid_conditions = {
        name: route.isin(_routes_with_parameter(name)) & value.isNull()
        for name, value in sorted(_parse_parameters().items())
    }
    invalid_params = F.when(
        route.isin(*ROUTE_PARAMETERS), concat_matching_names(invalid_conditions)
    ).otherwise("route")
    validated = reads.distinct().withColumn("invalid_params", invalid_params)
    return validated.withColumn("valid", F.col("invalid_params") == "")


def valid_requests(reads: DataFrame, route: str) -> DataFrame:
    """Return a route's distinct valid requests with typed parameters. ``nb`` becomes ``limit``."""
    param_names = ROUTE_PARAMETERS[route]
    parsed_params = _parse_parameters()
    requests = reads.filter(F.col("route") == route).select(
        "request_id", *(parsed_params[name].alias(name) for name in param_names)
    )
    return requests.dropna().distinct().withColumnRenamed("nb", "limit")


def answer_price_range_requests(reads: DataFrame, products: DataFrame) -> DataFrame:
    """Return the most expensive products within the bounds of each ``price_range`` request.

    Products and bounds are sorted together once. A running count of preceding products gives each
    product its rank and each request its range of matching ranks.
    """
    is_product = F.isnotnull("id_prod")
    # On price ties, the upper bound sorts before the products and the lower bound after them.
    upper = F.struct(F.col("maxi").alias("price"), F.lit(-1).alias("side"))
    lower = F.struct(F.col("mini").alias("price"), F.lit(1).alias("side"))
    bounds = valid_requests(reads, "price_range").select(
        "request_id", "limit", F.inline(F.array(upper, lower))
    )
    priced_products = products.filter(F.isnotnull("price")).select(
        "id_prod", "uniq_id", "product_name", "price", "stock", F.lit(0).alias("side")
    )
    price_order, *tie_breakers = lookups.product_price_desc_order()
    merged = with_preceding_aggregates(
        union_by_name([priced_products, bounds]),
        [],
        [price_order, "side", *tie_breakers, "request_id"],
        sums={"rank": is_product.cast("bigint")},
    )
    ranges = (
        merged.filter(~is_product)
        .groupBy("request_id", "limit")
        .agg(
            F.min_by("rank", "side").alias("first"),
            F.max_by("rank", "side").alias("end"),
        )
        .withColumn("last", F.least("end", F.col("first") + F.col("limit")) - 1)
    )
    ranked = merged.filter(is_product).select(
        "rank", "id_prod", "product_name", "price", "stock"
    )
    return join_rank_ranges(materialize(ranges), ranked, row_id="request_id").select(
        "request_id",
        (F.col("rank") - F.col("first") + 1).cast("int").alias("position"),
        "id_prod",
        "product_name",
        round_to_tenth(F.col("price")).alias("prix"),
        "stock",
    )


def answer_spread_requests(reads: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the first products by id whose spread exceeds each ``spread`` request's threshold."""
    requests = (
        valid_requests(reads, "spread")
        .filter(F.col("limit") > 0)
        .withColumnRenamed("ecart", "threshold")
    )
    spreads = lookups.price_spreads(offers)

    def answer_batch(batch: DataFrame, longest: int) -> DataFrame:
        thresholds = batch.groupBy("threshold").agg(F.max("limit").alias("limit"))
        matches = _first_spreads_above(thresholds, spreads, longest)
        return join_top_n(
            batch, matches, ["threshold"], row_id="request_id", longest=longest
        )

    results = answer_by_limit_size(requests, answer_batch)
    return results.select("request_id", "position", "uniq_id", "mini", "maxi", "ecart")


def answer_search_requests(reads: DataFrame, questions: DataFrame) -> DataFrame:
    """Return the first exchanges that contain each ``search`` request's term.

    Search terms are deduplicated across requests. The exchanges are sorted once and scanned in
    exponentially growing ranges, and a search stops early once it has enough matches for its
    requests. A very common term therefore costs no more than a rare one.
    """
    requests = valid_requests(reads, "search").filter(F.col("limit") > 0)
    ranked = materialize(
        number_rows(questions, [], lookups.CONVERSATION_ORDER, "rank", start=0)
    )

    def answer_batch(batch: DataFrame, longest: int) -> DataFrame:
        searches = batch.groupBy("mot").agg(F.max("limit").alias("n_missing"))
        match_ranks = _first_matches(searches, ranked, longest)
        matches = lookup_join(match_ranks, ranked, ["rank"], row_id="mot")
        return join_top_n(batch, matches, ["mot"], row_id="request_id", longest=longest)

    results = answer_by_limit_size(requests, answer_batch)
    return results.select(
        "request_id", "position", "question_id", "uniq_id", "conversation"
    )


def answer_offer_requests(reads: DataFrame, offers: DataFrame) -> DataFrame:
    """Return all offers for each ``offers`` request's product, ranking them once per product."""
    requests = valid_requests(reads, "offers")
    offers = offers.filter(F.isnotnull("uniq_id"))
    hot_keys = find_hot_keys(offers, ["uniq_id"])
    requested_ids = requests.select("uniq_id").distinct()
    matched = lookup_join(
        offers, requested_ids, ["uniq_id"], "left_semi", row_id="offer_id", hot=hot_keys
    )
    ranked = number_rows(
        matched, ["uniq_id"], lookups.offer_price_desc_order(), hot=hot_keys
    )
    results = tiled_join(
        requests,
        materialize(ranked),
        ["uniq_id"],
        left_id="request_id",
        right_id="offer_id",
    )
    return results.select(
        "request_id",
        F.col("position").cast("int"),
        "offer_id",
        "uniq_id",
        "revendeur",
        "prix",
    )


def answer_manufacturer_requests(reads: DataFrame, products: DataFrame) -> DataFrame:
    """Return the largest manufacturers for each ``manufacturers`` request, up to its limit."""
    requests = valid_requests(reads, "manufacturers")
    max_limit = _get_max_limit(requests)
    ranked = lookups.top_manufacturers(products, max_limit)
    results = join_top_n(requests, ranked, [], row_id="request_id", longest=max_limit)
    return results.select("request_id", *ranked.columns)


def reviews_of_requested_days(reads: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the reviews for each date in a ``reviews`` request, with that date's request count."""
    requested_dates = (
        valid_requests(reads, "reviews")
        .groupBy(F.col("date_comm").alias("date_clean"))
        .agg(F.count("*").alias("n_requests"))
    )
    # Safe to broadcast at any log size: four-digit years allow fewer than 3.7 million dates.
    return reviews.join(F.broadcast(requested_dates), "date_clean").select(
        "review_id", "date_clean", "resume", "note", "commentaire", "n_requests"
    )


def _parse_parameters() -> dict[str, Column]:
    """Return a typed column per parameter, with defaults applied; null if missing or malformed."""
    spread = F.coalesce("ecart", F.lit("0"))
    limit = F.coalesce("nb", F.lit(str(lookups.DEFAULT_LIMIT)))
    return {
        "id_prod": F.col("id_prod"),
        "uniq_id": F.col("uniq_id"),
        "mini": null_unless_matches(F.col("mini"), _DECIMAL_PATTERN).cast("double"),
        "maxi": null_unless_matches(F.col("maxi"), _DECIMAL_PATTERN).cast("double"),
        "ecart": null_unless_matches(spread, _DECIMAL_PATTERN).cast("double"),
        "nb": null_unless_matches(limit, _ROW_LIMIT_PATTERN).cast("int"),
        "mot": F.col("mot"),
        "date_comm": parse_iso_date(F.col("date_comm")),
    }


def _get_max_limit(requests: DataFrame) -> int:
    return requests.agg(F.max("limit")).first()[0] or 0


def _routes_with_parameter(parameter: str) -> list[str]:
    return [route for route, names in ROUTE_PARAMETERS.items() if parameter in names]


@keeping_only_the_result
def _first_matches(searches: DataFrame, ranked: DataFrame, longest: int) -> DataFrame:
    """Return ``rank`` and ``position`` for at least the first ``n_missing`` matches per search."""
    batches = []
    start = 0
    end = max_tile_rows(ranked.sparkSession)
    n_ranked = ranked.count()
    searches, n_pending = materialize_and_count(searches)
    while True:
        exchanges = ranked.filter(F.col("rank").between(start, end - 1))
        terms = searches.select("mot")
        matches = match_searches(exchanges, terms, text="conversation", row_id="rank")
        top_matches = top_n_per_group(
            matches.select("mot", "rank"), ["mot"], ["rank"], longest
        )
        batches.append(materialize(top_matches))
        start, end = end, end * _RANGE_GROWTH
        if start < n_ranked:
            searches, n_pending = materialize_and_count(
                searches.join(batches[-1].groupBy("mot").count(), "mot", "left")
                .select(
                    "mot",
                    (F.col("n_missing") - F.zeroifnull("count")).alias("n_missing"),
                )
                .filter(F.col("n_missing") > 0)
            )
        if start >= n_ranked or not n_pending:
            return top_n_per_group(
                union_by_name(batches).drop("position"), ["mot"], ["rank"], longest
            )


def _first_spreads_above(
    thresholds: DataFrame, spreads: DataFrame, longest: int
) -> DataFrame:
    """Return at least the first ``limit`` products whose price spread exceeds each threshold.

    A value's level is the number of thresholds below it. A spread exceeds a threshold if and only
    if its level is higher: the two levels share a bit prefix, followed by a 1 for the spread and a
    0 for the threshold. That prefix identifies a node in a binary trie. Each node keeps only its
    first products by id, and each threshold merges the candidates from its O(log n) nodes.
    """
    thresholds, n_thresholds = materialize_and_count(thresholds)
    is_threshold = F.isnotnull("threshold")
    with_levels = with_preceding_aggregates(
        union_by_name([spreads, thresholds]),
        [],
        [F.coalesce("ecart", "threshold"), is_threshold, "uniq_id"],
        sums={"level": is_threshold.cast("bigint")},
    )

    def explode_nodes(df: DataFrame, bit_value: int) -> DataFrame:
        bits = df.withColumn(
            "bit", F.explode(F.lit(list(range(n_thresholds.bit_length() or 1))))
        )
        matching_bits = bits.filter(F.bit_get("level", "bit") == bit_value)
        return matching_bits.withColumn("prefix", F.expr("shiftright(level, bit + 1)"))

    node_keys = ["bit", "prefix"]
    id_order = [F.asc_nulls_last("uniq_id")]
    product_nodes = explode_nodes(with_levels.filter(~is_threshold), 1).select(
        *node_keys, *spreads.columns
    )
    threshold_nodes = explode_nodes(with_levels.filter(is_threshold), 0).select(
        *node_keys, *thresholds.columns
    )
    top_per_node = top_n_per_group(product_nodes, node_keys, id_order, longest)
    joined = join_top_n(
        materialize(threshold_nodes),
        top_per_node,
        node_keys,
        row_id="threshold",
        longest=longest,
    )
    candidates = joined.select("threshold", *spreads.columns)
    return top_n_per_group(candidates, ["threshold"], id_order, longest)
