"""Build and analyse the graph of links between related products."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import trim_whitespace
from shelfmark.operators import graphs
from shelfmark.operators.products import current_products, top_category
from shelfmark.operators.unnesting import ITEM_SEPARATOR, split_on_literal
from shelfmark.plans.lineage import materialize, materialize_and_count
from shelfmark.plans.skew import find_hot_keys, lookup_join

# Maps each link kind to the product column that lists those links.
LINK_LISTS = {
    "bought": "customers_who_bought_this_item_also_bought",
    "viewed": "items_customers_buy_after_viewing_this_item",
}


class AlsoBoughtNetwork(NamedTuple):
    """The also-bought network, using each product's ``id_prod`` as a compact vertex id."""

    vertices: DataFrame
    """One row per product: ``vertex``, ``uniq_id``."""
    edges: DataFrame
    """One row per link between two products: ``source``, ``target``, ``uniq_id``, ``target_id``."""


def related_product_links(products: DataFrame) -> DataFrame:
    """Return one row per link kind, product and target, with ``known`` and ``mutual`` flags."""
    link_structs = (
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("list"))
        for kind, column in LINK_LISTS.items()
    )
    latest_products = current_products(products, *LINK_LISTS.values())
    links = materialize(
        latest_products.select("uniq_id", F.inline(F.array(*link_structs)))
        .select(
            "kind",
            "uniq_id",
            F.posexplode(_extract_target_ids()).alias("position", "target_id"),
        )
        .filter(_is_valid_link())
        .groupBy("kind", "uniq_id", "target_id")
        .agg(F.min("position").alias("position"))
    )
    known_targets = products.select(
        F.col("uniq_id").alias("target_id"), _flag("known")
    ).distinct()
    reversed_links = links.select(
        "kind",
        F.col("target_id").alias("uniq_id"),
        F.col("uniq_id").alias("target_id"),
        _flag("mutual"),
    )
    return (
        lookup_join(links, known_targets, ["target_id"], "left", row_id="uniq_id")
        .join(reversed_links, ["kind", "uniq_id", "target_id"], "left")
        .fillna(False, ["known", "mutual"])
    )


def build_also_bought_network(products: DataFrame) -> AlsoBoughtNetwork:
    """Build and materialize the also-bought network for reuse by iterative algorithms."""
    latest_products = materialize(current_products(products, _also_bought_list()))
    vertices = latest_products.select(F.col("id_prod").alias("vertex"), "uniq_id")
    links = _explode_distinct_links(
        latest_products.withColumnRenamed("id_prod", "source")
    )
    targets = vertices.withColumnsRenamed({"vertex": "target", "uniq_id": "target_id"})
    edges = lookup_join(links, targets, ["target_id"], row_id="source")
    return AlsoBoughtNetwork(vertices, materialize(edges))


def category_cross_sell(products: DataFrame) -> DataFrame:
    """Compute the also-bought link count, share and lift for each ordered pair of categories."""
    # Wrap categories in structs to make the joins null-safe.
    latest_products = materialize(
        current_products(
            products, _also_bought_list(), F.struct(top_category()).alias("origin")
        )
    )
    targets = latest_products.select(
        F.col("uniq_id").alias("target_id"), F.col("origin").alias("goal")
    )
    pair_counts, n_pairs = materialize_and_count(
        lookup_join(
            _explode_distinct_links(latest_products),
            targets,
            ["target_id"],
            row_id="id_prod",
        )
        .groupBy("origin", "goal")
        .agg(F.count("*").alias("n_links"))
    )
    pair_stats = pair_counts
    for endpoint, other_endpoint in (("origin", "goal"), ("goal", "origin")):
        totals = pair_counts.groupBy(endpoint).agg(
            F.sum("n_links").alias(f"{endpoint}_links")
        )
        hot_keys = find_hot_keys(pair_counts, [endpoint], max_rows=n_pairs)
        pair_stats = lookup_join(
            pair_stats, totals, [endpoint], row_id=other_endpoint, hot=hot_keys
        )
    share = F.col("n_links") / F.col("origin_links")
    expected_share = F.col("goal_links") / pair_counts.agg(F.sum("n_links")).scalar()
    return pair_stats.select(
        F.col("origin.category").alias("from_category"),
        F.col("goal.category").alias("to_category"),
        "n_links",
        share.alias("share"),
        (share / expected_share).alias("lift"),
    )


def also_bought_rank(network: AlsoBoughtNetwork) -> DataFrame:
    """Compute each product's in-degree and PageRank."""
    scored = graphs.page_rank(
        network.vertices, network.edges.select("source", "target")
    )
    in_degrees = network.edges.groupBy(F.col("target").alias("vertex")).count()
    n_in = F.coalesce("count", F.lit(0)).alias("n_in")
    return scored.join(in_degrees, "vertex", "left").select("uniq_id", n_in, "score")


def product_families(network: AlsoBoughtNetwork) -> DataFrame:
    """Assign each product to a family, defined as its weakly connected component."""
    components = graphs.connected_components(network.edges)
    return _label_groups(network.vertices, components, "family")


def also_bought_communities(network: AlsoBoughtNetwork) -> DataFrame:
    """Assign each product to a community with dense internal links and sparse external ones."""
    undirected_edges = network.edges.select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
        F.lit(1).alias("weight"),
    )
    communities = graphs.modularity_communities(undirected_edges.distinct())
    return _label_groups(network.vertices, communities, "community")


def hops_to_product(network: AlsoBoughtNetwork, target_id: str) -> DataFrame:
    """Return the shortest path length and next hop for each product that can reach the target."""
    paths = graphs.shortest_paths_to(
        network.vertices.filter(F.col("uniq_id") == target_id).select(
            F.col("uniq_id").alias("vertex")
        ),
        network.edges.select(
            F.col("uniq_id").alias("source"), F.col("target_id").alias("target")
        ),
    )
    return paths.withColumnsRenamed({"vertex": "uniq_id", "next": "next_id"})


def _also_bought_list() -> Column:
    return F.col(LINK_LISTS["bought"]).alias("list")


def _flag(name: str) -> Column:
    return F.lit(True).alias(name)


def _extract_target_ids() -> Column:
    """Extract the target product id from each entry in the ``list`` column."""
    entries = split_on_literal("list", ITEM_SEPARATOR)
    return F.transform(
        entries, lambda entry: trim_whitespace(F.substring_index(entry, "/", -1))
    )


def _is_valid_link() -> Column:
    return (F.col("target_id") != "") & (F.col("target_id") != F.col("uniq_id"))


def _explode_distinct_links(df: DataFrame) -> DataFrame:
    """Explode ``list`` into one row per distinct ``target_id``, without a shuffle."""
    links = df.withColumn(
        "target_id", F.explode(F.array_distinct(_extract_target_ids()))
    )
    return links.filter(_is_valid_link()).drop("list")


def _label_groups(vertices: DataFrame, groups: DataFrame, prefix: str) -> DataFrame:
    """Label products with their group's smallest id and size. Unlinked products are singletons."""
    joined = vertices.join(groups, "vertex", "left")
    members = materialize(
        joined.select("uniq_id", F.coalesce("group", "vertex").alias("group"))
    )
    group_stats = members.groupBy("group").agg(
        F.min("uniq_id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return lookup_join(members, group_stats, ["group"], row_id="uniq_id").drop("group")
