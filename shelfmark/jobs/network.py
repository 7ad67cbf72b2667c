"""Graph analysis jobs for the links between related products."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.jobs.querying import FEATURED_PRODUCT
from shelfmark.operators import links
from shelfmark.plans.lineage import keeping_only_the_result
from shelfmark.sources.folders import resolve_output_folder, temporary_scope
from shelfmark.sources.snapshots import write_snapshot
from shelfmark.sources.tables import DataDir, read_table


@temporary_scope()
def related_product_links(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Explode both related-product lists into an edge table, flagging dangling and mutual links."""
    edges = links.related_product_links(read_table(spark, data_dir, "produits"))
    return write_snapshot(
        edges, f"{resolve_output_folder(spark, out_dir)}/product_links"
    )


def category_cross_sell(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the also-bought link count, share and lift for each category pair."""
    return links.category_cross_sell(read_table(spark, data_dir, "produits"))


@keeping_only_the_result
def also_bought_rank(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank products by centrality in the also-bought network."""
    return links.also_bought_rank(_load_also_bought_network(spark, data_dir))


@keeping_only_the_result
def product_families(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group products into families, the connected components of the also-bought network."""
    return links.product_families(_load_also_bought_network(spark, data_dir))


@keeping_only_the_result
def also_bought_communities(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Detect communities of co-purchased products in the also-bought network."""
    return links.also_bought_communities(_load_also_bought_network(spark, data_dir))


@keeping_only_the_result
def hops_to_product(
    spark: SparkSession, data_dir: DataDir, *, product_id: str = FEATURED_PRODUCT
) -> DataFrame:
    """Find the length and next hop of each product's shortest also-bought path to the target."""
    return links.hops_to_product(_load_also_bought_network(spark, data_dir), product_id)


def _load_also_bought_network(
    spark: SparkSession, data_dir: DataDir
) -> links.AlsoBoughtNetwork:
    return links.build_also_bought_network(read_table(spark, data_dir, "produits"))
