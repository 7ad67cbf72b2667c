"""Data quality checks and repair jobs for exports and stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import profiling, quality, refresh, relisting
from shelfmark.operators.records import DELETE
from shelfmark.operators.summaries import union_by_name
from shelfmark.plans.lineage import materialize
from shelfmark.schemas import LIST_POSITIONS, RAW_COLUMNS, TABLE_IDS
from shelfmark.sources.folders import resolve_output_folder, temporary_scope
from shelfmark.sources.ledgers import StoredTable
from shelfmark.sources.snapshots import write_snapshot
from shelfmark.sources.tables import DataDir, read_table


def profile_raw_catalog(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile every column of an export: null count, distinct count, maximum length and mode."""
    return profiling.profile_columns(
        read_table(spark, data_dir, "catalog_raw"), RAW_COLUMNS
    )


def cleaning_loss_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the raw values that cleaning would convert to null, by field and format."""
    return profiling.cleaning_loss_report(read_table(spark, data_dir, "catalog_raw"))


def catalog_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the products whose price, stock, rating or review count differs in a new export."""
    products = read_table(spark, data_dir, "produits")
    return refresh.catalog_changes(products, read_table(spark, data_dir, "catalog_raw"))


@temporary_scope()
def deduplicate_products(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate products, keeping the latest row per id and flagging conflicting duplicates."""
    target = StoredTable.read(spark, data_dir, "produits")
    deduplicated = quality.deduplicate_products(target.rows)
    return target.write_next(
        deduplicated, f"{resolve_output_folder(spark, out_dir)}/produits"
    )


@temporary_scope()
def purge_orphans(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine reviews, questions and offers with no parent product after deletes are applied."""
    out_dir = resolve_output_folder(spark, out_dir)
    deletes = read_table(spark, data_dir, "product_edits").filter(
        F.col("route") == DELETE
    )
    flagged_ids = materialize(
        quality.flag_surviving_ids(read_table(spark, data_dir, "produits"), deletes)
    )

    def purge_table(name: str) -> DataFrame:
        id_col = TABLE_IDS[name]
        is_orphan = F.isnotnull("reason")
        target = StoredTable.read(spark, data_dir, name)
        flagged = quality.mark_orphans(target.rows, flagged_ids, row_id=id_col)
        with temporary_scope():
            flagged = materialize(flagged)
            target.write_next(
                flagged.filter(~is_orphan).drop("reason"), f"{out_dir}/{name}"
            )
            orphans = write_snapshot(
                flagged.filter(is_orphan), f"{out_dir}/orphans/{name}"
            )
        return orphans.select(
            F.lit(name).alias("table_name"),
            F.col(id_col).alias("child_id"),
            "uniq_id",
            "reason",
        )

    return union_by_name(purge_table(name) for name in LIST_POSITIONS)


def reconcile_review_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile each product's declared review count and rating against its stored reviews."""
    products = read_table(spark, data_dir, "produits")
    return quality.reconcile_review_counts(
        products, read_table(spark, data_dir, "reviews")
    )


def repair_review_bodies(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Reassemble review bodies that were split at URLs, and trim titles, authors and bodies."""
    repaired = quality.repair_review_bodies(read_table(spark, data_dir, "reviews"))
    return write_snapshot(
        repaired, f"{resolve_output_folder(spark, out_dir)}/repaired_reviews"
    )


def unify_manufacturers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map manufacturer names that differ only in case or whitespace to a canonical name."""
    return quality.normalise_manufacturers(read_table(spark, data_dir, "produits"))


def offer_price_outliers(
    spark: SparkSession, data_dir: DataDir, *, factor: float = 3.0
) -> DataFrame:
    """Flag offers priced far from the product's median offer price as likely pricing errors."""
    return quality.offer_price_outliers(read_table(spark, data_dir, "vendeurs"), factor)


def copied_reviews(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find review bodies duplicated across several products, which may indicate paid reviews."""
    return quality.copied_reviews(read_table(spark, data_dir, "reviews"))


def match_relisted_products(
    spark: SparkSession, data_dir: DataDir, *, min_similarity: float = 0.8
) -> DataFrame:
    """Find products relisted under another id by fuzzy matching on product name."""
    products = read_table(spark, data_dir, "produits")
    return relisting.match_relisted_products(products, min_similarity)
