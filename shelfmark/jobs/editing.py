"""Jobs that apply and audit the product edit log.

Each product snapshot tracks the edits applied so far and the highest ID ever assigned. A job can
therefore safely read its own output: edits are applied idempotently and IDs are never reused.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import edit_history, maintenance, records
from shelfmark.operators.records import ADD, DELETE, UPDATE, accepted_calls
from shelfmark.plans.lineage import prepare_semi_join_keys, materialize
from shelfmark.plans.skew import lookup_join
from shelfmark.schemas import PRODUCT_FIELDS
from shelfmark.sources import documents
from shelfmark.sources.folders import resolve_output_folder, temporary_scope
from shelfmark.sources.ledgers import StoredTable
from shelfmark.sources.snapshots import get_next_version_path, write_snapshot
from shelfmark.sources.tables import DataDir, read_table


def conform_products(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Validate the JSON bodies of add and update requests and cast them to the product schema."""
    out_dir = resolve_output_folder(spark, out_dir)
    bodies_df = (
        _read_edits(spark, data_dir, ADD, UPDATE).select("edit_id", "body").distinct()
    )
    typed_df = materialize(records.conform_bodies(bodies_df))
    is_valid = (F.col("invalid_fields") == "").alias("valid")
    accepted_df = typed_df.filter(is_valid).select("edit_id", *PRODUCT_FIELDS)
    rejected_df = typed_df.filter(~is_valid).select("edit_id", "body", "invalid_fields")
    write_snapshot(accepted_df, f"{out_dir}/accepted_records")
    write_snapshot(rejected_df, f"{out_dir}/rejected_records")
    return typed_df.select("edit_id", is_valid, "invalid_fields", *PRODUCT_FIELDS)


@temporary_scope()
def append_products(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Append the products from all valid add requests with new IDs, without deduplicating them."""
    out_dir = resolve_output_folder(spark, out_dir)
    products = StoredTable.read(spark, data_dir, "produits")
    adds_df = accepted_calls(
        _validate_and_quarantine_edits(spark, data_dir, out_dir, ADD), ADD
    )
    new_edits_df = products.not_yet_taken_in(adds_df, "edit_id")
    appended_df = maintenance.append_products(
        products.rows, new_edits_df, highest_id=products.highest_id
    )
    return products.write_next(appended_df, f"{out_dir}/produits", edit_id=new_edits_df)


@temporary_scope()
def patch_products(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    out_dir: str | None = None,
    skip_blank: bool = True,
) -> DataFrame:
    """Apply all valid update requests. Null values are ignored, as are 0 and "" by default."""
    out_dir = resolve_output_folder(spark, out_dir)
    patches_df = accepted_calls(
        _validate_and_quarantine_edits(spark, data_dir, out_dir, UPDATE), UPDATE
    )
    products = StoredTable.read(spark, data_dir, "produits")
    new_edits_df, pending_df = _get_pending_edits(patches_df, products)
    patched_df = maintenance.patch_products(
        products.rows, pending_df, skip_blank=skip_blank
    )
    return products.write_next(patched_df, f"{out_dir}/produits", edit_id=new_edits_df)


@temporary_scope()
def delete_products(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Apply product delete requests without cascading to reviews, questions or offers."""
    products = StoredTable.read(spark, data_dir, "produits")
    deletes_df = (
        _read_edits(spark, data_dir, DELETE).select("edit_id", "id_prod").distinct()
    )
    new_edits_df = products.not_yet_taken_in(deletes_df, "edit_id")
    remaining_df = maintenance.delete_products(products.rows, new_edits_df)
    return products.write_next(
        remaining_df,
        f"{resolve_output_folder(spark, out_dir)}/produits",
        edit_id=new_edits_df,
    )


@temporary_scope()
def apply_edit_log(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Merge all logged adds, updates and deletes into a new snapshot of the product table."""
    out_dir = resolve_output_folder(spark, out_dir)
    edits_df = accepted_calls(
        _validate_and_quarantine_edits(spark, data_dir, out_dir), ADD, UPDATE, DELETE
    )
    products = StoredTable.read(spark, data_dir, "produits")
    new_edits_df, pending_df = _get_pending_edits(edits_df, products)
    merged_df = maintenance.apply_edit_log(
        products.rows, pending_df, products.highest_id
    )
    return products.write_next(merged_df, f"{out_dir}/produits", edit_id=new_edits_df)


@temporary_scope()
def export_index_changes(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Export the edit log's net creates, partial updates and deletes for a search index.

    Each run writes a complete set of bulk files that supersedes the previous run's.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    edits_df = accepted_calls(
        _validate_and_quarantine_edits(spark, data_dir, out_dir), ADD, UPDATE, DELETE
    )
    products = StoredTable.read(spark, data_dir, "produits")
    _, pending_df = _get_pending_edits(edits_df, products)
    changes_df = maintenance.net_changes(products.rows, pending_df, products.highest_id)
    export_df = documents.export_changes(changes_df, "produits", "id_prod")
    snapshot_df = write_snapshot(export_df, f"{out_dir}/index_changes")
    documents.write_bulk_files(
        snapshot_df, get_next_version_path(spark, f"{out_dir}/documents/changes")
    )
    return snapshot_df.drop("index_name")


def lookup_products(
    spark: SparkSession, data_dir: DataDir, *, ids: Sequence[int] | None = None
) -> DataFrame:
    """Return full product records for the given IDs, defaulting to all IDs in logged lookups."""
    products_df = read_table(spark, data_dir, "produits")
    if ids is not None:
        return products_df.filter(F.col("id_prod").isin(*ids))
    return maintenance.lookup_products(
        products_df, _read_product_lookups(spark, data_dir)
    )


def lookup_products_as_of(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the point-in-time product state for each logged lookup."""
    products_df = read_table(spark, data_dir, "produits")
    edits_df = _read_validated_edits(spark, data_dir, UPDATE, DELETE)
    return edit_history.lookup_products_as_of(
        products_df, edits_df, _read_product_lookups(spark, data_dir)
    )


def edit_outcomes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify each edit's outcome as created, updated, deleted, no-op, not found or rejected."""
    products_df = read_table(spark, data_dir, "produits")
    return edit_history.edit_outcomes(
        products_df, _read_validated_edits(spark, data_dir)
    )


def dropped_patch_values(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find fields whose latest update was ignored because the value was zero or empty."""
    edits_df = records.check_calls(_read_edits(spark, data_dir, UPDATE))
    return edit_history.dropped_patch_values(
        read_table(spark, data_dir, "produits"), edits_df
    )


@temporary_scope()
def product_price_history(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Build each product's price history from the edit log, with validity periods (SCD Type 2)."""
    edits_df = _read_validated_edits(spark, data_dir, UPDATE, DELETE)
    history_df = edit_history.product_price_history(
        read_table(spark, data_dir, "produits"), edits_df
    )
    return write_snapshot(
        history_df, f"{resolve_output_folder(spark, out_dir)}/price_history"
    )


def _read_edits(spark: SparkSession, data_dir: DataDir, *routes: str) -> DataFrame:
    edits_df = read_table(spark, data_dir, "product_edits")
    return edits_df.filter(F.col("route").isin(*routes)) if routes else edits_df


def _read_product_lookups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "api_reads").filter(F.col("route") == "product")


def _read_validated_edits(
    spark: SparkSession, data_dir: DataDir, *routes: str
) -> DataFrame:
    """Deduplicate, validate and materialize the edits so that each body is parsed only once."""
    return materialize(
        records.check_calls(_read_edits(spark, data_dir, *routes).distinct())
    )


def _validate_and_quarantine_edits(
    spark: SparkSession, data_dir: DataDir, out_dir: str, *routes: str
) -> DataFrame:
    """Return all edits with their validation results, copying rejected edits to quarantine."""
    edits_df = _read_validated_edits(spark, data_dir, *routes)
    write_snapshot(records.rejected_calls(edits_df), f"{out_dir}/rejected_calls")
    return edits_df


def _get_pending_edits(
    edits_df: DataFrame, products: StoredTable
) -> tuple[DataFrame, DataFrame]:
    """Return the unprocessed edits and the edits to apply, which include replayed updates.

    A late-arriving update must not overwrite a newer one that has already been applied, so all
    logged updates are replayed for any product with a new update.
    """
    if "edit_id" not in products.taken_in:
        return edits_df, edits_df
    new_edits_df = materialize(products.not_yet_taken_in(edits_df, "edit_id"))
    is_update = F.col("route") == UPDATE
    updated_ids_df = prepare_semi_join_keys(
        new_edits_df.filter(is_update).select("id_prod")
    )
    updates_df = edits_df.filter(is_update)
    replayed_df = lookup_join(
        updates_df, updated_ids_df, ["id_prod"], "left_semi", row_id="edit_id"
    )
    return new_edits_df, new_edits_df.filter(~is_update).unionByName(replayed_df)
