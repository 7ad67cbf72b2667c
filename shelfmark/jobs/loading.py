"""Jobs that load exports into the four cleaned tables and export those tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import cleaning, maintenance, refresh
from shelfmark.operators.summaries import (
    count_per_table,
    compute_control_totals,
    union_by_name,
)
from shelfmark.schemas import TABLE_IDS
from shelfmark.session import run_concurrently
from shelfmark.sources import csv_exports, documents, publishing, store
from shelfmark.sources.folders import resolve_output_folder, temporary_scope
from shelfmark.sources.ledgers import StoredTable
from shelfmark.sources.snapshots import get_next_version_path, write_snapshot
from shelfmark.sources.tables import DataDir, read_table


def load_csv_folder(
    spark: SparkSession, csv_dir: str, out_dir: str, *, commits: int = 1
) -> DataFrame:
    """Load a folder of CSV exports into the four tables and return row counts per table.

    The load is incremental: a rerun only ingests new files or resumes an interrupted load.
    """
    report = store.load_exports(
        store.Exports.in_folder(spark, csv_dir), out_dir, commits
    )
    counts = [(name, result.written, result.skipped) for name, result in report.items()]
    return spark.createDataFrame(
        counts, "table_name string, n_written bigint, n_skipped bigint"
    )


def load_catalog(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    out_dir: str | None = None,
    commits: int = 1,
) -> DataFrame:
    """Load the CSV exports in ``catalog_files`` and return control totals per product id."""
    exports = store.Exports.in_table(read_table(spark, data_dir, "catalog_files"))
    report = store.load_exports(exports, resolve_output_folder(spark, out_dir), commits)
    return compute_control_totals({name: report[name].table for name in TABLE_IDS})


def load_raw_export(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    out_dir: str | None = None,
    commits: int = 1,
) -> DataFrame:
    """Load or resume loading ``catalog_raw`` into the four tables, and count rows per record."""
    raw = read_table(spark, data_dir, "catalog_raw")
    report = store.load_tables(
        raw, resolve_output_folder(spark, out_dir), commits=commits
    )
    tables = {name: result.table for name, result in report.items()}
    return count_per_table(tables, ["record_no", "uniq_id"])


def publish_catalog(spark: SparkSession, loaded_dir: str, out_dir: str) -> DataFrame:
    """Assign surrogate keys to newly loaded rows and publish them for downstream jobs.

    A rerun preserves existing keys and only adds files loaded since the last publish.
    """
    return compute_control_totals(publishing.publish_tables(spark, loaded_dir, out_dir))


def publish_csv_folder(
    spark: SparkSession, csv_dir: str, out_dir: str, *, commits: int = 1
) -> DataFrame:
    """Load new CSV exports from a folder into ``<out_dir>/loaded`` and publish them."""
    store.load_exports(
        store.Exports.in_folder(spark, csv_dir), f"{out_dir}/loaded", commits
    )
    return publish_catalog(spark, f"{out_dir}/loaded", out_dir)


@temporary_scope()
def read_csv_folder(
    spark: SparkSession, csv_dir: str, out_dir: str, *, start: int = 0
) -> DataFrame:
    """Ingest a folder of CSV exports into ``catalog_raw``, numbering records from ``start``."""
    records = _write_records_by_status(
        csv_exports.read_exports(spark, csv_dir), out_dir
    )
    numbered = maintenance.assign_row_ids(
        records, store.FILE_RECORD_KEY, start, "record_no"
    )
    return write_snapshot(numbered, f"{out_dir}/catalog_raw")


def read_catalog(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Parse the CSVs in ``catalog_files`` into string columns and quarantine malformed records."""
    records = csv_exports.parse_files(read_table(spark, data_dir, "catalog_files"))
    return _write_records_by_status(
        records, resolve_output_folder(spark, out_dir)
    ).drop("record_no")


def build_products(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Build the product table, cleaning raw prices, stock, ratings, counts and categories."""
    return _build_table(spark, data_dir, out_dir, "produits")


def build_reviews(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Explode an export's reviews into one typed row per review."""
    return _build_table(spark, data_dir, out_dir, "reviews")


def build_questions(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Explode an export's questions and answers into one row per conversation."""
    return _build_table(spark, data_dir, out_dir, "questions")


def build_offers(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Explode an export's seller lists into one row per offer."""
    return _build_table(spark, data_dir, out_dir, "vendeurs")


@temporary_scope()
def insert_if_absent(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Insert an export's products keyed by record number, skipping ids that already exist."""
    out_dir = resolve_output_folder(spark, out_dir)
    incoming = cleaning.build_products(read_table(spark, data_dir, "catalog_raw"))
    target = StoredTable.read(spark, data_dir, "produits")
    merged = maintenance.insert_if_absent(
        target.rows, incoming.withColumnRenamed("record_no", "id_prod")
    )
    products = target.write_next(merged, f"{out_dir}/produits")
    conflicts = products.filter(F.col("outcome") == "conflict").select("id_prod")
    write_snapshot(conflicts, f"{out_dir}/conflicting_ids")
    return products


@temporary_scope()
def upsert_products(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert products from an export, keeping existing products that are not in it."""
    out_dir = resolve_output_folder(spark, out_dir)
    target = StoredTable.read(spark, data_dir, "produits")
    raw = read_table(spark, data_dir, "catalog_raw")
    write_snapshot(
        refresh.products_without_id(target.rows, raw), f"{out_dir}/products_without_id"
    )
    merged = refresh.upsert_products(target.rows, raw, target.highest_id)
    return target.write_next(merged, f"{out_dir}/produits").drop("id_prod")


@temporary_scope()
def replace_offers(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Replace the existing offers of every re-scraped product with those in the export."""
    target = StoredTable.read(spark, data_dir, "vendeurs")
    raw = read_table(spark, data_dir, "catalog_raw")
    offers = refresh.replace_offers(target.rows, raw, target.highest_id)
    return target.write_next(
        offers, f"{resolve_output_folder(spark, out_dir)}/vendeurs"
    ).drop("offer_id")


def export_documents(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Write the four tables as sparse JSON documents, for bulk loading into a search index."""
    out_dir = resolve_output_folder(spark, out_dir)

    def export_table(name: str) -> DataFrame:
        docs = documents.export_documents(
            read_table(spark, data_dir, name), name, TABLE_IDS[name]
        )
        documents.write_bulk_files(
            docs, get_next_version_path(spark, f"{out_dir}/documents/{name}")
        )
        return docs

    return union_by_name(run_concurrently(spark, export_table, TABLE_IDS).values())


def assign_row_ids(
    spark: SparkSession, data_dir: DataDir, *, start: int = 0
) -> DataFrame:
    """Assign consecutive row ids to all offers, ordered by product id and list position."""
    offers = read_table(spark, data_dir, "vendeurs").select(
        "offer_id", "uniq_id", "num_offre"
    )
    order_by = [F.asc_nulls_last("uniq_id"), "num_offre", "offer_id"]
    return maintenance.assign_row_ids(offers, order_by, start)


def _write_records_by_status(records: DataFrame, out_dir: str) -> DataFrame:
    """Write records once, partitioned by status (good or malformed), and return the valid ones."""
    status = F.when(F.isnull("problem"), "good").otherwise("malformed")
    with_status = records.withColumn("status", status)
    snapshot = write_snapshot(with_status, f"{out_dir}/raw_records", "status")
    return csv_exports.get_valid_records(snapshot.filter(F.col("status") == "good"))


def _build_table(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None, name: str
) -> DataFrame:
    df = store.TABLE_BUILDERS[name](read_table(spark, data_dir, "catalog_raw"))
    return write_snapshot(
        df, f"{resolve_output_folder(spark, out_dir)}/unpacked/{name}"
    )
