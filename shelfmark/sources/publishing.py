"""Publish a completed load to the stored tables, assigning stable ids."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.maintenance import assign_fresh_ids
from shelfmark.operators.summaries import union_by_name
from shelfmark.plans.lineage import (
    prepare_semi_join_keys,
    materialize,
    materialize_and_measure,
)
from shelfmark.plans.ordered import number_rows
from shelfmark.plans.skew import lookup_join
from shelfmark.schemas import LIST_POSITIONS, TABLE_COLUMNS, TABLE_IDS, to_ddl
from shelfmark.session import run_concurrently
from shelfmark.sources.clustering import cluster_by_lookup_key
from shelfmark.sources.folders import temporary_scope
from shelfmark.sources.ledgers import StoredTable
from shelfmark.sources.run_reports import RunReport
from shelfmark.sources.store import FILE_RECORD_KEY, read_loaded_files, row_key
from shelfmark.sources.tables import has_table, read_untyped_table

REPORT = "publish_report"

# A loaded table has the last one, two or three of these columns, depending on its source.
_INPUT_ORDER = ("batch_id", *FILE_RECORD_KEY)

# The column used as a human-readable row label in each table.
_LABEL_COLUMNS = {
    "produits": "product_name",
    "reviews": "resume",
    "questions": "conversation",
    "vendeurs": "revendeur",
}


def publish_tables(
    spark: SparkSession, loaded_dir: str, store_dir: str
) -> dict[str, DataFrame]:
    """Add loaded rows that are not yet published to the store, and return its four tables.

    New rows get ids in input order, starting after the highest id ever assigned, and keep their
    lineage columns. A product that was published and then deleted is not republished.
    """
    report = RunReport(spark, f"{store_dir}/{REPORT}")
    finished = read_loaded_files(spark, loaded_dir)

    def publish(name: str) -> DataFrame:
        loaded = spark.read.parquet(f"{loaded_dir}/{name}")
        report.add(name, *_publish_table(loaded, finished, name, store_dir))
        return read_untyped_table(spark, store_dir, name)

    return run_concurrently(spark, publish, TABLE_IDS)


def get_published_row_lineage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the id, source file, record and list position of each row published from files.

    ``record_pos`` counts only the valid records of a file.
    """
    records = tables["produits"].select(*FILE_RECORD_KEY)
    positions = materialize(
        number_rows(records, ["file_id"], ["record_no"], "record_pos", start=0)
    )

    def select_lineage(name: str) -> DataFrame:
        list_pos = (
            F.col(LIST_POSITIONS[name]) if name in LIST_POSITIONS else F.lit(None)
        )
        return tables[name].select(
            F.lit(name).alias("table_name"),
            F.col(TABLE_IDS[name]).alias("row_id"),
            *FILE_RECORD_KEY,
            list_pos.cast("int").alias("list_pos"),
            "uniq_id",
            F.col(_LABEL_COLUMNS[name]).alias("label"),
        )

    lineage = lookup_join(
        union_by_name(map(select_lineage, tables)),
        positions,
        FILE_RECORD_KEY,
        row_id="row_id",
    )
    position_cols = ("file_id", "record_pos", "list_pos")
    return lineage.select("table_name", "row_id", *position_cols, "uniq_id", "label")


@temporary_scope()
def _publish_table(
    loaded: DataFrame, finished: DataFrame | None, name: str, store_dir: str
) -> tuple[int, int]:
    """Publish one table and return the counts of newly and previously published rows."""
    spark = loaded.sparkSession
    is_first_run = not has_table(spark, store_dir, name)
    if is_first_run:
        existing_rows = spark.read.schema(to_ddl(TABLE_COLUMNS[name])).parquet()
        stored = StoredTable(existing_rows, -1, {})
    else:
        stored = StoredTable.read(spark, store_dir, name)
        existing_rows = read_untyped_table(spark, store_dir, name)

    order_cols = [column for column in _INPUT_ORDER if column in loaded.columns]
    source_col = "file_id" if "file_id" in order_cols else "record_no"
    row_counts = loaded.groupBy(source_col).count()
    n_rows = F.zeroifnull(F.sum("count"))
    row_counts = (
        row_counts
        if finished is None
        else row_counts.join(finished, source_col, "left_semi")
    )
    row_counts, input_metrics = materialize_and_measure(row_counts, n_rows=n_rows)
    new_sources, new_metrics = materialize_and_measure(
        stored.not_yet_taken_in(row_counts, source_col), n_rows=n_rows
    )
    if new_metrics["n_rows"] or is_first_run:
        source_keys = prepare_semi_join_keys(new_sources.select(source_col))
        new_rows = lookup_join(
            loaded, source_keys, [source_col], "left_semi", row_id="record_no"
        )
        key = row_key(name, order_cols)
        with_ids = assign_fresh_ids(
            new_rows, key, existing_rows, TABLE_IDS[name], stored.highest_id
        )
        clustered = cluster_by_lookup_key(
            union_by_name([existing_rows, with_ids]), name
        )
        stored.write_next(clustered, f"{store_dir}/{name}", **{source_col: new_sources})
    return new_metrics["n_rows"], input_metrics["n_rows"] - new_metrics["n_rows"]
