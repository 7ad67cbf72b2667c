"""Cluster stored tables by lookup key to enable data skipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.schemas import TABLE_IDS

# The most common lookup column for each table.
LOOKUP_KEYS = {
    "produits": "id_prod",
    "reviews": "date_clean",
    "questions": "uniq_id",
    "vendeurs": "uniq_id",
}


def cluster_by_lookup_key(
    rows: DataFrame, table_name: str, n_files: int | None = None
) -> DataFrame:
    """Range-partition and sort a table so each file and row group covers a narrow key range.

    Parquet min/max statistics then let scans skip non-matching data. The row id breaks ties, so a
    key with many rows spans several files. If ``n_files`` is omitted, Spark sizes the files.
    """
    sort_order = [
        F.asc_nulls_last(LOOKUP_KEYS[table_name]),
        F.asc(TABLE_IDS[table_name]),
    ]
    partitioned = rows.repartitionByRange(*([n_files] if n_files else []), *sort_order)
    return partitioned.sortWithinPartitions(*sort_order)


def map_rows_to_files(stored: DataFrame, table_name: str) -> DataFrame:
    """Return each row's id, its lookup key and the number of the part file that contains it."""
    return stored.select(
        F.lit(table_name).alias("table_name"),
        F.col(TABLE_IDS[table_name]).alias("row_id"),
        F.col(LOOKUP_KEYS[table_name]).cast("string").alias("lookup_key"),
        F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
        .cast("int")
        .alias("file_no"),
    )
