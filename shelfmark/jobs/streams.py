"""Streaming jobs that process all available input and return their output tables.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint and processes only new input.
Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep a job running until stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.summaries import count_per_table
from shelfmark.sources.folders import resolve_output_folder
from shelfmark.sources.store import QUARANTINE
from shelfmark.sources.tables import DataDir, read_table, stream_table
from shelfmark.streaming import calls, exports, offers, products, reviews


def watch_csv_folder(
    spark: SparkSession, csv_dir: str, out_dir: str, *, every: str | None = None
) -> DataFrame:
    """Ingest each new CSV export in a folder once and return row counts per file."""
    exports.watch_folder(spark, csv_dir, out_dir, every).awaitTermination()
    return _count_rows_per_file(spark, out_dir)


def stream_catalog_files(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest CSV exports from the ``catalog_files`` stream and return row counts per file."""
    out_dir = resolve_output_folder(spark, out_dir)
    files_stream = stream_table(spark, data_dir, "catalog_files")
    exports.load_file_stream(files_stream, out_dir, every).awaitTermination()
    return _count_rows_per_file(spark, out_dir)


def stream_product_edits(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply product inserts, updates and deletes, handling late and duplicate events."""
    out_dir = resolve_output_folder(spark, out_dir)
    edits_stream = stream_table(spark, data_dir, "product_edits")
    products_df = read_table(spark, data_dir, "produits")
    products.track_products(
        edits_stream, products_df, out_dir, every
    ).awaitTermination()
    return products.read_products(spark, out_dir)


def stream_price_spread(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each product's minimum offer price, maximum offer price and spread."""
    out_dir = resolve_output_folder(spark, out_dir)
    offers_stream = stream_table(spark, data_dir, "vendeurs")
    offers.track_price_spreads(offers_stream, out_dir, every).awaitTermination()
    return offers.read_price_spreads(spark, out_dir)


def stream_daily_review_scores(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update daily review counts and mean scores per category."""
    out_dir = resolve_output_folder(spark, out_dir)
    reviews_stream = stream_table(spark, data_dir, "reviews")
    products_df = read_table(spark, data_dir, "produits")
    reviews.track_daily_scores(
        reviews_stream, products_df, out_dir, every
    ).awaitTermination()
    return reviews.read_daily_scores(spark, out_dir)


def stream_low_score_alerts(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert when low scores dominate a product's reviews in a four-week window."""
    out_dir = resolve_output_folder(spark, out_dir)
    reviews_stream = stream_table(spark, data_dir, "reviews")
    reviews.track_low_scores(reviews_stream, out_dir, every).awaitTermination()
    return reviews.read_low_score_alerts(spark, out_dir)


def stream_request_traffic(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count API read requests per route and hour, handling late and duplicate events."""
    out_dir = resolve_output_folder(spark, out_dir)
    reads_stream = stream_table(spark, data_dir, "api_reads")
    calls.track_traffic(reads_stream, out_dir, every).awaitTermination()
    return calls.read_traffic(spark, out_dir)


def stream_edit_sessions(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize updates per product to identify frequently edited products."""
    out_dir = resolve_output_folder(spark, out_dir)
    edits_stream = stream_table(spark, data_dir, "product_edits")
    calls.track_edit_sessions(edits_stream, out_dir, every).awaitTermination()
    return calls.read_edit_sessions(spark, out_dir)


def stream_reads_after_delete(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect read requests for a product in the 24 hours after its deletion."""
    out_dir = resolve_output_folder(spark, out_dir)
    reads_stream = stream_table(spark, data_dir, "api_reads")
    edits_stream = stream_table(spark, data_dir, "product_edits")
    calls.track_reads_after_delete(
        reads_stream, edits_stream, out_dir, every
    ).awaitTermination()
    return calls.read_reads_after_delete(spark, out_dir)


def _count_rows_per_file(spark: SparkSession, out_dir: str) -> DataFrame:
    tables = exports.read_loaded_tables(spark, out_dir)
    tables[QUARANTINE] = tables[QUARANTINE].filter("piece = 0")
    counts_df = count_per_table(tables, ["file_id"])
    return counts_df.withColumnRenamed(f"n_{QUARANTINE}", "n_quarantined")
