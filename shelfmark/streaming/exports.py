"""Streaming ingestion of CSV exports, loading each file exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.sources.csv_exports import parse_files, read_exports
from shelfmark.sources.folders import escape_glob
from shelfmark.sources.store import QUARANTINE, TABLE_BUILDERS, load_batch
from shelfmark.streaming.running import for_each_batch

FILES_PER_BATCH = 10_000

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def load_file_stream(
    files: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Load a stream with one row per file (``file_id``, ``content``) into the four tables."""
    return _load_batches(files, parse_files, out_dir, every)


def watch_folder(
    spark: SparkSession, csv_dir: str, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Load new files from a directory. Files must be fully written before being moved there."""

    def read_listed_files(listing: DataFrame) -> DataFrame:
        # The file source emits duplicates for file names with glob characters, such as brackets.
        paths = listing.distinct().collect()
        return read_exports(spark, [escape_glob(row.path) for row in paths])

    # Stream only the paths, so that a large file can still be split across tasks.
    reader = spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
    listing = (
        reader.option("maxFilesPerTrigger", FILES_PER_BATCH)
        .load(csv_dir)
        .select("path")
    )
    return _load_batches(listing, read_listed_files, out_dir, every)


def read_loaded_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Read the four tables and the quarantine table across all micro-batches loaded so far."""
    return {
        name: spark.read.parquet(f"{out_dir}/{name}")
        for name in (*TABLE_BUILDERS, QUARANTINE)
    }


def _load_batches(
    stream: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    out_dir: str,
    every: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A retried micro-batch appends missing rows to its own partition without reading others.
        load_batch(parse(batch_df), out_dir, batch_id)

    return for_each_batch(stream, process_batch, f"{out_dir}/exports", every)
