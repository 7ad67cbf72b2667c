"""Idempotent, resumable loading of raw records into the four cleaned tables."""

import functools
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.cleaning import build_products
from shelfmark.operators.unnesting import build_offers, build_questions, build_reviews
from shelfmark.plans.lineage import prepare_semi_join_keys, materialize
from shelfmark.schemas import LIST_POSITIONS
from shelfmark.session import run_concurrently
from shelfmark.sources import folders
from shelfmark.sources.appends import (
    AppendResult,
    append,
    append_missing,
    build_key_range_filters,
)
from shelfmark.sources.csv_exports import (
    get_valid_records,
    get_malformed_records,
    parse_files,
    read_exports,
)
from shelfmark.sources.folders import temporary_scope
from shelfmark.sources.run_reports import RunReport

QUARANTINE = "malformed_records"
REPORT = "load_report"
FILE_RECORD_KEY = ("file_id", "record_no")

TABLE_BUILDERS = {
    "produits": build_products,
    "reviews": build_reviews,
    "questions": build_questions,
    "vendeurs": build_offers,
}

_LOADED_FILES = "loaded_files"
_FILE_IDS = f"{_LOADED_FILES}/_ids.json"
# Limits the number of paths passed to Spark per commit when loading a directory.
_FILES_PER_COMMIT = 100_000

LoadReport = dict[str, AppendResult]
# Called after each commit with the table name and the written and skipped row counts.
OnCommit = Callable[[str, int, int], None]


class Exports(NamedTuple):
    """CSV files to load."""

    ids: DataFrame
    """One row per file, with its ``file_id``."""
    parse: Callable[[DataFrame | None], DataFrame]
    """Parses the files with the given IDs into records, or all files if passed None."""
    files_per_commit: float = float("inf")

    @classmethod
    def in_table(cls, files: DataFrame) -> "Exports":
        """Create exports from a DataFrame with ``file_id`` and ``content`` columns."""

        def parse(ids: DataFrame | None) -> DataFrame:
            if ids is None:
                return parse_files(files)
            # Unlike the join, the range filter is pushed down to the scan to skip other files.
            min_id, max_id = ids.agg(F.min("file_id"), F.max("file_id")).first()
            in_range = F.col("file_id").between(min_id, max_id)
            return parse_files(
                files.filter(in_range).join(
                    prepare_semi_join_keys(ids), "file_id", "left_semi"
                )
            )

        return cls(files.select("file_id"), parse)

    @classmethod
    def in_folder(cls, spark: SparkSession, csv_dir: str) -> "Exports":
        """Create exports from the files in a directory, using their URIs as IDs."""

        def parse(ids: DataFrame | None) -> DataFrame:
            # A file that arrives after the listing is left for the next run.
            paths = (listing if ids is None else listing.join(ids, "file_id")).collect()
            return read_exports(spark, [folders.escape_glob(row.path) for row in paths])

        file_id = F.col("_metadata.file_path").alias("file_id")
        listing = spark.read.load(csv_dir, "binaryFile").select(file_id, "path")
        return cls(listing.select("file_id"), parse, _FILES_PER_COMMIT)


def load_tables(
    raw_df: DataFrame,
    out_dir: str,
    *,
    commits: int = 1,
    on_commit: OnCommit | None = None,
) -> LoadReport:
    """Clean and unnest raw rows, then append the missing rows to each of the four tables.

    Products are keyed by ``record_no``, and child rows also by list position, so a rerun resumes an
    interrupted load and adds no rows to a completed one. Each table is written in ``commits``
    record ranges, and every commit is logged to the ``load_report`` table.
    """
    report = RunReport(raw_df.sparkSession, f"{out_dir}/{REPORT}")
    range_filters = build_key_range_filters(raw_df, "record_no", commits)

    def record_commit(name: str, n_written: int, n_skipped: int) -> None:
        report.add(name, n_written, n_skipped)
        if on_commit:
            on_commit(name, n_written, n_skipped)

    return {
        name: append_missing(
            build(raw_df),
            f"{out_dir}/{name}",
            row_key(name, ["record_no"]),
            parts=range_filters,
            on_commit=functools.partial(record_commit, name),
        )
        for name, build in TABLE_BUILDERS.items()
    }


@temporary_scope()
def load_exports(exports: Exports, out_dir: str, commits: int = 1) -> LoadReport:
    """Load the files not fully loaded by a previous run, in at least ``commits`` batches.

    Each batch is parsed once, written to the four tables and the quarantine table, and then marked
    as loaded. Loaded files are never reread. Rows are deduplicated against existing data only if a
    run was interrupted mid-batch.
    """
    spark = exports.ids.sparkSession
    report = RunReport(spark, f"{out_dir}/{REPORT}")
    loaded_ids = read_loaded_files(spark, out_dir)
    totals = {name: (0, 0) for name in (*TABLE_BUILDERS, QUARANTINE)}

    def record_commit(name: str, n_written: int, n_skipped: int) -> None:
        report.add(name, n_written, n_skipped)
        totals[name] = totals[name][0] + n_written, totals[name][1] + n_skipped

    pending = exports.ids
    to_compare = {
        name
        for name in totals
        if folders.has_glob_match(spark, f"{out_dir}/{name}", "*.parquet")
    }
    if loaded_ids is None:
        folders.write_metadata(
            spark, f"{out_dir}/{_FILE_IDS}", schema=pending.schema.toDDL()
        )
    else:
        pending = materialize(pending.join(loaded_ids, "file_id", "left_anti"))
        for name in sorted(to_compare):
            n_skipped, n_partial = _count_stored_rows(
                f"{out_dir}/{name}", exports.ids, loaded_ids
            )
            record_commit(name, 0, n_skipped)
            if not n_partial:
                to_compare.remove(name)

    n_pending = pending.count()
    n_batches = max(commits, 1 + int(n_pending // exports.files_per_commit))
    parse_all_files = loaded_ids is None and n_batches == 1
    if n_pending or loaded_ids is None:
        for file_ids in map(
            pending.where, build_key_range_filters(pending, "file_id", n_batches)
        ):
            records = exports.parse(None if parse_all_files else file_ids)
            _append_records(records, out_dir, "", to_compare, record_commit)
            append(file_ids, f"{out_dir}/{_LOADED_FILES}")
    tables = run_concurrently(
        spark, lambda name: spark.read.parquet(f"{out_dir}/{name}"), totals
    )
    return {name: AppendResult(*totals[name], tables[name]) for name in totals}


def load_batch(records: DataFrame, out_dir: str, batch_id: int) -> None:
    """Idempotently load a micro-batch into its own partition of each table."""
    partition = f"/batch_id={batch_id}"
    report = RunReport(records.sparkSession, f"{out_dir}/{REPORT}{partition}")
    _append_records(
        records, out_dir, partition, {*TABLE_BUILDERS, QUARANTINE}, report.add
    )


def read_loaded_files(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Read the IDs of the files fully loaded by ``load_exports``. Return None if it never ran."""
    if metadata := folders.read_metadata(spark, f"{out_dir}/{_FILE_IDS}"):
        return spark.read.schema(metadata["schema"]).parquet(
            f"{out_dir}/{_LOADED_FILES}"
        )
    return None


def row_key(table: str, record_key: Sequence[str]) -> list[str]:
    """Return the key columns that uniquely identify a row of a loaded table."""
    position_cols = {**LIST_POSITIONS, QUARANTINE: "piece"}
    return (
        [*record_key, position_cols[table]]
        if table in position_cols
        else list(record_key)
    )


@temporary_scope()
def _append_records(
    records: DataFrame,
    out_dir: str,
    partition: str,
    to_compare: set[str],
    on_commit: OnCommit,
) -> None:
    records = materialize(records)

    def append_to_table(name: str) -> None:
        path = f"{out_dir}/{name}{partition}"
        record_commit = functools.partial(on_commit, name)
        if name == QUARANTINE:
            rows = get_malformed_records(records)
        else:
            rows = TABLE_BUILDERS[name](get_valid_records(records), FILE_RECORD_KEY)
        if name in to_compare:
            append_missing(
                rows, path, row_key(name, FILE_RECORD_KEY), on_commit=record_commit
            )
        else:
            record_commit(append(rows, path), 0)

    run_concurrently(
        records.sparkSession, append_to_table, [*TABLE_BUILDERS, QUARANTINE]
    )


def _count_stored_rows(
    path: str, input_ids: DataFrame, loaded_ids: DataFrame
) -> tuple[int, int]:
    """Return a table's row counts from fully loaded and from partially loaded input files."""
    existing = input_ids.sparkSession.read.schema(input_ids.schema).parquet(path)
    row_counts = existing.groupBy("file_id").count().join(input_ids, "file_id")
    flagged = row_counts.join(
        loaded_ids.withColumn("is_finished", F.lit(True)), "file_id", "left"
    )
    counts_by_status = dict(flagged.groupBy("is_finished").sum("count").collect())
    return counts_by_status.get(True, 0), counts_by_status.get(None, 0)
