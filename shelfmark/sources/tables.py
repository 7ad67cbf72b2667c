"""Batch and streaming readers that look up catalog tables by name."""

import os
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmark.schemas import TABLE_COLUMNS, TABLE_IDS, to_ddl
from shelfmark.session import BYTES_PER_BATCH, get_setting
from shelfmark.sources import folders
from shelfmark.sources.snapshots import get_latest_snapshot_path

# A directory of tables, or several to search in order, such as a job's output and then its input.
DataDir = str | os.PathLike | Sequence[str]

# Supported file formats and their reader options.
_FORMATS = {"parquet": {}, "json": {"mode": "FAILFAST"}}


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read ``<name>.parquet`` or ``<name>.json`` (file or directory), else the latest snapshot."""
    path, file_format = locate_table(spark, data_dir, name)
    return spark.read.load(
        path, file_format, to_ddl(TABLE_COLUMNS[name]), **_FORMATS[file_format]
    )


def read_untyped_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Like ``read_table``, but accept any table name and infer the schema."""
    path, file_format = locate_table(spark, data_dir, name)
    return spark.read.load(path, file_format, **_FORMATS[file_format])


def read_store(spark: SparkSession, data_dir: DataDir) -> dict[str, DataFrame]:
    """Read the four stored tables: products, reviews, questions and offers."""
    return {name: read_table(spark, data_dir, name) for name in TABLE_IDS}


def stream_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read a table as a stream that picks up new files in size-limited micro-batches."""
    path, file_format = locate_table(spark, data_dir, name)
    # The file source requires a directory or a glob. Use a glob so that single files work too.
    parent, basename = posixpath.split(path)
    pattern = f"{parent}/{{{basename}}}"
    options = {
        **_FORMATS[file_format],
        "maxBytesPerTrigger": get_setting(spark, BYTES_PER_BATCH),
    }
    return spark.readStream.load(
        pattern, file_format, to_ddl(TABLE_COLUMNS[name]), **options
    )


def has_table(spark: SparkSession, data_dir: DataDir, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    try:
        return bool(locate_table(spark, data_dir, name))
    except FileNotFoundError:
        return False


def locate_table(spark: SparkSession, data_dir: DataDir, name: str) -> tuple[str, str]:
    """Return the path and file format of a table's current version."""
    for folder in [data_dir] if isinstance(data_dir, str | os.PathLike) else data_dir:
        for file_format in _FORMATS:
            if folders.exists(spark, path := f"{folder}/{name}.{file_format}"):
                return path, file_format
        if snapshot_path := get_latest_snapshot_path(spark, f"{folder}/{name}"):
            return snapshot_path, "parquet"
    raise FileNotFoundError(f"no table {name} in {data_dir}")
