"""Tables stored as versioned Parquet snapshots, e.g. ``<table>/version=000001``.

Every write creates a new version, so readers of older versions are unaffected. Versions that an
interrupted job left without a ``_SUCCESS`` marker are ignored. Versions of multiple tables can
share an atomic commit, in which case none is visible until all have been written.
"""

import logging
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources import folders

_log = logging.getLogger(__name__)

_VERSION_PREFIX = "version="
_AWAITED_COMMIT = "_commit.json"
_COMMITS = "_commits"


def write_snapshot(
    rows: DataFrame, table: str, partition_by: str | None = None
) -> DataFrame:
    """Write the rows as the table's next version and return a DataFrame backed by that version."""
    return write_version(
        rows, get_next_version_path(rows.sparkSession, table), partition_by
    )


def write_version(
    rows: DataFrame, path: str, partition_by: str | None = None, mode: str = "error"
) -> DataFrame:
    """Write a version and read it back. If its directory already exists, ``mode`` must be append."""
    spark = rows.sparkSession
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(path, mode, partition_by)
    _log.info("wrote %s", path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def get_next_version_path(spark: SparkSession, table: str) -> str:
    """Return the directory path for a table's next version."""
    existing_paths = folders.find(spark, table, f"{_VERSION_PREFIX}*")
    next_version = (
        max((int(path.rpartition("=")[2]) for path in existing_paths), default=0) + 1
    )
    return f"{table}/{_VERSION_PREFIX}{next_version:06d}"


@contextmanager
def joint_versions(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> Iterator[dict[str, str]]:
    """Yield each table's next version path, and commit all versions atomically on success."""
    commit_id = uuid.uuid4().hex
    paths = {name: get_next_version_path(spark, f"{folder}/{name}") for name in tables}
    for path in paths.values():
        folders.write_metadata(spark, f"{path}/{_AWAITED_COMMIT}", commit=commit_id)
    yield paths
    folders.write_metadata(spark, f"{folder}/{_COMMITS}/{commit_id}.json", **paths)


def get_latest_snapshot_path(spark: SparkSession, table: str) -> str | None:
    """Return the path of a table's latest committed version, or None if there is none."""
    commits_dir = f"{posixpath.dirname(table)}/{_COMMITS}"
    for marker in reversed(folders.find(spark, table, f"{_VERSION_PREFIX}*/_SUCCESS")):
        version_path = posixpath.dirname(marker)
        commit_info = folders.read_metadata(spark, f"{version_path}/{_AWAITED_COMMIT}")
        if not commit_info or folders.exists(
            spark, f"{commits_dir}/{commit_info['commit']}.json"
        ):
            return version_path
    return None


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """Read a table's latest committed version."""
    path = get_latest_snapshot_path(spark, table)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot in {table}")
    return spark.read.parquet(path)
