"""File system helpers for any storage that Spark can read."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import SparkSession

from shelfmark.session import shared_dir

_scope: ContextVar[ExitStack | None] = ContextVar("temporary_scope", default=None)


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


class TemporaryFolder:
    """A temporary directory, deleted when the ``temporary_scope`` or the application exits."""

    def __init__(self, spark: SparkSession) -> None:
        self.path = new_folder_path(spark, "temporary")
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        if scope := _scope.get():
            scope.callback(self.remove)
        else:
            self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)


def new_temporary_folder(spark: SparkSession) -> str:
    """Create a ``TemporaryFolder`` and return its path."""
    return TemporaryFolder(spark).path


@contextmanager
def temporary_scope() -> Iterator[None]:
    """On exit, delete the temporary directories created in the block or decorated function."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a new output path."""
    return out_dir or new_folder_path(spark, "output")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in ``folder`` that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path in ``folder`` matches a glob pattern."""
    file_system, path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return bool(file_system.globStatus(path))


def write_metadata(spark: SparkSession, location: str, **values: Any) -> None:
    """Atomically write ``values`` to a new single-line JSON file by renaming a temporary file."""
    folder, _, name = location.rpartition("/")
    file_system, temp_path = _get_filesystem_and_path(
        spark, f"{folder}/.{uuid.uuid4().hex}-{name}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(f"{json.dumps(values)}\n".encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, _get_filesystem_and_path(spark, location)[1]):
        raise OSError(f"could not write {location}")


def read_metadata(spark: SparkSession, location: str) -> dict[str, Any]:
    """Return the values written by ``write_metadata``, or an empty dict if the file is missing."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return {}
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
