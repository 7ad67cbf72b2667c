"""Spark session setup and library configuration."""

import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SHARED_DIR_CONF = "spark.checkpoint.dir"

# A key with more rows than this is considered hot and is split across several tasks.
ROWS_PER_TASK_CONF = "spark.shelfmark.rowsPerTask"
# Broadcast threshold for the measured size of a batch of changes or searches.
BROADCAST_BYTES_CONF = "spark.shelfmark.broadcastBytes"
# CSV files up to this size are parsed by one task each; larger ones are split into blocks.
MAX_WHOLE_FILE_BYTES = "spark.shelfmark.wholeFileBytes"
# The maximum input size of a streaming micro-batch.
BYTES_PER_BATCH = "spark.shelfmark.bytesPerBatch"
# The number of micro-batches after which a streamed table is compacted.
BATCHES_PER_COMPACTION = "spark.shelfmark.batchesPerCompaction"

_DEFAULTS = {
    ROWS_PER_TASK_CONF: 100_000,
    BROADCAST_BYTES_CONF: 256 << 20,
    MAX_WHOLE_FILE_BYTES: 64 << 20,
    BYTES_PER_BATCH: 16 << 30,
    BATCHES_PER_COMPACTION: 20,
}

_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the deployment."""
    config = {**_SESSION_OPTIONS, **(options or {})}
    return SparkSession.builder.appName("shelfmark").config(map=config).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for a ``spark.shelfmark.*`` setting, or its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def run_concurrently(
    spark: SparkSession, func: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run the Spark jobs for several tables concurrently, so stragglers don't leave cores idle."""
    with ThreadPoolExecutor() as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = {name: pool.submit(wrap_target(func), name) for name in names}
    return {name: future.result() for name, future in futures.items()}


def shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, for data that must survive executor loss."""
    checkpoint_dir = (
        spark.conf.get(SHARED_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(f"set {SHARED_DIR_CONF} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmark-"))
    return spark.sparkContext.getCheckpointDir()
