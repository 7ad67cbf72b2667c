"""Start checkpointed streaming queries that can be stopped and resumed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Late data is never dropped, so state grows with the input and must be stored off-heap.
_ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    stream: DataFrame,
    write: Callable[[DataFrame, int], None],
    table_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write`` with each micro-batch's new or updated rows and its ID.

    A restarted query resumes from the checkpoint stored next to its table.
    If ``every`` is set, e.g. to ``"1 minute"``, the query triggers at that interval until it is
    stopped. Otherwise, it processes all available input and terminates.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode("update").foreachBatch(write)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{table_path}.progress").trigger(
        **trigger
    )
    # A query copies the session config on start, so the original config can be restored afterwards.
    unset_keys = [
        key for key in _ROCKSDB_STATE_OPTIONS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_OPTIONS[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
