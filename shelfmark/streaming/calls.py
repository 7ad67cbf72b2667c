"""Traffic counts, edit sessions and stale reads, computed from the read and edit call log streams.

A call may arrive days late or be duplicated and must still be counted exactly once. Therefore no
watermark is set, and the state store retains the ID of every call seen.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.dates import start_of_hour
from shelfmark.operators.records import DELETE, UPDATE
from shelfmark.operators.summaries import union_by_name
from shelfmark.plans.lineage import prepare_semi_join_keys, materialize
from shelfmark.plans.skew import lookup_join, tiled_join
from shelfmark.sources.appends import append, append_missing
from shelfmark.sources.folders import exists, temporary_scope
from shelfmark.sources.increments import IncrementalTable, make_upsert_merge
from shelfmark.streaming.running import for_each_batch

LATE_AFTER_MINUTES = 10
SESSION_GAP_MINUTES = 30

_SEEN_CALL_SCHEMA = (
    "request_id bigint, edit_id bigint, id_prod bigint, sent_at timestamp_ntz"
)
_STALE_READS_SCHEMA = (
    "request_id bigint, edit_id bigint, id_prod bigint, "
    "deleted_at timestamp_ntz, read_at timestamp_ntz"
)


def track_traffic(
    reads: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain total and late-logged request counts per route and event-time hour."""
    sent_at = F.col("sent_at")
    is_late = F.col("logged_at") > sent_at + _minutes_interval(LATE_AFTER_MINUTES)
    calls = reads.select(
        "request_id",
        "route",
        start_of_hour(sent_at).alias("hour_start"),
        is_late.alias("is_late"),
    )
    hourly_counts = (
        _deduplicate_calls(calls, "request_id")
        .groupBy("route", "hour_start")
        .agg(F.count("*").alias("n_requests"), F.count_if("is_late").alias("n_late"))
    )
    table = _traffic_table(reads.sparkSession, out_dir)
    return for_each_batch(hourly_counts, table.write, table.path, every)


def read_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by ``track_traffic``."""
    return _traffic_table(spark, out_dir).read()


def track_edit_sessions(
    edits: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize each product's updates, allowing gaps of at most 30 minutes within a session.

    Each micro-batch writes sessions for its own calls, and overlapping or adjacent sessions are
    merged on read. This lets a late call merge two existing sessions, which a watermarked session
    window cannot do.
    """
    table = _session_table(edits.sparkSession, out_dir)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # Calls in the same 30-minute bucket always share a session. Pre-aggregating them limits
        # each product to one row per bucket, regardless of call volume.
        sent_at = F.col("sent_at")
        time_bucket = [
            start_of_hour(sent_at),
            F.floor(F.minute(sent_at) / SESSION_GAP_MINUTES),
        ]
        spans = updates.groupBy("id_prod", *time_bucket).agg(
            F.min(sent_at).alias("first_at"),
            F.max(sent_at).alias("last_at"),
            F.count("*").alias("n_edits"),
        )
        table.write(_merge_sessions(spans), batch_id)

    updates = _get_product_calls(edits, UPDATE, "edit_id")
    return for_each_batch(updates, process_batch, table.path, every)


def read_edit_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by ``track_edit_sessions``."""
    return _session_table(spark, out_dir).read()


def track_reads_after_delete(
    reads: DataFrame, edits: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append a row for every product lookup sent within 24 hours after a delete of that product.

    Each call is stored once, partitioned by day. A micro-batch reads back only the partitions for
    its own and adjacent days, and salts the lookups and deletes of the products that are hot keys
    in that batch. A stream-stream join would need fixed salting across all products and batches.
    """
    path = f"{out_dir}/reads_after_delete"
    spark = reads.sparkSession

    def read_history(
        route: str, new_calls: DataFrame, day_offset: int, batch_id: int
    ) -> DataFrame:
        candidate_day = F.explode(F.array(F.col("day"), F.col("day") + day_offset))
        days = new_calls.select(candidate_day).distinct().collect()
        partition_paths = (f"{path}.calls/route={route}/day={day}" for (day,) in days)
        reader = spark.read.schema(f"{_SEEN_CALL_SCHEMA}, batch_id bigint")
        calls = reader.parquet(
            *(folder for folder in partition_paths if exists(spark, folder))
        )
        calls = calls.filter(F.col("batch_id") < batch_id)
        products = prepare_semi_join_keys(new_calls.select("id_prod"))
        # Deduplicate because a retried batch appends its calls again.
        return lookup_join(
            calls, products, ["id_prod"], "left_semi", row_id="sent_at"
        ).distinct()

    @temporary_scope()
    def process_batch(calls: DataFrame, batch_id: int) -> None:
        route = F.when(F.isnull("edit_id"), "product").otherwise(DELETE)
        batch_id_col = F.lit(batch_id).cast("bigint")
        metadata_cols = {
            "route": route,
            "day": _to_epoch_day("sent_at"),
            "batch_id": batch_id_col,
        }
        calls = materialize(calls.withColumns(metadata_cols))
        lookups, deletes = (
            calls.filter(F.col("route") == name) for name in ("product", DELETE)
        )
        stale_reads = _find_stale_reads(
            materialize(
                union_by_name([lookups, read_history("product", deletes, 1, batch_id)])
            ),
            materialize(
                union_by_name([deletes, read_history(DELETE, lookups, -1, batch_id)])
            ),
            F.col("batch_id") == batch_id,
        )
        append_missing(
            stale_reads, f"{path}/batch_id={batch_id}", ["request_id", "edit_id"]
        )
        append(calls, f"{path}.calls", ["route", "day"])

    call_streams = [
        _get_product_calls(reads, "product", "request_id"),
        _get_product_calls(edits, DELETE, "edit_id"),
    ]
    return for_each_batch(union_by_name(call_streams), process_batch, path, every)


def read_reads_after_delete(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table that ``track_reads_after_delete`` appends to."""
    return (
        spark.read.schema(_STALE_READS_SCHEMA)
        .parquet(f"{out_dir}/reads_after_delete")
        .drop("batch_id")
    )


def _find_stale_reads(
    lookups: DataFrame, deletes: DataFrame, is_new: Column
) -> DataFrame:
    """Return matching lookup-delete pairs in which at least one of the two calls is new."""
    read_at = F.col("read_at")
    deleted_at = F.col("deleted_at")
    day = _to_epoch_day("sent_at")
    sent_at = F.col("sent_at")

    def join_calls(lookup_subset: DataFrame, delete_subset: DataFrame) -> DataFrame:
        left = lookup_subset.withColumn("day", day).select(
            "request_id", "id_prod", "day", sent_at.alias("read_at")
        )
        right = delete_subset.withColumn(
            "day", F.explode(F.array(day, day + 1))
        ).select("edit_id", "id_prod", "day", sent_at.alias("deleted_at"))
        return tiled_join(
            left, right, ["id_prod", "day"], left_id="request_id", right_id="edit_id"
        )

    return (
        join_calls(lookups.filter(is_new), deletes)
        .unionByName(join_calls(lookups.filter(~is_new), deletes.filter(is_new)))
        .filter(read_at.between(deleted_at, deleted_at + _minutes_interval(24 * 60)))
        .select("request_id", "edit_id", "id_prod", deleted_at, read_at)
    )


def _to_epoch_day(timestamp_col: str) -> Column:
    return F.unix_date(F.col(timestamp_col).cast("date"))


def _minutes_interval(minutes: int) -> Column:
    return F.make_dt_interval(mins=F.lit(minutes))


def _get_product_calls(call_log: DataFrame, route: str, id_col: str) -> DataFrame:
    calls = call_log.filter((F.col("route") == route) & F.isnotnull("id_prod"))
    return _deduplicate_calls(calls.select(id_col, "id_prod", "sent_at"), id_col)


def _deduplicate_calls(calls: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate calls by ID, keeping the first occurrence.

    Streaming ``dropDuplicates`` shuffles every row, so a call that is redelivered many times would
    overload one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(id_col)
            yield batch.take(pc.index_in(ids.unique(), ids))

    return calls.mapInArrow(deduplicate_batches, calls.schema).dropDuplicates([id_col])


def _merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge each product's time spans that overlap or are at most the session gap apart."""
    window = Window.partitionBy("id_prod").orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_at") > max_previous_end + _minutes_interval(
        SESSION_GAP_MINUTES
    )
    return (
        spans.withColumn("opens_session", is_new_session)
        .withColumn("session", F.count_if("opens_session").over(window))
        .groupBy("id_prod", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_edits").alias("n_edits"),
        )
        .drop("session")
    )


def _traffic_table(spark: SparkSession, out_dir: str) -> IncrementalTable:
    schema = "route string, hour_start timestamp_ntz, n_requests bigint, n_late bigint"
    merge = make_upsert_merge("route", "hour_start")
    return IncrementalTable(spark, f"{out_dir}/request_traffic", schema, merge)


def _session_table(spark: SparkSession, out_dir: str) -> IncrementalTable:
    schema = (
        "id_prod bigint, first_at timestamp_ntz, last_at timestamp_ntz, n_edits bigint"
    )
    return IncrementalTable(spark, f"{out_dir}/edit_sessions", schema, _merge_sessions)
