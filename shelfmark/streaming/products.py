"""The product table, updated incrementally from a stream of edits that may be late or duplicated.

The table consists of an immutable base snapshot, hash-partitioned by ID, and a change table of
edited products. A micro-batch reads only the affected base partitions and writes only changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators import maintenance
from shelfmark.operators.maintenance import (
    ADDED,
    STORED,
    LINEAGE_COLUMNS,
    null_if_blank,
)
from shelfmark.operators.records import ADD, CALL_ORDER, DELETE, UPDATE, check_calls
from shelfmark.operators.summaries import union_by_name
from shelfmark.plans.lineage import (
    prepare_semi_join_keys,
    materialize,
    materialize_and_count,
)
from shelfmark.plans.ordered import last_non_null
from shelfmark.schemas import PRODUCT_FIELDS, TABLE_COLUMNS, to_ddl
from shelfmark.session import ROWS_PER_TASK_CONF, get_setting
from shelfmark.sources.folders import (
    exists,
    read_metadata,
    temporary_scope,
    write_metadata,
)
from shelfmark.sources.increments import IncrementalTable, make_upsert_merge
from shelfmark.sources.snapshots import get_next_version_path, write_version
from shelfmark.streaming.running import for_each_batch

_REJECTED = "rejected"
_MAX_PARTITIONS = 100_000


def track_products(
    edits: DataFrame, products: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of edits to a snapshot of ``products`` and quarantine rejected calls.

    After each micro-batch, the table matches the result of ``apply_edit_log`` on all calls so far.
    IDs assigned to new products remain stable across batches.
    """
    spark = edits.sparkSession
    change_table = _product_changes_table(spark, out_dir)
    quarantine = _quarantine_table(spark, out_dir)
    base_metadata = _read_base_metadata(spark, out_dir) or _write_base_products(
        products, out_dir
    )

    def get_max_id_path(batch_id: int) -> str:
        return f"{change_table.path}.ids/{batch_id}.json"

    @temporary_scope()
    def process_batch(edit_state: DataFrame, batch_id: int) -> None:
        edit_state = materialize(edit_state)
        rejected, edited, added = (
            edit_state.filter(F.col("origin") == origin)
            for origin in (_REJECTED, STORED, ADDED)
        )
        quarantine.write(rejected.select("call.*"), batch_id)
        max_id = (read_metadata(spark, get_max_id_path(batch_id - 1)) or base_metadata)[
            "highest_id"
        ]
        existing = union_by_name(
            [products, change_table.read_unmerged(before=batch_id)]
        )
        new_products, n_new = materialize_and_count(
            added.filter("is_new").select("source_id", "fields.*")
        )
        inserts = maintenance.assign_new_product_ids(
            new_products, existing, "source_id", max_id
        )
        changes = union_by_name(
            [_build_edited_rows(edited, base_metadata), inserts]
        ).fillna(False, "deleted")
        change_table.write(changes, batch_id)
        if not read_metadata(spark, get_max_id_path(batch_id)):
            write_metadata(spark, get_max_id_path(batch_id), highest_id=max_id + n_new)

    return for_each_batch(
        _aggregate_edit_state(check_calls(edits)),
        process_batch,
        change_table.path,
        every,
    )


def read_products(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by ``track_products``, with the ``LINEAGE_COLUMNS``."""
    change_table = _product_changes_table(spark, out_dir)
    changed_ids = prepare_semi_join_keys(change_table.read_unmerged().select("id_prod"))
    unchanged = _read_base_products(spark, _read_base_metadata(spark, out_dir)).join(
        changed_ids, "id_prod", "left_anti"
    )
    upserts = change_table.read().filter(~F.col("deleted")).drop("deleted")
    return maintenance.with_stored_lineage(unchanged).unionByName(upserts)


def read_rejected_calls(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the deduplicated calls quarantined by ``track_products``, with rejection reasons."""
    return _quarantine_table(spark, out_dir).read()


def _aggregate_edit_state(calls: DataFrame) -> DataFrame:
    """Aggregate calls into one state row per edited product, added product and rejected call.

    Each field tracks the event time of its value, so a late update sets only the fields that no
    newer call has set, and redelivered calls have no effect. All rows in a micro-batch share one
    timestamp that is stable across retries, which is used to derive ``is_new``.
    """
    calls = calls.withColumn("batch_time", F.current_timestamp())
    route = F.col("route")
    is_rejected = F.isnotnull("reason")
    origin = F.when(is_rejected, _REJECTED).when(route == ADD, ADDED).otherwise(STORED)
    source_id = F.when(origin == STORED, F.col("id_prod")).otherwise(F.col("edit_id"))
    values = {
        name: F.when(route == ADD, F.col(name)).when(
            route == UPDATE, null_if_blank(name)
        )
        for name in PRODUCT_FIELDS
    }
    latest_fields = (
        last_non_null(value, CALL_ORDER).alias(name) for name, value in values.items()
    )
    rejected_call = F.when(
        is_rejected, F.struct(*TABLE_COLUMNS["product_edits"], "reason")
    )
    return calls.groupBy(origin.alias("origin"), source_id.alias("source_id")).agg(
        F.struct(*latest_fields).alias("fields"),
        F.bool_or(route == DELETE).alias("deleted"),
        F.first(rejected_call).alias("call"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )


def _build_edited_rows(edit_state: DataFrame, base_metadata: dict) -> DataFrame:
    spark = edit_state.sparkSession
    partition_ids = (
        edit_state.select(_hash_partition_id("source_id", base_metadata["n_parts"]))
        .distinct()
        .collect()
    )
    paths = [
        f"{base_metadata['path']}/part={partition_id}"
        for (partition_id,) in partition_ids
    ]
    base_products = spark.read.schema(to_ddl(TABLE_COLUMNS["produits"])).parquet(
        *(path for path in paths if exists(spark, path))
    )
    edited_ids = prepare_semi_join_keys(
        edit_state.select(F.col("source_id").alias("id_prod"))
    )
    matched = maintenance.with_stored_lineage(
        base_products.join(edited_ids, "id_prod", "left_semi")
    )
    edited = maintenance.apply_patch_struct(
        matched.join(edit_state, ["origin", "source_id"]), "fields"
    )
    return edited.select(*LINEAGE_COLUMNS, "deleted")


def _write_base_products(products: DataFrame, out_dir: str) -> dict:
    """Write the base snapshot, then save and return its path, partition count and maximum ID."""
    spark = products.sparkSession
    n_rows, max_id = products.agg(
        F.count("*"), F.coalesce(F.max("id_prod"), F.lit(-1))
    ).first()
    n_partitions = min(
        _MAX_PARTITIONS, 1 + n_rows // get_setting(spark, ROWS_PER_TASK_CONF)
    )
    path = get_next_version_path(spark, f"{out_dir}/first_products")
    partitioned = products.withColumn(
        "part", _hash_partition_id("id_prod", n_partitions)
    ).repartition("part")
    write_version(partitioned, path, "part")
    base_metadata = {"path": path, "n_parts": n_partitions, "highest_id": max_id}
    write_metadata(spark, f"{out_dir}/first_products/note.json", **base_metadata)
    return base_metadata


def _read_base_metadata(spark: SparkSession, out_dir: str) -> dict:
    return read_metadata(spark, f"{out_dir}/first_products/note.json")


def _read_base_products(spark: SparkSession, base_metadata: dict) -> DataFrame:
    return (
        spark.read.schema(to_ddl(TABLE_COLUMNS["produits"]))
        .parquet(base_metadata["path"])
        .drop("part")
    )


def _hash_partition_id(id_col: str, n_partitions: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(n_partitions))


def _product_changes_table(spark: SparkSession, out_dir: str) -> IncrementalTable:
    schema = f"origin string, source_id bigint, {to_ddl(TABLE_COLUMNS['produits'])}, deleted boolean"
    merge = make_upsert_merge("origin", "source_id")
    return IncrementalTable(spark, f"{out_dir}/live_products", schema, merge)


def _quarantine_table(spark: SparkSession, out_dir: str) -> IncrementalTable:
    schema = f"{to_ddl(TABLE_COLUMNS['product_edits'])}, reason string"
    merge = make_upsert_merge("edit_id")
    return IncrementalTable(spark, f"{out_dir}/live_rejected_calls", schema, merge)
