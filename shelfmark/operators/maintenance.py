"""Batch insert, patch, delete and lookup operations for products.

Each function returns a new DataFrame without modifying its input. Child tables are not affected.
Batches are first reduced to one row per key; if the result is small enough to broadcast, the
products are not shuffled.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.records import ADD, CALL_ORDER, DELETE, UPDATE, accepted_calls
from shelfmark.operators.summaries import union_by_name
from shelfmark.plans.lineage import broadcast_if_small, prepare_semi_join_keys
from shelfmark.plans.ordered import Order, last_non_null, number_rows
from shelfmark.schemas import PRODUCT_FIELDS

_log = logging.getLogger(__name__)

STORED, ADDED = "stored", "added"

# Product columns plus row lineage. source_id is the id of the stored row or of the add call.
LINEAGE_COLUMNS = ("origin", "source_id", "id_prod", *PRODUCT_FIELDS)

_MAX_ID = (1 << 63) - 1
# With this many ids available, a batch is assumed to fit without counting its rows.
_ID_HEADROOM = 1 << 44


def assign_row_ids(
    df: DataFrame, order_by: Order, start: int = 0, id_col: str = "row_id"
) -> DataFrame:
    """Assign consecutive row ids from ``start``. ``order_by`` must not produce ties."""
    return number_rows(df, [], order_by, id_col, start=start)


def assign_fresh_ids(
    df: DataFrame,
    order_by: Order,
    existing_df: DataFrame,
    id_col: str,
    highest_id: int | None = None,
) -> DataFrame:
    """Assign ids to new rows that do not collide with ``id_col`` in ``existing_df``.

    Ids start after ``highest_id`` (by default the maximum existing id), so a greater id still means
    a newer row. If the batch would overflow the id range, this logs a warning and assigns unused
    ids starting from 0 instead.
    """
    if highest_id is None:
        highest_id = existing_df.agg(F.coalesce(F.max(id_col), F.lit(-1))).first()[0]
    headroom = _MAX_ID - highest_id
    if headroom >= _ID_HEADROOM or df.count() <= headroom:
        numbered = assign_row_ids(df, order_by, 1, id_col)
        return numbered.withColumn(id_col, F.col(id_col) + highest_id)
    _log.warning(
        "no room above %s %d: the new rows will seem older", id_col, highest_id
    )
    candidate_ids = existing_df.sparkSession.range(
        existing_df.count() + df.count()
    ).toDF(id_col)
    unused_ids = assign_row_ids(
        candidate_ids.join(existing_df, id_col, "left_anti"), [id_col]
    )
    return (
        assign_row_ids(df.drop(id_col), order_by)
        .join(unused_ids, "row_id")
        .drop("row_id")
    )


def insert_if_absent(
    existing_df: DataFrame, incoming_df: DataFrame, key: str = "id_prod"
) -> DataFrame:
    """Insert incoming rows whose key does not exist yet, leaving existing rows unchanged.

    The key must be unique on both sides. ``outcome`` is ``created`` for inserted rows, ``conflict``
    for existing rows whose key is also in ``incoming_df``, and ``untouched`` otherwise.
    """
    matched = incoming_df.join(existing_df, key, "left_semi")
    conflicts = broadcast_if_small(
        matched.select(key, F.lit("conflict").alias("outcome"))
    )
    retained = existing_df.join(conflicts, key, "left").fillna("untouched", "outcome")
    inserted = incoming_df.join(conflicts, key, "left_anti").withColumn(
        "outcome", F.lit("created")
    )
    non_key_cols = [name for name in existing_df.columns if name != key]
    return retained.unionByName(inserted).select(key, "outcome", *non_key_cols)


def append_products(
    products: DataFrame,
    records: DataFrame,
    source: str = "edit_id",
    highest_id: int | None = None,
) -> DataFrame:
    """Append every record with a new id, without cleaning or deduplication.

    ``source`` is the unique id column of ``records``. The result has the ``LINEAGE_COLUMNS``.
    """
    return with_stored_lineage(products).unionByName(
        assign_new_product_ids(records, products, source, highest_id)
    )


def delete_products(
    products: DataFrame, ids: DataFrame, key: str = "id_prod"
) -> DataFrame:
    """Remove the products listed in ``ids``. Null, unknown and duplicate ids are tolerated."""
    return products.join(
        prepare_semi_join_keys(ids.select(key)), key, "left_anti"
    ).select(*products.columns)


def lookup_products(
    products: DataFrame, ids: DataFrame, key: str = "id_prod"
) -> DataFrame:
    """Return the products listed in ``ids``. Duplicate ids do not produce duplicate rows."""
    return products.join(
        prepare_semi_join_keys(ids.select(key)), key, "left_semi"
    ).select(*products.columns)


def patch_products(
    products: DataFrame,
    patches: DataFrame,
    key: str = "id_prod",
    order_by: Sequence[str] = CALL_ORDER,
    skip_blank: bool = True,
) -> DataFrame:
    """Update each product field to its latest value in ``patches``. No rows are inserted.

    Null always means "leave unchanged". With ``skip_blank``, so do zero and the empty string.
    Patches are aggregated to one row per key before the join, so frequently edited products do not
    skew it.
    """
    fields = [
        name for name in PRODUCT_FIELDS if name in patches.columns and name != key
    ]
    field_exprs = {
        name: null_if_blank(name) if skip_blank else F.col(name) for name in fields
    }
    merged_patches = patches.groupBy(key).agg(
        *(
            last_non_null(expr, order_by).alias(name)
            for name, expr in field_exprs.items()
        )
    )
    changes = broadcast_if_small(merged_patches).select(
        key, F.struct(*fields).alias("_patch")
    )
    return apply_patch_struct(products.join(changes, key, "left"), "_patch").select(
        *products.columns
    )


def apply_edit_log(
    products: DataFrame, calls: DataFrame, highest_id: int | None = None
) -> DataFrame:
    """Apply validated calls (one row per call) and return the products with ``LINEAGE_COLUMNS``.

    Deletes are final and no call can target a newly added row, so adds, updates and deletes
    commute. Only the order of updates to the same field matters.
    """
    retained = delete_products(products, accepted_calls(calls, DELETE))
    patched = patch_products(retained, accepted_calls(calls, UPDATE))
    inserted = assign_new_product_ids(
        accepted_calls(calls, ADD), products, highest_id=highest_id
    )
    return with_stored_lineage(patched).unionByName(inserted)


def net_changes(
    products: DataFrame, calls: DataFrame, highest_id: int | None = None
) -> DataFrame:
    """Return one row per product that ``apply_edit_log`` would change, with its ``action``.

    A ``create`` populates all fields, an ``update`` only the changed fields, and a ``delete`` none.
    """
    deletes, updates = (accepted_calls(calls, route) for route in (DELETE, UPDATE))
    update_targets = delete_products(lookup_products(products, updates), deletes)
    patched = patch_products(
        update_targets.withColumn("old", F.struct(*PRODUCT_FIELDS)), updates
    )
    diffs = patched.withColumns(
        {name: F.nullif(F.col(name), F.col("old")[name]) for name in PRODUCT_FIELDS}
    )
    changes_by_action = {
        "create": assign_new_product_ids(
            accepted_calls(calls, ADD), products, highest_id=highest_id
        ),
        "update": with_stored_lineage(diffs.dropna("all", subset=list(PRODUCT_FIELDS))),
        "delete": with_stored_lineage(lookup_products(products, deletes)).drop(
            *PRODUCT_FIELDS
        ),
    }
    labelled_dfs = (
        df.withColumn("origin", F.lit(action))
        for action, df in changes_by_action.items()
    )
    return union_by_name(labelled_dfs).withColumnRenamed("origin", "action")


def null_if_blank(field: str) -> Column:
    """Return a product field with zero or the empty string replaced by null."""
    blank = "" if PRODUCT_FIELDS[field] == "string" else 0
    return F.when(F.col(field) != blank, F.col(field))


def apply_patch_struct(df: DataFrame, patch_col: str) -> DataFrame:
    """Overwrite columns with the matching non-null fields of the ``patch_col`` struct."""
    fields = df.schema[patch_col].dataType.names
    return df.withColumns(
        {name: F.coalesce(F.col(patch_col)[name], name) for name in fields}
    )


def with_stored_lineage(products: DataFrame) -> DataFrame:
    """Mark existing products as stored and select the ``LINEAGE_COLUMNS``."""
    with_lineage = products.withColumns(
        {"origin": F.lit(STORED), "source_id": F.col("id_prod")}
    )
    return with_lineage.select(*LINEAGE_COLUMNS)


def assign_new_product_ids(
    records: DataFrame,
    products: DataFrame,
    source: str = "edit_id",
    highest_id: int | None = None,
) -> DataFrame:
    """Assign ids unused in ``products`` to new records and select the ``LINEAGE_COLUMNS``."""
    with_lineage = records.select(
        F.lit(ADDED).alias("origin"), F.col(source).alias("source_id"), *PRODUCT_FIELDS
    )
    numbered = assign_fresh_ids(
        with_lineage, ["source_id"], products, "id_prod", highest_id
    )
    return numbered.select(*LINEAGE_COLUMNS)
