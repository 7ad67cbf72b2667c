"""Edit log replay for per-call outcomes and point-in-time table state.

``calls`` is the output of ``check_calls``, with one row per call. A replay unions each product's
stored row and its calls into one ordered timeline and scans it once, avoiding a self-join.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import fingerprint
from shelfmark.operators.maintenance import lookup_products, null_if_blank
from shelfmark.operators.records import ADD, CALL_ORDER, DELETE, UPDATE, accepted_calls
from shelfmark.operators.summaries import union_by_name
from shelfmark.plans.ordered import with_preceding_aggregates
from shelfmark.plans.skew import find_hot_keys
from shelfmark.schemas import PRODUCT_FIELDS

# Fields returned by a point-in-time lookup.
LOOKUP_FIELDS = ("product_name", "price", "stock")

# Synthetic timeline event types. A stored row has a null timestamp, so it sorts before every call.
_STORED, _READ, _END = "stored", "read", "end"


def edit_outcomes(products: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each call's ``outcome`` and, for updates, the number of changed fields."""
    edits = accepted_calls(calls, UPDATE, DELETE)
    comparison_cols = [_comparison_value(name) for name in PRODUCT_FIELDS]
    snapshot = products.select(
        "id_prod", F.lit(_STORED).alias("route"), *comparison_cols
    )
    normalised = edits.withColumns(
        {name: null_if_blank(name) for name in PRODUCT_FIELDS}
    )
    edit_events = normalised.select("id_prod", "route", *CALL_ORDER, *comparison_cols)
    replayed = with_preceding_aggregates(
        union_by_name([lookup_products(snapshot, edits), edit_events]),
        ["id_prod"],
        CALL_ORDER,
        latest={
            "exists": _exists_after_event(),
            **{f"old_{name}": F.col(name) for name in PRODUCT_FIELDS},
        },
        hot=find_hot_keys(edits, ["id_prod"]),
    )

    route = F.col("route")
    exists = F.coalesce("exists", F.lit(False))
    n_changed = reduce(add, (_is_changed(name).cast("int") for name in PRODUCT_FIELDS))
    outcome = (
        F.when(~exists, "not_found")
        .when(route == DELETE, "deleted")
        .when(F.col("n_changed") > 0, "updated")
        .otherwise("noop")
    )
    replay_outcomes = (
        replayed.filter(route != _STORED)
        .withColumn(
            "n_changed", F.when(exists & (route == UPDATE), n_changed).otherwise(0)
        )
        .select("edit_id", "route", outcome.alias("outcome"), "n_changed")
    )
    is_rejected = F.isnotnull("reason")
    created_or_rejected = calls.filter(is_rejected | (route == ADD)).select(
        "edit_id",
        "route",
        F.when(is_rejected, "rejected").otherwise("created").alias("outcome"),
        F.lit(0).alias("n_changed"),
    )
    return replay_outcomes.unionByName(created_or_rejected)


def dropped_patch_values(products: DataFrame, calls: DataFrame) -> DataFrame:
    """Find fields whose latest patch sent zero or an empty string but that hold another value."""
    blank_flags = accepted_calls(calls, UPDATE).select(
        "id_prod",
        *CALL_ORDER,
        *(
            F.when(F.isnotnull(name), _is_blank_value(name)).alias(name)
            for name in PRODUCT_FIELDS
        ),
    )
    field_updates = blank_flags.unpivot(
        ["id_prod", *CALL_ORDER], list(PRODUCT_FIELDS), "field", "is_blank"
    )
    latest_blanks = (
        field_updates.filter(F.isnotnull("is_blank"))
        .groupBy("id_prod", "field")
        .agg(
            F.max(F.struct(*CALL_ORDER, "is_blank")).alias("last"),
            F.bool_and("is_blank").alias("never_set"),
        )
        .filter("last.is_blank")
    )
    blank_fields = F.array_compact(
        F.array(*(F.when(_is_blank_value(name), name) for name in PRODUCT_FIELDS))
    )
    # Patches never write blanks, so a field ends up blank only if it was stored blank and never
    # overwritten.
    remains_blank = F.col("never_set") & F.array_contains(
        "stored_blanks", F.col("field")
    )
    return (
        latest_blanks.join(
            products.select("id_prod", blank_fields.alias("stored_blanks")), "id_prod"
        )
        .filter(~remains_blank)
        .select("id_prod", "field", "last.edit_id", "last.sent_at")
    )


def product_price_history(products: DataFrame, calls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history. Each version is valid until the next change or delete."""
    route = F.col("route")
    edit_events = (
        accepted_calls(calls, UPDATE, DELETE)
        .select("id_prod", "route", *CALL_ORDER, null_if_blank("price").alias("price"))
        .filter((route == DELETE) | F.isnotnull("price"))
    )
    sentinels = products.select(
        "id_prod", "price", F.explode(F.lit([_STORED, _END])).alias("route")
    )
    order = [route == _END, *CALL_ORDER]
    hot_keys = find_hot_keys(edit_events, ["id_prod"])

    state_cols = {"exists": _exists_after_event(), "old_price": F.col("price")}
    replayed = with_preceding_aggregates(
        union_by_name([sentinels, edit_events]),
        ["id_prod"],
        order,
        latest=state_cols,
        hot=hot_keys,
    )
    takes_effect = F.col("exists") & ((route != UPDATE) | _is_changed("price"))
    change_events = replayed.filter((route == _STORED) | takes_effect)

    # Each change event after the first closes the version opened by the previous event.
    versions = with_preceding_aggregates(
        change_events,
        ["id_prod"],
        order,
        sums={"n_opened": F.lit(1)},
        latest={"valid_from": F.col("sent_at")},
        hot=hot_keys,
    )
    return versions.filter(route != _STORED).select(
        "id_prod",
        (F.col("n_opened") - 1).cast("int").alias("version"),
        F.col("old_price").alias("price"),
        "valid_from",
        F.col("sent_at").alias("valid_to"),
    )


def lookup_products_as_of(
    products: DataFrame, calls: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return the point-in-time product state for each lookup (``request_id, id_prod, sent_at``)."""
    route = F.col("route")
    snapshot = products.select("id_prod", *LOOKUP_FIELDS, F.lit(_STORED).alias("route"))
    edit_events = accepted_calls(calls, UPDATE, DELETE).select(
        "id_prod",
        "route",
        *CALL_ORDER,
        *(null_if_blank(name).alias(name) for name in LOOKUP_FIELDS),
    )
    read_events = lookups.select(
        "request_id", "id_prod", "sent_at", F.lit(_READ).alias("route")
    )
    as_of_cols = {f"seen_{name}": F.col(name) for name in LOOKUP_FIELDS}
    replayed = with_preceding_aggregates(
        union_by_name([snapshot, edit_events, read_events.distinct()]),
        ["id_prod"],
        # Calls have a null request_id, so they sort before lookups with the same timestamp.
        ["sent_at", "request_id", "edit_id"],
        latest={"exists": _exists_after_event(), **as_of_cols},
        hot=find_hot_keys(union_by_name([edit_events, read_events]), ["id_prod"]),
    )
    found = F.coalesce("exists", F.lit(False))
    return replayed.filter(route == _READ).select(
        "request_id",
        "id_prod",
        found.alias("found"),
        *(F.when(found, F.col(f"seen_{name}")).alias(name) for name in LOOKUP_FIELDS),
    )


def _exists_after_event() -> Column:
    """Return whether the product exists after an event, or null if existence is unaffected."""
    return F.when(F.col("route") == _STORED, True).when(F.col("route") == DELETE, False)


def _is_changed(field: str) -> Column:
    return F.isnotnull(field) & ~F.col(field).eqNullSafe(F.col(f"old_{field}"))


def _is_blank_value(field: str) -> Column:
    return F.isnotnull(field) & null_if_blank(field).isNull()


def _comparison_value(field: str) -> Column:
    value = F.col(field)
    return (
        fingerprint(value).alias(field) if PRODUCT_FIELDS[field] == "string" else value
    )
