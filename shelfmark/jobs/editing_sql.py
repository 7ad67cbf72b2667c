"""DuckDB reference queries for the editing jobs."""

from shelfmark.jobs.shared_sql import (
    DISTINCT_EDITS,
    DISTINCT_READS,
    FIELDS,
    format_each,
    number,
    whole_number,
)
from shelfmark.schemas import PRODUCT_FIELDS

_CONVERSIONS = {"string": str, "double": number, "bigint": whole_number}


def _cast_field_sql(field: str) -> str:
    is_scalar = (
        f"json_type(record, '$.{field}') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')"
    )
    value = _CONVERSIONS[PRODUCT_FIELDS[field]](
        f"json_extract_string(record, '$.{field}')"
    )
    return f"CASE WHEN {is_scalar} THEN {value} END AS {field}"


def _blank_to_null_sql(field: str) -> str:
    blank_literal = "''" if PRODUCT_FIELDS[field] == "string" else "0"
    return f"nullif({field}, {blank_literal}) AS {field}"


_INVALID_FIELD_TEMPLATE = (
    "CASE WHEN json_type(record, '$.{0}') <> 'NULL' AND {0} IS NULL THEN '{0}' END"
)

_VALIDATED_EDITS = f"""(
    SELECT *, if(record IS NULL, 'body', concat_ws(',', {format_each(_INVALID_FIELD_TEMPLATE, sorted(PRODUCT_FIELDS))}))
              AS invalid_fields, invalid_fields = '' AS valid
    FROM (
        SELECT *, {", ".join(map(_cast_field_sql, PRODUCT_FIELDS))}
        FROM (
            SELECT *, if(json_type(try_cast(body AS JSON)) = 'OBJECT', body, NULL) AS record
            FROM {DISTINCT_EDITS})))"""

_EDIT_LOG_CTES = f"""
    WITH calls AS MATERIALIZED {_VALIDATED_EDITS},
    deletes AS (SELECT * FROM calls WHERE route = 'delete'),
    updates AS (SELECT * FROM calls WHERE route = 'update' AND valid),
    patches AS (
        SELECT edit_id, sent_at, id_prod, {", ".join(map(_blank_to_null_sql, PRODUCT_FIELDS))} FROM updates)
"""

# A field's latest non-null value in the edits, falling back to the stored value.
# Expects a join of stored rows (alias p) and edits (alias c).
_LAST_VALUE_TEMPLATE = """coalesce(
    last(c.{0} ORDER BY c.sent_at, c.edit_id) FILTER (c.{0} IS NOT NULL), any_value(p.{0}))"""


def _apply_patches_sql(patches_table: str) -> str:
    return f"""(
        SELECT id_prod, {format_each(_LAST_VALUE_TEMPLATE + " AS {0}", PRODUCT_FIELDS)}
        FROM produits p LEFT JOIN {patches_table} c USING (id_prod) GROUP BY id_prod)"""


def _append_products_sql(base_relation: str) -> str:
    return f"""
        SELECT 'stored' AS origin, id_prod AS source_id, id_prod, {FIELDS} FROM {base_relation}
        UNION ALL
        SELECT 'added', edit_id,
               (SELECT coalesce(max(id_prod), -1) FROM produits)
                   + row_number() OVER (ORDER BY edit_id),
               {FIELDS}
        FROM calls WHERE route = 'add' AND valid"""


CONFORMED_RECORDS = f"""
    SELECT edit_id, valid, invalid_fields, {FIELDS}
    FROM {_VALIDATED_EDITS} WHERE route IN ('add', 'update')"""

PRODUCTS_AFTER_APPEND = _EDIT_LOG_CTES + _append_products_sql("produits")

PRODUCTS_AFTER_PATCH = f"{_EDIT_LOG_CTES} SELECT * FROM {_apply_patches_sql('patches')}"

PRODUCTS_AFTER_DELETE = """
    SELECT * FROM produits
    ANTI JOIN (SELECT * FROM product_edits WHERE route = 'delete') USING (id_prod)"""

PRODUCTS_AFTER_EDITS = _EDIT_LOG_CTES + _append_products_sql(
    f"{_apply_patches_sql('patches')} ANTI JOIN deletes USING (id_prod)"
)

REQUESTED_PRODUCTS = """
    SELECT * FROM produits
    WHERE id_prod IN (SELECT id_prod FROM api_reads WHERE route = 'product')"""

_AS_OF_VALUE_TEMPLATE = "CASE WHEN found THEN " + _LAST_VALUE_TEMPLATE + " END AS {0}"

PRODUCTS_AS_OF_REQUEST = f"""{_EDIT_LOG_CTES},
    lookups AS (
        SELECT request_id, id_prod, sent_at,
               EXISTS (FROM produits p WHERE p.id_prod = r.id_prod) AND NOT EXISTS (
                   FROM deletes d WHERE d.id_prod = r.id_prod AND d.sent_at <= r.sent_at) AS found
        FROM {DISTINCT_READS} r WHERE route = 'product')
    SELECT request_id, r.id_prod, found, {format_each(_AS_OF_VALUE_TEMPLATE, ("product_name", "price", "stock"))}
    FROM lookups r
    LEFT JOIN produits p ON p.id_prod = r.id_prod
    LEFT JOIN patches c ON c.id_prod = r.id_prod AND c.sent_at <= r.sent_at
    GROUP BY request_id, r.id_prod, found"""

_FIELD_CHANGED_TEMPLATE = (
    "CAST(any_value(u.{0}) IS NOT NULL AND any_value(u.{0}) IS DISTINCT FROM "
)
_FIELD_CHANGED_TEMPLATE += _LAST_VALUE_TEMPLATE + " AS INTEGER)"

_PRODUCT_EXISTS = """
    EXISTS (FROM produits p WHERE p.id_prod = u.id_prod) AND NOT EXISTS (
        FROM deletes d
        WHERE d.id_prod = u.id_prod AND (d.sent_at, d.edit_id) < (u.sent_at, u.edit_id))"""

EDIT_OUTCOMES = f"""{_EDIT_LOG_CTES},
    changes AS (
        SELECT u.edit_id, {format_each(_FIELD_CHANGED_TEMPLATE, PRODUCT_FIELDS, " + ")} AS n
        FROM patches u JOIN produits p USING (id_prod)
        LEFT JOIN patches c
               ON c.id_prod = u.id_prod AND (c.sent_at, c.edit_id) < (u.sent_at, u.edit_id)
        GROUP BY u.edit_id),
    outcomes AS (
        SELECT edit_id, route, n, CASE
            WHEN route NOT IN ('add', 'update', 'delete') OR (route <> 'delete' AND NOT valid)
                 OR (route <> 'add' AND id_prod IS NULL) THEN 'rejected'
            WHEN route = 'add' THEN 'created'
            WHEN NOT ({_PRODUCT_EXISTS}) THEN 'not_found'
            WHEN route = 'delete' THEN 'deleted'
            WHEN n > 0 THEN 'updated'
            ELSE 'noop' END AS outcome
        FROM calls u LEFT JOIN changes USING (edit_id))
    SELECT edit_id, route, outcome, if(outcome = 'updated', n, 0) AS n_changed FROM outcomes"""

_DROPPED_VALUE_TEMPLATE = """
    SELECT id_prod, '{0}' AS field, edit_id, sent_at
    FROM updates u JOIN kept USING (id_prod) JOIN meant USING (id_prod)
    WHERE u.{0} IS NOT NULL AND kept.{0} IS DISTINCT FROM meant.{0}
    QUALIFY row_number() OVER (PARTITION BY id_prod ORDER BY sent_at DESC, edit_id DESC) = 1"""

DROPPED_PATCH_VALUES = f"""{_EDIT_LOG_CTES},
    kept AS MATERIALIZED {_apply_patches_sql("patches")}, meant AS MATERIALIZED {_apply_patches_sql("updates")}
    {format_each(_DROPPED_VALUE_TEMPLATE, PRODUCT_FIELDS, " UNION ALL ")}"""

PRICE_HISTORY = f"""{_EDIT_LOG_CTES},
    prices AS (
        SELECT id_prod, price, NULL AS sent_at, NULL AS edit_id FROM produits
        UNION ALL
        SELECT id_prod, price, sent_at, edit_id FROM patches u
        WHERE price IS NOT NULL AND {_PRODUCT_EXISTS}),
    versions AS (
        SELECT * FROM prices
        QUALIFY sent_at IS NULL OR price IS DISTINCT FROM lag(price) OVER (
            PARTITION BY id_prod ORDER BY sent_at NULLS FIRST, edit_id))
    SELECT id_prod, CAST(row_number() OVER in_time - 1 AS INTEGER) AS version, price,
           sent_at AS valid_from, coalesce(lead(sent_at) OVER in_time, deleted_at) AS valid_to
    FROM versions
    LEFT JOIN (SELECT id_prod, min(sent_at) AS deleted_at FROM deletes GROUP BY ALL) USING (id_prod)
    WINDOW in_time AS (PARTITION BY id_prod ORDER BY sent_at NULLS FIRST, edit_id)"""
