"""DuckDB reference queries for the maintenance jobs, using their default arguments."""

from shelfmark.jobs.loading_sql import (
    OFFERS_AFTER_REPLACEMENT,
    PRODUCTS_AFTER_UPSERT,
    QUESTION_TABLE,
    REVIEW_TABLE,
)
from shelfmark.jobs.quality_sql import RELISTED_PRODUCTS
from shelfmark.jobs.shared_sql import CURRENT_PRODUCTS, trimmed
from shelfmark.schemas import BODY_PIECES, LIST_POSITIONS, TABLE_IDS

_IS_ORPHAN = "NOT EXISTS (FROM produits p WHERE p.uniq_id = t.uniq_id)"
_IS_DUPLICATE_TEMPLATE = "count(uniq_id) OVER (PARTITION BY {}) > 1"
_RULES = [
    ("produits", "missing_id", "uniq_id IS NULL OR uniq_id = ''"),
    ("produits", "repeated_id", _IS_DUPLICATE_TEMPLATE.format("uniq_id")),
    ("produits", "bad_price", "price <= 0"),
    (
        "produits",
        "bad_count",
        "stock < 0 OR number_of_reviews < 0 OR number_of_answered_questions < 0",
    ),
    (
        "produits",
        "bad_rating",
        "average_review_rating < 0 OR average_review_rating > 5",
    ),
    ("vendeurs", "bad_price", "prix <= 0"),
    *((table, "orphan", _IS_ORPHAN) for table in LIST_POSITIONS),
    *(
        (
            table,
            "repeated_position",
            _IS_DUPLICATE_TEMPLATE.format(f"uniq_id, {position_col}"),
        )
        for table, position_col in LIST_POSITIONS.items()
    ),
]

FAILURES_PER_RULE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS n_rows,
           count(failing_id) AS n_failed, min(failing_id) AS first_id
    FROM (SELECT if({failure_condition}, {TABLE_IDS[table]}, NULL) AS failing_id FROM {table} t)"""
    for table, rule, failure_condition in _RULES
)

MERGED_LISTINGS = f"""
    WITH RECURSIVE pairs AS MATERIALIZED ({RELISTED_PRODUCTS}),
    links(a, b) AS (
        SELECT uniq_id_a, uniq_id_b FROM pairs UNION SELECT uniq_id_b, uniq_id_a FROM pairs),
    reach AS (
        SELECT uniq_id, uniq_id AS other, id_prod FROM {CURRENT_PRODUCTS}
        UNION SELECT b, other, id_prod FROM reach JOIN links ON a = uniq_id
    ), masters AS (
        SELECT uniq_id, arg_min(other, id_prod) AS master_id, count(*) AS n_listings
        FROM reach GROUP BY uniq_id)
    SELECT *,
        (SELECT count(*) FROM reviews JOIN masters o USING (uniq_id) WHERE o.master_id = m.uniq_id)
            AS n_reviews,
        (SELECT count(*) FROM questions JOIN masters o USING (uniq_id)
         WHERE o.master_id = m.uniq_id)
            AS n_questions,
        (SELECT count(*) FROM vendeurs JOIN masters o USING (uniq_id) WHERE o.master_id = m.uniq_id)
            AS n_offers
    FROM masters m"""

_REVIEW_DEDUP_KEY = f"uniq_id, note, date_clean, {', '.join(map(trimmed, ['resume', 'qui', *BODY_PIECES]))}"
_QUESTION_DEDUP_KEY = f"uniq_id, {trimmed('conversation')}"


def _count_per_product_sql(table: str) -> str:
    return f"(SELECT count(*) FROM {table} c WHERE c.uniq_id = p.uniq_id)"


REFRESHED_CATALOG = f"""
    WITH new_r AS (SELECT {_REVIEW_DEDUP_KEY} FROM ({REVIEW_TABLE}) EXCEPT SELECT {_REVIEW_DEDUP_KEY} FROM reviews),
    new_q AS (SELECT {_QUESTION_DEDUP_KEY} FROM ({QUESTION_TABLE}) EXCEPT SELECT {_QUESTION_DEDUP_KEY} FROM questions),
    offers AS ({OFFERS_AFTER_REPLACEMENT}),
    ids AS (
        SELECT uniq_id, max(id_prod) AS id_prod FROM produits GROUP BY uniq_id
        UNION ALL
        SELECT uniq_id, (SELECT coalesce(max(id_prod), -1) FROM produits)
                        + row_number() OVER (ORDER BY max(record_no))
        FROM catalog_raw ANTI JOIN produits USING (uniq_id) WHERE uniq_id IS NOT NULL
        GROUP BY uniq_id)
    SELECT uniq_id, id_prod, outcome, price,
           {_count_per_product_sql("reviews")} + {_count_per_product_sql("new_r")} AS n_reviews, {_count_per_product_sql("new_r")} AS new_reviews,
           {_count_per_product_sql("questions")} + {_count_per_product_sql("new_q")} AS n_questions,
           {_count_per_product_sql("new_q")} AS new_questions, {_count_per_product_sql("offers")} AS n_offers
    FROM ({PRODUCTS_AFTER_UPSERT}) p JOIN ids USING (uniq_id)"""
