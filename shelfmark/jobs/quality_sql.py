"""DuckDB reference queries for the data quality jobs with their default arguments."""

from shelfmark.jobs.cleaning_sql import REVIEW_FIELDS
from shelfmark.jobs.editing_sql import PRODUCTS_AFTER_DELETE
from shelfmark.jobs.loading_sql import PRODUCT_TABLE, REVIEW_TABLE
from shelfmark.jobs.shared_sql import (
    CURRENT_PRODUCTS,
    FIELDS,
    DEDUPLICATED_REVIEWS,
    format_each,
    normalize_text_sql,
    latest_records_sql,
    trimmed,
    trimmed_or_null,
    words,
)
from shelfmark.schemas import RAW_COLUMNS

_COLUMN_PROFILE_TEMPLATE = """
    SELECT '{0}' AS column_name, count(*) AS n_rows, count(*) - count({0}) AS n_null,
           count(DISTINCT {0}) AS n_distinct, CAST(max(length({0})) AS INTEGER) AS max_length,
           first({0} ORDER BY n DESC, {0}) AS top_value, nullif(max(n), 0) AS top_count
    FROM (SELECT {0}, count({0}) OVER (PARTITION BY {0}) AS n FROM catalog_raw)"""

RAW_PROFILE = format_each(_COLUMN_PROFILE_TEMPLATE, RAW_COLUMNS, " UNION ALL ")

_PRODUCT_VALUE_TEMPLATE = (
    "SELECT '{0}', r.{0}, p.{0} IS NULL FROM catalog_raw r JOIN p USING (record_no)"
)
_NUMERIC_PRODUCT_COLUMNS = (
    "price",
    "average_review_rating",
    "number_of_reviews",
    "number_of_answered_questions",
)

CLEANING_LOSSES = f"""
    WITH p AS ({PRODUCT_TABLE}), packed AS ({REVIEW_FIELDS}), typed AS ({REVIEW_TABLE}),
    cells (field, text, lost) AS (
        {format_each(_PRODUCT_VALUE_TEMPLATE, _NUMERIC_PRODUCT_COLUMNS, " UNION ALL ")}
        UNION ALL SELECT 'stock', number_available_in_stock, stock IS NULL
                  FROM catalog_raw JOIN p USING (record_no)
        UNION ALL SELECT 'note', packed.note, typed.note IS NULL
                  FROM packed JOIN typed USING (record_no, num_review)
        UNION ALL SELECT 'date_clean', date, date_clean IS NULL
                  FROM packed JOIN typed USING (record_no, num_review))
    SELECT field, regexp_replace({trimmed("text")}, '[0-9]+', '9', 'g') AS shape,
           count(*) AS n_lost, n_present, min(text) AS example
    FROM (SELECT *, count(*) OVER (PARTITION BY field) AS n_present FROM cells WHERE text NOTNULL)
    WHERE lost GROUP BY ALL"""

_TRACKED_COLUMNS = (
    "average_review_rating",
    "number_of_reviews",
    "price",
    "stock",
    "type_stock",
)
_CHANGED_FIELDS = format_each(
    "if(o.{0} IS DISTINCT FROM n.{0}, '{0}', NULL)", _TRACKED_COLUMNS
)

CATALOG_CHANGES = f"""
    SELECT uniq_id, concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields, o.price AS old_price,
           n.price AS new_price, o.stock AS old_stock, n.stock AS new_stock
    FROM {CURRENT_PRODUCTS} o JOIN {latest_records_sql(f"({PRODUCT_TABLE})", "record_no")} n USING (uniq_id)
    WHERE changed_fields <> ''"""

DEDUPLICATED_PRODUCTS = f"""
    SELECT id_prod, n_copies, conflicting, {FIELDS}
    FROM produits JOIN (
        SELECT max(id_prod) AS id_prod, count(*) AS n_copies,
               count(DISTINCT ({FIELDS})) > 1 AS conflicting
        FROM produits GROUP BY uniq_id, if(uniq_id IS NULL, id_prod, NULL)
    ) USING (id_prod)"""

ORPHAN_ROWS = f"""
    SELECT *, CASE WHEN uniq_id IS NULL THEN 'no_id'
                   WHEN uniq_id IN (SELECT uniq_id FROM produits) THEN 'deleted'
                   ELSE 'unknown' END AS reason
    FROM (
        SELECT 'reviews' AS table_name, review_id AS child_id, uniq_id FROM reviews
        UNION ALL SELECT 'questions', question_id, uniq_id FROM questions
        UNION ALL SELECT 'vendeurs', offer_id, uniq_id FROM vendeurs
    ) ANTI JOIN ({PRODUCTS_AFTER_DELETE}) USING (uniq_id)"""

RECONCILED_REVIEW_COUNTS = f"""
    SELECT uniq_id, number_of_reviews AS declared_reviews, count(review_id) AS stored_reviews,
           average_review_rating AS declared_rating, avg(note) AS stored_rating,
           CASE WHEN stored_reviews < declared_reviews THEN 'missing'
                WHEN stored_reviews = declared_reviews THEN 'complete'
                WHEN stored_reviews > declared_reviews THEN 'excess'
                ELSE 'undeclared' END AS status
    FROM {CURRENT_PRODUCTS} LEFT JOIN {DEDUPLICATED_REVIEWS} USING (uniq_id)
    GROUP BY uniq_id, number_of_reviews, average_review_rating"""

_BODY = "concat_ws('//', commentaire, autre_1, autre_2, autre_3, autre_4)"

REPAIRED_REVIEWS = f"""
    SELECT review_id, uniq_id, {trimmed_or_null("resume")} AS resume,
           {trimmed_or_null("qui")} AS qui, {trimmed_or_null(_BODY)} AS commentaire,
           CAST(list_count([commentaire, autre_1, autre_2, autre_3, autre_4]) AS INT) AS n_pieces
    FROM reviews"""

MANUFACTURER_SPELLINGS = f"""
    SELECT manufacturer,
           first(manufacturer) OVER (PARTITION BY form ORDER BY n_rows DESC, manufacturer)
               AS canonical,
           n_rows, CAST(sum(n_rows) OVER (PARTITION BY form) AS BIGINT) AS n_group
    FROM (SELECT manufacturer, {normalize_text_sql("manufacturer")} AS form, count(*) AS n_rows
          FROM produits GROUP BY ALL)
    WHERE form <> ''"""

OFFER_PRICE_OUTLIERS = """
    WITH medians AS (
        SELECT uniq_id, (prices[(n + 1) // 2] + prices[n // 2 + 1]) / 2 AS median_prix
        FROM (SELECT uniq_id, list(prix ORDER BY prix) AS prices, count(*) AS n
              FROM vendeurs WHERE prix > 0 GROUP BY uniq_id HAVING n >= 3))
    SELECT offer_id, uniq_id, revendeur, prix, median_prix,
           CASE WHEN prix > 3 * median_prix THEN 'high'
                WHEN 3 * prix < median_prix THEN 'low' END AS side
    FROM vendeurs JOIN medians USING (uniq_id) WHERE prix > 0 AND side IS NOT NULL"""

DUPLICATE_REVIEWS = f"""
    SELECT {normalize_text_sql("commentaire")} AS body, count(*) AS n_reviews,
           count(DISTINCT uniq_id) AS n_products, avg(note) AS mean_note,
           min(date_clean) AS first_day, max(date_clean) AS last_day
    FROM reviews WHERE length(body) >= 80 GROUP BY body HAVING n_products >= 3"""

RELISTED_PRODUCTS = f"""
    WITH names AS (
        SELECT uniq_id, {normalize_text_sql("manufacturer", "")} AS maker,
               list_distinct({words("product_name")}) AS words
        FROM {CURRENT_PRODUCTS} WHERE maker <> '' AND len(words) > 0)
    SELECT a.uniq_id AS uniq_id_a, b.uniq_id AS uniq_id_b,
           len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words))
               AS similarity
    FROM names a JOIN names b ON a.maker = b.maker AND a.uniq_id < b.uniq_id
    WHERE similarity >= 0.8"""
