"""DuckDB reference queries for the loading jobs."""

from shelfmark.jobs.cleaning_sql import (
    CLEAN_CATALOG,
    EXPLODED_OFFERS,
    TYPED_REVIEWS,
    posexplode_sql,
)
from shelfmark.jobs.shared_sql import FIELDS, format_each, latest_records_sql, number
from shelfmark.schemas import RAW_COLUMNS, TABLE_IDS

PRODUCT_TABLE = f"SELECT record_no, {FIELDS} FROM ({CLEAN_CATALOG})"

REVIEW_TABLE = TYPED_REVIEWS

QUESTION_TABLE = posexplode_sql(
    "string_split(customer_questions_and_answers, '|')",
    "num_echange",
    "conversation",
    "uniq_id IS NOT NULL",
)

OFFER_TABLE = f"""
    SELECT record_no, uniq_id, num_offre, revendeur, {number("amount")} AS prix
    FROM (
        SELECT *, string_split(offer, '",') AS entries,
               trim(string_split(entries[1], '=>')[2], '{{}}[]" ') AS revendeur,
               replace(trim(string_split(entries[2], '=>')[2], '{{}}[]"£ '), ',', '') AS amount
        FROM ({EXPLODED_OFFERS}))"""

# Tokenize each file into fields with their trailing comma or newline, then group them into records.
CSV_RECORDS = rf"""(
    WITH texts AS (
        SELECT file_id, regexp_extract_all(
            ltrim(content, chr(65279)) || chr(10), '"(?:[^"]|"")*(?:"[^,\n]*[,\n]|$)|[^,\n]*[,\n]'
        ) AS pieces FROM catalog_files
    ), pieces AS (
        SELECT file_id, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM texts
    ), cells AS (
        SELECT *, regexp_full_match(piece, '"([^"]|"")*') AS is_cut,
               regexp_replace(piece, '(,|\r?\n)$', '') AS cell,
               if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell) AS value,
               count(*) FILTER (ends_with(piece, chr(10))) OVER (
                   PARTITION BY file_id ORDER BY place
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
        FROM pieces
    ), lines AS (
        SELECT file_id, line, bool_or(is_cut) AS is_cut, list(
            if(value IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, value)
            ORDER BY place) AS items
        FROM cells GROUP BY file_id, line HAVING count(*) > 1 OR max(cell) <> ''
    ), records AS (
        SELECT *, first(items) OVER in_file AS header FROM lines
        WINDOW in_file AS (PARTITION BY file_id ORDER BY line) QUALIFY row_number() OVER in_file > 1
    )
    SELECT file_id, line, is_cut OR len(items) > len(header) AS malformed,
           {format_each("items[list_position(header, '{0}')] AS {0}", RAW_COLUMNS)}
    FROM records)"""

GOOD_CSV_RECORDS = (
    f"SELECT * EXCLUDE (line, malformed) FROM {CSV_RECORDS} WHERE NOT malformed"
)

ALL_ROWS = f"""
    SELECT 'produits' AS table_name, * FROM ({PRODUCT_TABLE})
    UNION ALL BY NAME SELECT 'reviews' AS table_name, * FROM ({REVIEW_TABLE})
    UNION ALL BY NAME SELECT 'questions' AS table_name, * FROM ({QUESTION_TABLE})
    UNION ALL BY NAME SELECT 'vendeurs' AS table_name, * FROM ({OFFER_TABLE})"""

# The union of all four tables as loaded from the files, using the file id as the record number.
ROWS_FROM_FILES = f"""(
    WITH catalog_raw AS (SELECT file_id AS record_no, * FROM ({GOOD_CSV_RECORDS})) {ALL_ROWS})"""

TABLE_COUNTS = format_each("count(*) FILTER (table_name = '{0}') AS n_{0}", TABLE_IDS)

LOAD_TOTALS = f"""
    SELECT uniq_id, {TABLE_COUNTS}, max(price) AS max_price,
           try_cast(sum(stock) AS BIGINT) AS total_stock, sum(note) AS sum_note,
           max(date_clean) AS last_review, min(prix) AS min_prix
    FROM {ROWS_FROM_FILES} GROUP BY uniq_id"""

ROWS_PER_RECORD = (
    f"SELECT record_no, uniq_id, {TABLE_COUNTS} FROM ({ALL_ROWS}) GROUP BY ALL"
)

PRODUCTS_AFTER_INSERT = f"""
    SELECT id_prod,
           if(id_prod IN (SELECT record_no FROM catalog_raw), 'conflict', 'untouched') AS outcome,
           {FIELDS}
    FROM produits
    UNION ALL
    SELECT record_no, 'created', {FIELDS} FROM ({PRODUCT_TABLE})
    WHERE record_no NOT IN (SELECT id_prod FROM produits)"""

PRODUCTS_AFTER_UPSERT = f"""
    WITH stored AS {latest_records_sql("produits", "id_prod")},
         scraped AS {latest_records_sql(f"({PRODUCT_TABLE})", "record_no")}
    SELECT if(uniq_id IN (SELECT uniq_id FROM stored), 'replaced', 'inserted') AS outcome, {FIELDS}
    FROM scraped
    UNION ALL
    SELECT 'kept', {FIELDS} FROM stored ANTI JOIN scraped USING (uniq_id)"""

OFFERS_AFTER_REPLACEMENT = f"""
    SELECT 'stored' AS origin, offer_id AS source_id, num_offre, uniq_id, revendeur, prix
    FROM vendeurs ANTI JOIN catalog_raw USING (uniq_id)
    UNION ALL
    SELECT 'export', record_no, num_offre, uniq_id, revendeur, prix
    FROM ({OFFER_TABLE}) SEMI JOIN {latest_records_sql("catalog_raw", "record_no")} USING (record_no)"""

OFFER_ROW_IDS = """
    SELECT offer_id, uniq_id, num_offre,
           row_number() OVER (ORDER BY uniq_id NULLS LAST, num_offre, offer_id) - 1 AS row_id
    FROM vendeurs"""
