"""DuckDB reference queries for the cleaning and unnesting steps."""

from shelfmark.jobs.shared_sql import number, token_at_sql, trimmed, whole_number

_PRICE = r"""
    CASE WHEN regexp_full_match(price, '£*[0-9]*\.[0-9]+£*')
         THEN try_cast(replace(price, '£', '') AS DOUBLE) END AS price"""

_QUANTITY = f"coalesce({token_at_sql('number_available_in_stock', 1)}, '0')"
_STOCK = f"""
    {whole_number(_QUANTITY)} AS stock,
    coalesce({token_at_sql("number_available_in_stock", 2)}, 'no') AS type_stock"""

_RATING = f"{number(token_at_sql('average_review_rating', 1))} AS average_review_rating"

_COUNTS = ", ".join(
    whole_number(trimmed(f"replace({name}, ',', '')")) + f" AS {name}"
    for name in ("number_of_reviews", "number_of_answered_questions")
)

_LEVELS = ", ".join(
    f"string_split(amazon_category_and_sub_category, '>')[{level}] AS categorie_{level}"
    for level in range(1, 6)
)

CLEAN_PRICES = f"SELECT record_no, uniq_id, {_PRICE} FROM catalog_raw"
STOCK_AND_CONDITION = f"SELECT record_no, uniq_id, {_STOCK} FROM catalog_raw"
RATINGS = f"SELECT record_no, uniq_id, {_RATING} FROM catalog_raw"
REVIEW_COUNTS = f"SELECT record_no, uniq_id, {_COUNTS} FROM catalog_raw"
CATEGORY_LEVELS = f"SELECT record_no, uniq_id, {_LEVELS} FROM catalog_raw"

CLEAN_CATALOG = f"""
    SELECT * REPLACE ({_PRICE}, {_RATING}, {_COUNTS}), {_STOCK}, {_LEVELS} FROM catalog_raw"""


def posexplode_sql(
    array_expr: str, pos_alias: str, item_alias: str, condition: str = "true"
) -> str:
    """Build SQL that explodes an array in each raw record into rows with zero-based positions."""
    return f"""
        SELECT record_no, uniq_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS {pos_alias},
               unnest(items) AS {item_alias}
        FROM (SELECT record_no, uniq_id, {array_expr} AS items FROM catalog_raw WHERE {condition})"""


EXPLODED_REVIEWS = posexplode_sql(
    "string_split(customer_reviews, '|')", "num_review", "review", "uniq_id IS NOT NULL"
)

EXPLODED_OFFERS = posexplode_sql(
    """string_split(replace(sellers, '{"seller"=>', ''), '},')""", "num_offre", "offer"
)

REVIEW_FIELDS = f"""
    SELECT record_no, uniq_id, num_review, f[1] AS resume, f[2] AS note, f[3] AS date, f[4] AS qui,
           f[5] AS commentaire, f[6] AS autre_1, f[7] AS autre_2, f[8] AS autre_3, f[9] AS autre_4
    FROM (SELECT *, string_split(review, '//') AS f FROM ({EXPLODED_REVIEWS}))"""

_SCORE = f"CAST(list_position(['1.0', '2.0', '3.0', '4.0', '5.0'], {trimmed('note')}) AS DOUBLE)"

_MONTH = f"""list_position(
    string_split('Jan. Feb. Mar. April May Jun. July Aug. Sept. Oct. Nov. Dec.', ' '),
    {token_at_sql("date", 2)})"""

_DATE = f"""
    CASE WHEN regexp_full_match({token_at_sql("date", 1)}, '[0-9][0-9]?')
          AND regexp_full_match({token_at_sql("date", 3)}, '[0-9]{{4}}') AND {token_at_sql("date", 3)} > '0000'
         THEN try_cast({token_at_sql("date", 3)} || '-' || {_MONTH} || '-' || {token_at_sql("date", 1)} AS DATE)
    END"""

TYPED_REVIEWS = f"""
    SELECT * EXCLUDE (date) REPLACE ({_SCORE} AS note), {_DATE} AS date_clean
    FROM ({REVIEW_FIELDS})"""

REVIEW_SCORES = f"SELECT record_no, uniq_id, num_review, note FROM ({TYPED_REVIEWS})"
REVIEW_DATES = (
    f"SELECT record_no, uniq_id, num_review, date_clean FROM ({TYPED_REVIEWS})"
)
