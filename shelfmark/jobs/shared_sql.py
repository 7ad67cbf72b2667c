"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference queries favour simplicity over scalability and share no logic with the operators
they validate.
"""

from shelfmark.schemas import PRODUCT_FIELDS

FIELDS = ", ".join(PRODUCT_FIELDS)

_WHITESPACE_CHARS = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def format_each(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def trimmed(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def trimmed_or_null(text: str) -> str:
    """Return SQL that trims the text and converts an empty result to null."""
    return f"nullif({trimmed(text)}, '')"


def normalize_text_sql(text: str, separator: str = " ") -> str:
    """Return SQL that lowercases, trims and replaces whitespace runs with ``separator``."""
    return f"regexp_replace({trimmed(f'lower({text})')}, '[{_WHITESPACE_CHARS}]+', '{separator}', 'g')"


def token_at_sql(text: str, position: int) -> str:
    """Return SQL that extracts the whitespace-delimited token at a 1-based position."""
    return f"regexp_extract_all({text}, '[^{_WHITESPACE_CHARS}]+')[{position}]"


def words(text: str) -> str:
    """Return SQL that splits the text into lowercase alphanumeric tokens."""
    return rf"regexp_extract_all(lower({text}), '[\pL\pN]+')"


def number(text: str) -> str:
    """Return SQL that parses the text as a finite double, or null if invalid."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{_NUMBER_PATTERN}') AND isfinite({value}), {value}, NULL)"


def whole_number(text: str) -> str:
    """Return SQL that parses a number and truncates it to a 64-bit integer, or null on failure."""
    return f"try_cast(trunc({number(text)}) AS BIGINT)"


def round_to_tenth_sql(value: str) -> str:
    """Return SQL that rounds the value to one decimal place."""
    return f"round(({value}) * 10) / 10"


def position(order_by: str, partition_by: str = "") -> str:
    """Return SQL for a 1-based row number aliased as ``position``."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"CAST(row_number() OVER ({partition_clause} ORDER BY {order_by}) AS INTEGER) AS position"


def latest_records_sql(table: str, version_col: str) -> str:
    """Return a subquery that selects the latest record for each non-null ``uniq_id``."""
    return f"""(
        SELECT * FROM {table} WHERE uniq_id IS NOT NULL
        QUALIFY {version_col} = max({version_col}) OVER (PARTITION BY uniq_id))"""


def price_spreads_sql(offers_table: str) -> str:
    """Return a subquery for each product's min price, max price and spread over priced offers."""
    return f"""(
        SELECT uniq_id, count(*) AS n_priced, {round_to_tenth_sql("min(prix)")} AS mini,
               {round_to_tenth_sql("max(prix)")} AS maxi, {round_to_tenth_sql("max(prix) - min(prix)")} AS ecart
        FROM {offers_table} WHERE prix IS NOT NULL GROUP BY uniq_id)"""


CURRENT_PRODUCTS = f"""(
    SELECT *, {trimmed_or_null("categorie_1")} AS category FROM {latest_records_sql("produits", "id_prod")})"""

CATEGORISED_REVIEWS = f"""(
    SELECT reviews.*, category FROM reviews LEFT JOIN {CURRENT_PRODUCTS} USING (uniq_id))"""

DEDUPLICATED_REVIEWS = """(
    SELECT * FROM reviews
    QUALIFY review_id = max(review_id) OVER (PARTITION BY uniq_id, num_review))"""

DISTINCT_READS = "(SELECT DISTINCT * FROM api_reads)"
DISTINCT_EDITS = "(SELECT DISTINCT * FROM product_edits)"
