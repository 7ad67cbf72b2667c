"""Parsing of an export's raw string columns into typed product columns.

Every step preserves all rows and requires no shuffle. Unparseable values become null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.numbers import to_bigint, to_double
from shelfmark.functions.text import (
    null_unless_matches,
    split_on_whitespace,
    trim_whitespace,
)
from shelfmark.schemas import CATEGORY_LEVELS, PRODUCT_FIELDS

CURRENCY = "£"
# A listed price must have a decimal point. Integers, thousands separators and ranges are rejected.
LISTED_PRICE_PATTERN = r"[0-9]*\.[0-9]+"
# Default product condition when the stock field does not specify one.
NO_CONDITION = "no"
LEVEL_SEPARATOR = ">"

COUNT_COLUMNS = ("number_of_reviews", "number_of_answered_questions")


def clean_prices(raw: DataFrame) -> DataFrame:
    """Parse ``price`` from text such as ``£3.42`` into a double."""
    amount = F.btrim("price", F.lit(CURRENCY))
    return raw.withColumn(
        "price", to_double(null_unless_matches(amount, LISTED_PRICE_PATTERN))
    )


def split_stock(raw: DataFrame) -> DataFrame:
    """Parse ``stock`` and ``type_stock`` from text such as ``5 new``. Blank means zero stock."""
    quantity = F.get("_tokens", 0)
    condition = F.get("_tokens", 1)
    return (
        raw.withColumn("_tokens", split_on_whitespace("number_available_in_stock"))
        .withColumn("stock", to_bigint(F.coalesce(quantity, F.lit("0"))))
        .withColumn("type_stock", F.coalesce(condition, F.lit(NO_CONDITION)))
        .drop("_tokens")
    )


def extract_ratings(raw: DataFrame) -> DataFrame:
    """Turn ``average_review_rating`` from text such as ``4.9 out of 5 stars`` into a number."""
    rating_col = "average_review_rating"
    extracted = raw.withColumn(rating_col, F.get(split_on_whitespace(rating_col), 0))
    return extracted.withColumn(rating_col, to_double(F.col(rating_col)))


def clean_review_counts(raw: DataFrame) -> DataFrame:
    """Parse review and answered-question counts from text such as ``1,204`` into integers."""
    digits = {
        name: trim_whitespace(F.replace(name, F.lit(","))) for name in COUNT_COLUMNS
    }
    return raw.withColumns(digits).withColumns(
        {name: to_bigint(F.col(name)) for name in digits}
    )


def split_categories(raw: DataFrame, trim: bool = False) -> DataFrame:
    """Add columns for the first five category levels, trimming whitespace if ``trim`` is set."""
    levels = {
        name: F.get("_levels", index) for index, name in enumerate(CATEGORY_LEVELS)
    }
    return (
        raw.withColumn(
            "_levels", F.split("amazon_category_and_sub_category", LEVEL_SEPARATOR)
        )
        .withColumns(
            {
                name: trim_whitespace(level) if trim else level
                for name, level in levels.items()
            }
        )
        .drop("_levels")
    )


def clean_catalog(raw: DataFrame, trim: bool = False) -> DataFrame:
    """Apply all cleaning steps, passing through the serialised lists and any extra columns."""
    return (
        raw.transform(clean_prices)
        .transform(split_stock)
        .transform(extract_ratings)
        .transform(clean_review_counts)
        .transform(split_categories, trim)
    )


def build_products(
    raw: DataFrame, key: Sequence[str] = ("record_no",), trim: bool = False
) -> DataFrame:
    """Build the product table from an export: the ``key`` columns and the typed product fields."""
    return clean_catalog(raw, trim).select(*key, *PRODUCT_FIELDS)
