"""Unnest reviews, questions and offers from the delimited string columns of an export.

Each table is built with one generator plus projections, without a shuffle. ``key`` lists the
columns that identify a raw row; they are copied to its child rows. Text is untrimmed unless
``trim`` is set.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import parse_review_date
from shelfmark.functions.numbers import to_double
from shelfmark.functions.text import null_unless_matches, trim_whitespace
from shelfmark.operators.cleaning import CURRENCY
from shelfmark.schemas import BODY_PIECES

# Review format: title // 5.0 // 6 April 2022 // author // body | next review
# Question format: question // answer | next exchange
ITEM_SEPARATOR = "|"
FIELD_SEPARATOR = "//"
REVIEW_FIELDS = ("resume", "note", "date", "qui", *BODY_PIECES)
REVIEW_SCORE_PATTERN = r"[1-5]\.0"

# Offer format: {"seller"=>[{"name_1"=>"A", "price_1"=>"£1.50"}, {...}]}
OFFER_PREFIX = '{"seller"=>'
OFFER_SEPARATOR = "},"
ENTRY_SEPARATOR = '",'
VALUE_SEPARATOR = "=>"
OFFER_PUNCTUATION = '{}[]" '


def split_on_literal(text: Column | str, separator: str, limit: int = -1) -> Column:
    """Split on a literal separator, preserving empty strings."""
    return F.split(text, re.escape(separator), limit)


def explode_reviews(raw: DataFrame, key: Sequence[str] = ("record_no",)) -> DataFrame:
    """Return one row per ``review``, indexed by ``num_review``, skipping products without an ID."""
    return _explode_items(raw, key, "customer_reviews", "num_review", "review")


def split_review_fields(reviews: DataFrame, trim: bool = False) -> DataFrame:
    """Replace ``review`` with its fields. Missing fields are null and extra fields are dropped."""
    fields = {name: F.get("review", index) for index, name in enumerate(REVIEW_FIELDS)}
    return (
        reviews.withColumn("review", split_on_literal("review", FIELD_SEPARATOR))
        .withColumns(
            {
                name: trim_whitespace(field) if trim else field
                for name, field in fields.items()
            }
        )
        .drop("review")
    )


def validate_review_scores(reviews: DataFrame) -> DataFrame:
    """Cast ``note`` to double if it is a whole score from ``1.0`` to ``5.0``, else set it to null."""
    return reviews.withColumn(
        "note",
        null_unless_matches(trim_whitespace("note"), REVIEW_SCORE_PATTERN).cast(
            "double"
        ),
    )


def parse_review_dates(reviews: DataFrame) -> DataFrame:
    """Replace the ``date`` string with ``date_clean``, which is null if parsing fails."""
    return reviews.withColumn("date_clean", parse_review_date("date")).drop("date")


def build_reviews(
    raw: DataFrame, key: Sequence[str] = ("record_no",), trim: bool = False
) -> DataFrame:
    """Build the reviews table from a raw export."""
    return (
        explode_reviews(raw, key)
        .transform(split_review_fields, trim)
        .transform(validate_review_scores)
        .transform(parse_review_dates)
    )


def build_questions(
    raw: DataFrame, key: Sequence[str] = ("record_no",), trim: bool = False
) -> DataFrame:
    """Build the questions table from a raw export, with one ``conversation`` per Q&A pair."""
    questions = _explode_items(
        raw, key, "customer_questions_and_answers", "num_echange", "conversation"
    )
    return (
        questions.withColumn("conversation", trim_whitespace("conversation"))
        if trim
        else questions
    )


def explode_offers(raw: DataFrame, key: Sequence[str] = ("record_no",)) -> DataFrame:
    """Return one row per ``offer``, indexed by ``num_offre``, including products without an ID."""
    offers = split_on_literal(
        F.replace("sellers", F.lit(OFFER_PREFIX)), OFFER_SEPARATOR
    )
    return raw.select(*key, "uniq_id", F.posexplode(offers).alias("num_offre", "offer"))


def build_offers(raw: DataFrame, key: Sequence[str] = ("record_no",)) -> DataFrame:
    """Build the offers table, parsing each offer's first two values as its seller and price."""
    entries = explode_offers(raw, key).withColumn(
        "entries", split_on_literal("offer", ENTRY_SEPARATOR)
    )
    seller = F.btrim(_entry_value(0), F.lit(OFFER_PUNCTUATION))
    amount = F.replace(
        F.btrim(_entry_value(1), F.lit(OFFER_PUNCTUATION + CURRENCY)), F.lit(",")
    )
    offers = entries.select(
        *key, "uniq_id", "num_offre", seller.alias("revendeur"), amount.alias("prix")
    )
    return offers.withColumn("prix", to_double(F.col("prix")))


def _explode_items(
    raw: DataFrame,
    key: Sequence[str],
    source_col: str,
    position_col: str,
    item_col: str,
) -> DataFrame:
    items = F.posexplode(split_on_literal(source_col, ITEM_SEPARATOR)).alias(
        position_col, item_col
    )
    return raw.filter(F.col("uniq_id").isNotNull()).select(*key, "uniq_id", items)


def _entry_value(index: int) -> Column:
    return F.get(split_on_literal(F.get("entries", index), VALUE_SEPARATOR), 1)
