"""Validation and schema coercion for incoming product records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from shelfmark.functions import json
from shelfmark.functions.numbers import to_bigint, to_double
from shelfmark.functions.text import concat_matching_names
from shelfmark.plans.lineage import evaluate_once
from shelfmark.schemas import PRODUCT_FIELDS, TABLE_COLUMNS

ADD, UPDATE, DELETE = "add", "update", "delete"

# Calls are applied in this order, regardless of when they arrive in the log.
CALL_ORDER = ("sent_at", "edit_id")

_PARSERS = {"double": to_double, "bigint": to_bigint}


def conform_products(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Coerce loosely typed records to the product schema.

    Missing fields are null, and extra columns are dropped unless listed in ``keep``. A value that
    cannot be coerced becomes null and its field is listed in ``invalid_fields``.
    """
    types = {field.name: field.dataType for field in records.schema}
    present_fields = [name for name in PRODUCT_FIELDS if name in types]
    scalars = [
        name
        for name in present_fields
        if isinstance(types[name], StringType | NumericType)
    ]
    return _coerce(
        records,
        keep,
        texts={name: F.col(name) for name in scalars},
        given={name: F.isnotnull(name) for name in present_fields},
    )


def conform_bodies(calls: DataFrame) -> DataFrame:
    """Parse each call's JSON ``body`` into product columns and add ``invalid_fields``.

    Strings and numbers are coerced in either direction. If the body is not a JSON object, all
    fields are null and ``invalid_fields`` is ``body``.
    """
    parsed = F.col("_parsed")
    parsed_calls = calls.withColumn(
        "_parsed", evaluate_once(json.parse_object(F.col("body"), PRODUCT_FIELDS))
    ).withColumn("_parsed", F.when(json.is_object(parsed), parsed))
    typed = _coerce(
        parsed_calls.withColumn("_broken", parsed.isNull()),
        [*calls.columns, "_broken"],
        texts={name: json.scalar(parsed, name) for name in PRODUCT_FIELDS},
        given={name: json.has_value(parsed, name) for name in PRODUCT_FIELDS},
    )
    invalid = F.when(F.col("_broken"), "body").otherwise(F.col("invalid_fields"))
    return typed.withColumn("invalid_fields", invalid).drop("_broken")


def check_calls(edits: DataFrame) -> DataFrame:
    """Parse and validate the calls in an edit log, adding a ``reason`` to each invalid call."""
    route = F.col("route")
    invalid = F.col("invalid_fields")
    reason = (
        F.when(~route.isin(ADD, UPDATE, DELETE), "unknown route")
        .when((route != DELETE) & (invalid != ""), F.concat(F.lit("invalid "), invalid))
        .when((route != ADD) & F.isnull("id_prod"), "no id_prod")
    )
    return conform_bodies(edits).withColumn("reason", evaluate_once(reason))


def accepted_calls(calls: DataFrame, *routes: str) -> DataFrame:
    """Return the calls to the given routes that passed validation."""
    return calls.filter(F.col("route").isin(*routes) & F.isnull("reason"))


def rejected_calls(calls: DataFrame) -> DataFrame:
    """Return the calls that failed validation, with their original log columns and ``reason``."""
    return calls.filter(F.isnotnull("reason")).select(
        *TABLE_COLUMNS["product_edits"], "reason"
    )


def _coerce(
    df: DataFrame,
    keep: Sequence[str],
    texts: Mapping[str, Column],
    given: Mapping[str, Column],
) -> DataFrame:
    """Cast ``texts`` to the product schema. A ``given`` field that ends up null is invalid."""
    raw = df.select(
        *keep,
        *(
            texts.get(name, F.lit(None)).cast("string").alias(name)
            for name in PRODUCT_FIELDS
        ),
        *(is_present.alias(f"_given_{name}") for name, is_present in given.items()),
    )
    numeric_types = {
        name: dtype for name, dtype in PRODUCT_FIELDS.items() if dtype in _PARSERS
    }
    typed = raw.withColumns(
        {name: _PARSERS[numeric_types[name]](F.col(name)) for name in numeric_types}
    )
    invalid = {name: F.col(f"_given_{name}") & F.isnull(name) for name in sorted(given)}
    return typed.select(
        *keep, concat_matching_names(invalid).alias("invalid_fields"), *PRODUCT_FIELDS
    )
