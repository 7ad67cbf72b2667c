"""Data profiling for raw exports before they are loaded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import trim_whitespace
from shelfmark.operators import unnesting
from shelfmark.operators.cleaning import clean_catalog
from shelfmark.operators.summaries import union_by_name
from shelfmark.plans.lineage import materialize

# Maps each typed column that cleaning can set to null to its raw source column.
_PRODUCT_SOURCES = {
    "price": "price",
    "stock": "number_available_in_stock",
    "average_review_rating": "average_review_rating",
    "number_of_reviews": "number_of_reviews",
    "number_of_answered_questions": "number_of_answered_questions",
}
_REVIEW_SOURCES = {"note": "note", "date_clean": "date"}


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the null count, exact distinct count, max length and mode of each string column."""
    value, count = F.col("value"), F.col("count")
    unpivoted = rows.unpivot([], list(columns), "column_name", "value")
    # Add a zero-count row per column so that every column is profiled even if the input is empty.
    placeholders = rows.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("count")
    )
    value_counts = union_by_name(
        [unpivoted.groupBy("column_name", "value").count(), placeholders]
    )
    return value_counts.groupBy("column_name").agg(
        F.sum(count).alias("n_rows"),
        F.sum(F.when(value.isNull(), count)).alias("n_null"),
        F.count(value).alias("n_distinct"),
        F.max(F.length(value)).alias("max_length"),
        F.min(F.when(value.isNotNull(), F.struct(-count, value)))["value"].alias(
            "top_value"
        ),
        F.max(F.when(value.isNotNull(), count)).alias("top_count"),
    )


def cleaning_loss_report(raw_df: DataFrame) -> DataFrame:
    """Report raw value patterns that cleaning sets to null, per field, with counts and an example.

    A pattern (``shape``) is the trimmed text with each run of digits replaced by ``9``. The report
    reuses the loader's cleaning steps, so it cannot drift from them.
    """
    products = clean_catalog(_with_raw_columns(raw_df, _PRODUCT_SOURCES))
    reviews = (
        unnesting.explode_reviews(raw_df, key=())
        .transform(unnesting.split_review_fields)
        .transform(_with_raw_columns, _REVIEW_SOURCES)
        .transform(unnesting.validate_review_scores)
        .transform(unnesting.parse_review_dates)
    )
    unpivoted = union_by_name(
        [
            _unpivot_fields(products, _PRODUCT_SOURCES),
            _unpivot_fields(reviews, _REVIEW_SOURCES),
        ]
    )
    pattern = F.regexp_replace(trim_whitespace("lost_text"), "[0-9]+", "9").alias(
        "shape"
    )
    # Successfully parsed values have a null pattern, so the same pass also gives the totals.
    pattern_counts = materialize(
        unpivoted.filter("is_present")
        .groupBy("field", pattern)
        .agg(F.count("*").alias("n_lost"), F.min("lost_text").alias("example"))
    )
    field_totals = pattern_counts.groupBy("field").agg(
        F.sum("n_lost").alias("n_present")
    )
    return (
        pattern_counts.filter(F.isnotnull("shape"))
        .join(F.broadcast(field_totals), "field")
        .select("field", "shape", "n_lost", "n_present", "example")
    )


def _with_raw_columns(rows: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    return rows.withColumns(
        {f"raw_{field}": F.col(source) for field, source in sources.items()}
    )


def _unpivot_fields(cleaned_df: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    field_structs = [
        F.struct(
            F.lit(field).alias("field"),
            F.isnotnull(f"raw_{field}").alias("is_present"),
            F.when(F.isnull(field), F.col(f"raw_{field}")).alias("lost_text"),
        )
        for field in sources
    ]
    return cleaned_df.select(F.inline(F.array(*field_structs)))
