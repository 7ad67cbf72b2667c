"""Aggregate tables for the catalog dashboard."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.assortment import price_band
from shelfmark.operators.products import top_category
from shelfmark.operators.reviews import (
    merge_score_totals,
    mean_note,
    score_totals,
    split_exchanges,
)
from shelfmark.operators.summaries import union_by_name
from shelfmark.plans.lineage import materialize
from shelfmark.plans.ranking import top_n_rows


def dashboard_panels(store: Mapping[str, DataFrame]) -> DataFrame:
    """Return all panels as one long-format table for charting: ``panel, label, metric, value``.

    Each table is scanned once. The manufacturer and seller panels hold full rankings and include
    a ``rank`` metric. A null label groups the rows where that attribute is missing.
    """
    products = _aggregate_by_facet(
        store["produits"],
        {
            "totals": F.lit("products"),
            "categories": top_category(),
            "conditions": F.col("type_stock"),
            "price_bands": price_band(),
            "top_manufacturers": F.col("manufacturer"),
        },
        F.count("*").alias("n_products"),
        F.count_if(F.col("stock") > 0).alias("n_in_stock"),
        F.count("price").alias("n_priced"),
        F.avg("price").alias("mean_price"),
    )
    offers = _aggregate_by_facet(
        store["vendeurs"],
        {"totals": F.lit("offers"), "top_sellers": F.col("revendeur")},
        F.count("*").alias("n_offers"),
        F.avg("prix").alias("mean_prix"),
    ).filter(F.col("label") != "")
    month = F.trunc("date_clean", "month").alias("month")
    reviews = _aggregate_by_facet(
        store["reviews"].groupBy(month, "note").agg(*score_totals()),
        {
            "totals": F.lit("reviews"),
            "reviews_by_month": F.col("month"),
            "reviews_by_score": F.col("note"),
        },
        *merge_score_totals(),
    ).select("panel", "label", "n_reviews", mean_note())
    is_question = F.isnotnull("question")
    questions = _aggregate_by_facet(
        split_exchanges(store["questions"]),
        {"totals": F.lit("questions")},
        F.count_if(is_question).alias("n_questions"),
        F.count_if(is_question & F.isnull("answer")).alias("n_unanswered"),
    )
    tables = [
        *_with_panel_ranks(products, "top_manufacturers", "n_products"),
        *_with_panel_ranks(offers, "top_sellers", "n_offers"),
        reviews,
        questions,
    ]
    return union_by_name(map(_unpivot_metrics, tables))


def _aggregate_by_facet(
    df: DataFrame, labels: Mapping[str, Column], *metrics: Column
) -> DataFrame:
    """Compute the metrics for every ``panel`` and ``label`` in a single aggregation."""
    group_keys = (
        F.struct(F.lit(panel).alias("panel"), label.cast("string").alias("label"))
        for panel, label in labels.items()
    )
    return (
        df.select("*", F.inline(F.array(*group_keys)))
        .groupBy("panel", "label")
        .agg(*metrics)
    )


def _with_panel_ranks(
    table: DataFrame, panel: str, rank_by: str
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized table and the labels of ``panel`` ranked by ``rank_by``."""
    table = materialize(table)
    order = [F.desc(rank_by), F.asc_nulls_last("label")]
    ranked = top_n_rows(table.filter(F.col("panel") == panel), order, None)
    return table, ranked.select("panel", "label", F.col("position").alias("rank"))


def _unpivot_metrics(table: DataFrame) -> DataFrame:
    metrics = table.columns[2:]
    as_doubles = table.withColumns(
        {metric: F.col(metric).cast("double") for metric in metrics}
    )
    return as_doubles.unpivot(["panel", "label"], metrics, "metric", "value")
