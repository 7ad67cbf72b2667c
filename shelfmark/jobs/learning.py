"""Jobs that train models on the catalog and run batch inference over all of it.

Jobs with a held-out set log their evaluation metric against a naive baseline and write it to a
``<table>_evaluation`` table alongside the predictions.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmark.models import (
    categories,
    prices,
    recommendations,
    review_scores,
    segments,
    similar,
    topics,
)
from shelfmark.sources.folders import resolve_output_folder, temporary_scope
from shelfmark.sources.snapshots import write_snapshot
from shelfmark.sources.tables import DataDir, read_table

_log = logging.getLogger(__name__)


@temporary_scope()
def predict_review_scores(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Predict review scores from review text to impute scores that failed validation."""
    predictions_df = review_scores.predict_review_scores(
        read_table(spark, data_dir, "reviews")
    )
    return _store(
        predictions_df,
        review_scores.evaluate_review_scores,
        out_dir,
        "predicted_scores",
    )


@temporary_scope()
def predict_categories(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Predict categories from product text to fill in missing ones and detect incorrect ones."""
    predictions_df = categories.predict_categories(
        read_table(spark, data_dir, "produits")
    )
    return _store(
        predictions_df, categories.evaluate_categories, out_dir, "predicted_categories"
    )


@temporary_scope()
def estimate_missing_prices(
    spark: SparkSession, data_dir: DataDir, *, out_dir: str | None = None
) -> DataFrame:
    """Predict prices from product attributes to impute missing or invalid prices."""
    estimates_df = prices.estimate_missing_prices(
        read_table(spark, data_dir, "produits")
    )
    return _store(estimates_df, prices.evaluate_prices, out_dir, "estimated_prices")


@temporary_scope()
def recommend_products(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    out_dir: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Train on review history and recommend new products to each reviewer."""
    history_df = recommendations.review_history(read_table(spark, data_dir, "reviews"))
    evaluate = partial(
        recommendations.evaluate_recommendations, history_df, limit=limit
    )
    recommendations_df = recommendations.recommend_products(history_df, limit)
    return _store(recommendations_df, evaluate, out_dir, "recommendations")


@temporary_scope()
def similar_products(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    out_dir: str | None = None,
    limit: int = 5,
) -> DataFrame:
    """Find each product's nearest neighbours by text similarity, to suggest as alternatives."""
    neighbours_df = similar.similar_products(
        read_table(spark, data_dir, "produits"), limit
    )
    return write_snapshot(
        neighbours_df, f"{resolve_output_folder(spark, out_dir)}/similar_products"
    )


def segment_sellers(
    spark: SparkSession, data_dir: DataDir, *, n_segments: int = 4
) -> DataFrame:
    """Cluster sellers by assortment size, price tier and pricing relative to competitors."""
    return segments.segment_sellers(read_table(spark, data_dir, "vendeurs"), n_segments)


@temporary_scope()
def question_topics(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    out_dir: str | None = None,
    n_topics: int = 8,
) -> DataFrame:
    """Fit a topic model on customer questions and label each Q&A pair with its dominant topic."""
    out_dir = resolve_output_folder(spark, out_dir)
    labelled_df = topics.question_topics(
        read_table(spark, data_dir, "questions"), n_topics
    )
    snapshot_df = write_snapshot(labelled_df, f"{out_dir}/question_topics")
    write_snapshot(topics.summarise_topics(snapshot_df), f"{out_dir}/topics")
    return snapshot_df


def _store(
    predictions_df: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    out_dir: str | None,
    name: str,
) -> DataFrame:
    table_path = f"{resolve_output_folder(predictions_df.sparkSession, out_dir)}/{name}"
    snapshot_df = write_snapshot(predictions_df, table_path)
    metrics = write_snapshot(evaluate(snapshot_df), f"{table_path}_evaluation").first()
    _log.info(
        "%s: %s on %d held-out rows is %s, against %s for the baseline", name, *metrics
    )
    return snapshot_df
