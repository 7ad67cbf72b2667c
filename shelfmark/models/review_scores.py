"""Predict a review's score from its text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import distinct_words
from shelfmark.models.common import (
    evaluate_against_baseline,
    is_held_out,
    fit_predict_ridge,
)

NEUTRAL_SCORE = 3.0


def predict_review_scores(reviews: DataFrame) -> DataFrame:
    """Return a ``predicted_note`` for every review, using a linear bag-of-words model."""
    terms = distinct_words("resume", "commentaire").alias("terms")
    dataset = reviews.select("review_id", is_held_out("review_id"), "note", terms)
    label = F.when(~F.col("held_out"), F.col("note"))
    estimates = fit_predict_ridge(dataset.withColumn("label", label), penalty=1.0)
    prediction = F.coalesce(F.round("estimate", 2), F.lit(NEUTRAL_SCORE))
    return estimates.select(
        "review_id", "held_out", "note", prediction.alias("predicted_note")
    )


def evaluate_review_scores(predictions: DataFrame) -> DataFrame:
    """Compare held-out RMSE with a training-mean baseline."""
    labeled = predictions.filter(F.isnotnull("note"))
    training_mean = labeled.filter(~F.col("held_out")).agg(F.avg("note")).scalar()

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("note")) ** 2))

    held_out = labeled.filter("held_out").withColumn("mean", training_mean)
    return evaluate_against_baseline(
        held_out, "root mean squared error", rmse("predicted_note"), rmse("mean")
    )
