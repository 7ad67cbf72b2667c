"""Predict a product's top-level category from its text.

Each word casts a weighted vote for its most strongly associated category. The model is a table with
one row per word, applied with a join, so vocabulary size and category count need no limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import distinct_words
from shelfmark.models.common import evaluate_against_baseline, is_held_out
from shelfmark.operators.products import current_products, top_category
from shelfmark.plans.lineage import materialize, materialize_and_measure
from shelfmark.plans.skew import lookup_join

# Raising association strength to this power lets one discriminative word outweigh many weak ones.
_VOTE_EXPONENT = 3
# Votes are scaled to integers so that their sum does not depend on row order.
_VOTE_SCALE = 1_000_000


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's ``predicted_category``, or the most common one if it has no votes."""
    name_terms = distinct_words("product_name")
    # The name is more informative than the descriptions, so its words get double weight.
    terms = F.concat(
        name_terms, name_terms, distinct_words("description", "product_description")
    )
    dataset, metrics = materialize_and_measure(
        current_products(
            products, is_held_out("id_prod"), top_category(), terms.alias("terms")
        ),
        n_training=F.count_if(_is_training()),
    )
    votes = _word_votes(dataset.filter(_is_training()), metrics["n_training"])
    product_words = dataset.select("id_prod", F.explode("terms").alias("word"))
    best_categories = (
        lookup_join(product_words, votes, ["word"], row_id="id_prod")
        .groupBy("id_prod", "category")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("id_prod")
        .agg(F.max(F.struct("votes", "category"))["category"].alias("winner"))
    )
    prediction = F.coalesce("winner", _most_common_category(dataset)).alias(
        "predicted_category"
    )
    with_best_category = dataset.join(best_categories, "id_prod", "left")
    return with_best_category.select("uniq_id", "held_out", "category", prediction)


def evaluate_categories(predictions: DataFrame) -> DataFrame:
    """Compare held-out accuracy with a baseline that predicts the training majority class."""

    def accuracy(prediction_col: str) -> Column:
        return F.avg(F.col(prediction_col).eqNullSafe(F.col("category")).cast("double"))

    held_out = predictions.filter(F.col("held_out") & F.isnotnull("category"))
    with_baseline = held_out.withColumn("commonest", _most_common_category(predictions))
    return evaluate_against_baseline(
        with_baseline, "accuracy", accuracy("predicted_category"), accuracy("commonest")
    )


def _word_votes(training: DataFrame, n_training: int) -> DataFrame:
    """Return the most strongly associated ``category`` and its ``vote`` weight per ``word``."""
    counts = materialize(
        training.select("category", F.explode(F.array_distinct("terms")).alias("word"))
        .groupBy("word", "category")
        .agg(F.count("*").alias("n_both"))
    )
    word_totals = counts.groupBy("word").agg(F.sum("n_both").alias("n_word"))
    priors = training.groupBy("category").agg(
        (F.count("*") / (n_training + 1)).alias("prior")
    )
    joined = lookup_join(counts, word_totals, ["word"], row_id="category")
    joined = lookup_join(joined, priors, ["category"], row_id="word")

    # Strength is how far the word moves the category's probability from its prior toward 1. Adding
    # 1 to the word count smooths the estimate, so a word seen once is not treated as certain.
    n_word, prior = F.col("n_word"), F.col("prior")
    strength = (F.col("n_both") - n_word * prior) / ((n_word + 1) * (1 - prior))
    vote = F.floor(strength**_VOTE_EXPONENT * _VOTE_SCALE).alias("vote")
    top_votes = joined.groupBy("word").agg(
        F.max(F.struct(vote, "category")).alias("best")
    )
    return materialize(top_votes.select("word", "best.*").filter(F.col("vote") > 0))


def _is_training() -> Column:
    return ~F.col("held_out") & F.isnotnull("category")


def _most_common_category(products: DataFrame) -> Column:
    category_counts = products.filter(_is_training()).groupBy("category").count()
    return category_counts.agg(
        F.min(F.struct(-F.col("count"), "category"))["category"]
    ).scalar()
