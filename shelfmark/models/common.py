"""Shared model helpers for the holdout split, text features, training and evaluation."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.plans.lineage import materialize_and_measure, release

# One in this many rows is held out of training for evaluation.
HOLD_OUT_EVERY = 5

# Feature hashing keeps the model size fixed regardless of vocabulary size.
HASHED_FEATURES = 1 << 16

# Convergence tolerance: fitting stops when an iteration's relative change falls below this.
TOLERANCE = 1e-4

_NO_ITERATION_LIMIT = 2**31 - 1
_POINTS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 4


def is_held_out(row_id: str) -> Column:
    """Flag rows held out for evaluation. The split depends only on the id, so it is stable."""
    return (F.col(row_id) % HOLD_OUT_EVERY == 0).alias("held_out")


def fit_predict_ridge(df: DataFrame, penalty: float) -> DataFrame:
    """Fit a ridge regression of non-null ``label`` on the ``terms`` array and add an ``estimate``.

    Estimates are clipped to the label range, and are null if there are no labels. ``penalty`` is
    relative to the summed loss, so its effect decreases as the number of rows grows.
    """
    hasher = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=HASHED_FEATURES
    )
    normalized = Normalizer(inputCol="counts", outputCol="features").transform(
        hasher.transform(df)
    )
    features = normalized.drop("terms", "counts")
    # Fitting takes several passes, so materialize the features to avoid re-tokenizing the text.
    training, label_stats = materialize_and_measure(
        features.filter(F.isnotnull("label")).select("features", "label"),
        count=F.count("label"),
        lowest=F.min("label"),
        highest=F.max("label"),
        deviation=F.stddev_pop("label"),
    )
    min_label, max_label = (
        F.lit(label_stats[key]).cast("double") for key in ("lowest", "highest")
    )
    if label_stats["lowest"] == label_stats["highest"]:
        release(training)
        return features.withColumn("estimate", min_label)
    # Compensate for MLlib dividing the penalty by the standard deviation of the labels.
    reg_param = penalty * label_stats["deviation"] / label_stats["count"]
    regression = LinearRegression(
        regParam=reg_param,
        standardization=False,
        solver="l-bfgs",
        tol=TOLERANCE,
        maxIter=_NO_ITERATION_LIMIT,
    )
    model = regression.fit(training)
    release(training)
    return model.transform(features).withColumn(
        "estimate", F.least(F.greatest("prediction", min_label), max_label)
    )


def fit_k_means(
    points: DataFrame,
    k: int,
    row_id: str,
    n_points: int,
    starts: int = 1,
    distance: str = "euclidean",
) -> KMeansModel:
    """Fit k-means deterministically on the ``features`` of approximately ``n_points`` rows.

    Runs ``starts`` seeded initializations and returns the first with the lowest training cost.
    """
    # Seeded initialization samples per partition, so partitioning must depend only on the data.
    n_partitions = max(_MIN_PARTITIONS, n_points // _POINTS_PER_PARTITION)
    features = points.select(row_id, "features")
    partitioned = features.repartition(n_partitions, row_id).sortWithinPartitions(
        row_id
    )
    k_means = KMeans(
        k=k, distanceMeasure=distance, tol=TOLERANCE, maxIter=_NO_ITERATION_LIMIT
    )
    models = [k_means.setSeed(seed).fit(partitioned) for seed in range(starts)]
    return min(models, key=lambda model: float(f"{model.summary.trainingCost:.6g}"))


def evaluate_against_baseline(
    held_out: DataFrame, metric: str, model_score: Column, baseline_score: Column
) -> DataFrame:
    """Return one row comparing the scores of a model and a naive baseline on the held-out rows."""
    return held_out.agg(
        F.lit(metric).alias("metric"),
        F.count("*").alias("n_held_out"),
        model_score.alias("model"),
        baseline_score.alias("baseline"),
    )
