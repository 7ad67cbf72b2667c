"""Seller segmentation by assortment size, mean price and price relative to the market."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.models.common import fit_k_means
from shelfmark.operators.sellers import valid_offers
from shelfmark.plans.lineage import materialize_and_measure
from shelfmark.plans.skew import find_hot_keys, lookup_join

FEATURES = ("n_products", "mean_prix", "price_level")

# Floating-point sums depend on row order. Round features to this many decimals so that the noise
# neither changes a seller's segment nor counts as variance.
_DECIMALS = 6


def seller_features(offers: DataFrame) -> DataFrame:
    """Compute each seller's product count, mean price and mean ratio to product mean prices."""
    valid = valid_offers(offers)
    seller_totals = valid.groupBy("uniq_id", "revendeur").agg(
        F.count("*").alias("n_offers"), F.sum("prix").alias("total")
    )
    market_means = valid.groupBy("uniq_id").agg(F.avg("prix").alias("market_mean"))
    hot_keys = find_hot_keys(valid, ["uniq_id"])
    n_offers = F.sum("n_offers")
    return (
        lookup_join(
            seller_totals, market_means, ["uniq_id"], row_id="revendeur", hot=hot_keys
        )
        .groupBy("revendeur")
        .agg(
            F.count("*").alias("n_products"),
            (F.sum("total") / n_offers).alias("mean_prix"),
            (F.sum(F.col("total") / F.col("market_mean")) / n_offers).alias(
                "price_level"
            ),
        )
    )


def segment_sellers(offers: DataFrame, n_segments: int = 4) -> DataFrame:
    """Assign each seller a ``segment`` using k-means on standardised, log-transformed features."""
    log_features = {name: F.round(F.log(name), _DECIMALS) for name in FEATURES}
    sellers, stats = materialize_and_measure(
        seller_features(offers),
        n_sellers=F.count("*"),
        **{
            name: F.array(F.avg(value), F.stddev_pop(value))
            for name, value in log_features.items()
        },
    )
    if stats["n_sellers"] < 2:
        return sellers.withColumn("segment", F.lit(0))

    scaled = F.array(
        *(_standardise(value, *stats[name]) for name, value in log_features.items())
    )
    features = sellers.withColumn("features", array_to_vector(scaled))
    model = fit_k_means(features, n_segments, "revendeur", stats["n_sellers"])
    return model.transform(features).select(
        *sellers.columns, F.col("prediction").alias("segment")
    )


def _standardise(value: Column, mean: float, stddev: float) -> Column:
    if stddev < 10**-_DECIMALS:
        return F.lit(0.0)
    return (value - round(mean, _DECIMALS)) / round(stddev, _DECIMALS)
