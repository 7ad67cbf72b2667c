"""Estimate a product's price from its name, manufacturer and category path."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import distinct_words, normalize_text
from shelfmark.models.common import (
    evaluate_against_baseline,
    is_held_out,
    fit_predict_ridge,
)
from shelfmark.operators.products import current_products
from shelfmark.schemas import CATEGORY_LEVELS

_ATTRIBUTES = ("manufacturer", *CATEGORY_LEVELS)
_PENNY = 0.01


def estimate_missing_prices(products: DataFrame) -> DataFrame:
    """Return an ``estimated_price`` for every product, rounded to two decimal places.

    The model is linear in log price, so each word or attribute has a multiplicative effect.
    """
    attributes = F.array(
        *(F.concat(F.lit(f"{name}="), normalize_text(name)) for name in _ATTRIBUTES)
    )
    terms = F.concat(distinct_words("product_name"), F.array_compact(attributes))
    dataset = current_products(
        products, is_held_out("id_prod"), "price", terms.alias("terms")
    )
    label = F.when(~F.col("held_out") & (F.col("price") > 0), F.log("price"))
    estimates = fit_predict_ridge(dataset.withColumn("label", label), penalty=0.5)
    rounded_price = F.greatest(F.round(F.exp("estimate"), 2), F.lit(_PENNY))
    price = F.when(F.isnotnull("estimate"), rounded_price)
    return estimates.select(
        "uniq_id", "held_out", "price", price.alias("estimated_price")
    )


def evaluate_prices(estimates: DataFrame) -> DataFrame:
    """Compare held-out mean absolute log error with a training-median baseline."""
    priced = estimates.filter(F.col("price") > 0)
    training_median = priced.filter(~F.col("held_out")).agg(
        F.percentile_approx("price", 0.5)
    )

    def mean_abs_log_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.log(prediction_col) - F.log("price")))

    held_out = priced.filter("held_out").withColumn("median", training_median.scalar())
    errors = mean_abs_log_error("estimated_price"), mean_abs_log_error("median")
    return evaluate_against_baseline(held_out, "mean absolute log error", *errors)
