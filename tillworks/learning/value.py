"""Forecast a customer's spend in the next period as expected orders times average order value.

Expected orders are linear in past orders. Unlike a log-scale or tree model, this extrapolates to a
wholesaler a thousand times larger than any customer in the training set.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.learning.features import RECENT_ORDERS
from tillworks.learning.linear import Weights, fit_weights, weighted_sum

# Smooth each customer's average order value with this many pseudo-orders at the training mean.
_PRIOR_ORDERS = 3
_TYPICAL_VALUE_KEY = "typical_order_value"


def _feature_columns() -> dict[str, Column]:
    return {name: F.col(name) for name in ("orders", *RECENT_ORDERS)}


def fit_value(features: DataFrame) -> Weights:
    """Fit the customer value model, excluding the holdout set."""
    # The variance of a count grows with its mean, so frequent buyers are down-weighted.
    train_df = features.filter(~F.col("held_out")).withColumn(
        "weight", 1 / (1 + F.col("orders"))
    )
    regression = LinearRegression(
        labelCol="later_orders", weightCol="weight", regParam=0.01
    )
    mean_order_value = (
        train_df.agg(F.avg(F.col("spend") / F.col("orders"))).first()[0] or 0.0
    )
    return {
        **fit_weights(regression, train_df, _feature_columns()),
        _TYPICAL_VALUE_KEY: mean_order_value,
    }


def predict_value(model: Weights, features: DataFrame) -> DataFrame:
    """Add ``predicted_revenue`` to customer features."""
    expected_orders = F.greatest(weighted_sum(model, _feature_columns()), F.lit(0.0))
    smoothed_spend = F.col("spend") + _PRIOR_ORDERS * model[_TYPICAL_VALUE_KEY]
    order_value = smoothed_spend / (F.col("orders") + _PRIOR_ORDERS)
    return features.withColumn("predicted_revenue", expected_orders * order_value)


def evaluate_value(predictions: DataFrame) -> dict[str, float | None]:
    """Compute mean absolute error and totals on the holdout set, with a training-mean baseline."""
    actual = F.col("actual_revenue")
    train_mean = predictions.filter(~F.col("held_out")).agg(F.avg(actual)).scalar()
    metrics_df = (
        predictions.filter("held_out")
        .withColumn("mean", train_mean)
        .agg(
            F.count("*").alias("held_out"),
            F.avg(F.abs(F.col("predicted_revenue") - actual)).alias("absolute_error"),
            F.avg(F.abs(F.col("mean") - actual)).alias("baseline_absolute_error"),
            F.sum("predicted_revenue").alias("predicted_total"),
            F.sum(actual).alias("actual_total"),
        )
    )
    return metrics_df.first().asDict()
