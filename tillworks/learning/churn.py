"""Churn prediction: the probability that a customer makes no purchase in the next period."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.learning.features import RECENT_ORDERS
from tillworks.learning.linear import Weights, fit_weights, weighted_sum


def _feature_columns() -> dict[str, Column]:
    """Return log-transformed features, so that outliers such as wholesalers do not dominate."""
    feature_names = ("silent_days", "tenure_days", "orders", "spend", *RECENT_ORDERS)
    return {f"log_{name}": F.log1p(name) for name in feature_names}


def _with_label(features: DataFrame) -> DataFrame:
    return features.withColumn("label", F.col("churned").cast("double"))


def fit_churn(features: DataFrame) -> Weights:
    """Fit a logistic regression, excluding the holdout set."""
    train_df = _with_label(features).filter(~F.col("held_out"))
    regression = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    return fit_weights(regression, train_df, _feature_columns())


def predict_churn(model: Weights, features: DataFrame) -> DataFrame:
    """Add ``churn_probability`` to customer features."""
    return features.withColumn(
        "churn_probability", 1 / (1 + F.exp(-weighted_sum(model, _feature_columns())))
    )


def evaluate_churn(predictions: DataFrame) -> dict[str, float | None]:
    """Evaluate predictions on the holdout set against two baselines.

    The ``auc`` baseline ranks by days since the last purchase. The ``squared_error`` baseline
    always predicts the training churn rate. AUC values are None unless both classes are present.
    """
    labelled_df = _with_label(predictions)
    churn_rate = labelled_df.filter(~F.col("held_out")).agg(F.avg("label")).scalar()
    holdout_df = labelled_df.filter("held_out").withColumn("churn_rate", churn_rate)

    def mean_squared_error(prediction_col: str) -> Column:
        return F.avg((F.col(prediction_col) - F.col("label")) ** 2)

    metrics_df = holdout_df.agg(
        F.count("*").alias("held_out"),
        F.count_if("churned").alias("held_out_churned"),
        mean_squared_error("churn_probability").alias("squared_error"),
        mean_squared_error("churn_rate").alias("baseline_squared_error"),
    )
    metrics = metrics_df.first().asDict()
    has_both_classes = 0 < metrics["held_out_churned"] < metrics["held_out"]
    for name, score_col in (
        ("auc", "churn_probability"),
        ("baseline_auc", "silent_days"),
    ):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
        metrics[name] = evaluator.evaluate(holdout_df) if has_both_classes else None
    return metrics
