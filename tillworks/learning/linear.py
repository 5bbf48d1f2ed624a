"""Linear models stored as small tables of named weights.

Models are fitted with MLlib. Persisting only the weights keeps a stored model easy to inspect, and
lets scoring be a plain column expression.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.sources.tables import create_literal_df, read_table, write_table

logger = logging.getLogger(__name__)

INTERCEPT = "intercept"

Weights = Mapping[str, float]


def fit_weights(
    estimator: Estimator, train_df: DataFrame, terms: Mapping[str, Column]
) -> Weights:
    """Fit a linear estimator on named feature expressions. Empty input yields all-zero weights."""
    if train_df.isEmpty():
        logger.warning(
            "There is nothing to learn from, so the model treats everyone alike"
        )
        return dict.fromkeys([INTERCEPT, *terms], 0.0)
    features = F.array(*(term.cast("double") for term in terms.values()))
    model = estimator.fit(train_df.withColumn("features", array_to_vector(features)))
    return {
        INTERCEPT: model.intercept,
        **dict(zip(terms, model.coefficients.toArray().tolist())),
    }


def weighted_sum(weights: Weights, terms: Mapping[str, Column]) -> Column:
    """Return the linear predictor: the intercept plus the weighted sum of the terms."""
    return sum(
        (term * weights[name] for name, term in terms.items()),
        F.lit(weights[INTERCEPT]),
    )


def save_weights(spark: SparkSession, weights: Weights, path: str) -> None:
    """Write the weights to ``path``, overwriting any existing model."""
    write_table(
        create_literal_df(spark, list(weights.items()), "term string, weight double"),
        path,
    )


def load_weights(spark: SparkSession, path: str) -> Weights:
    """Load the weights most recently saved to ``path``."""
    return dict(read_table(spark, path).collect())
