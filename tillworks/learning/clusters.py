"""K-means clustering of customers on log-transformed recency, frequency and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import join_group_aggregates
from tillworks.operators.segmentation import MEASURES
from tillworks.session import checkpoint
from tillworks.sources.tables import create_literal_df

CENTRES_SCHEMA = (
    "cluster int, centre array<double>, mean array<double>, deviation array<double>"
)


def _scaled_features(mean: Column, stddev: Column) -> Column:
    """Standardise the log-transformed measures. A measure with zero variance maps to 0."""
    return F.array(
        *(
            F.zeroifnull(F.try_divide(F.log1p(measure) - mean[i], stddev[i]))
            for i, measure in enumerate(MEASURES)
        )
    )


def fit_centres(metrics: DataFrame, num_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Fit k-means and return one row per cluster with its centre and the scaling parameters.

    Returns fewer than ``num_clusters`` centres if there are not enough distinct customers.
    """
    spark = metrics.sparkSession
    log_measures = [F.log1p(measure) for measure in MEASURES]
    customer_count, mean, stddev = metrics.agg(
        F.count("*"),
        F.array(*map(F.avg, log_measures)),
        F.array(
            *(
                F.when(F.min(x) < F.max(x), F.stddev_pop(x)).otherwise(0.0)
                for x in log_measures
            )
        ),
    ).first()
    centres = []
    if customer_count:
        feature_vector = array_to_vector(_scaled_features(F.lit(mean), F.lit(stddev)))
        train_df = checkpoint(metrics.select(feature_vector.alias("features")))
        centres = (
            KMeans(k=num_clusters, seed=seed, maxIter=30, tol=0.01)
            .fit(train_df)
            .clusterCenters()
        )
    sorted_centres = sorted(centre.tolist() for centre in centres)
    rows = [
        (cluster, centre, mean, stddev) for cluster, centre in enumerate(sorted_centres)
    ]
    return create_literal_df(spark, rows, CENTRES_SCHEMA)


def assign_clusters(metrics: DataFrame, centres: DataFrame) -> DataFrame:
    """Add each customer's nearest ``cluster`` and the ``distance`` to its centre."""
    model_df = centres.agg(F.collect_list(F.struct("*")).alias("_centres"))

    def distance_to_centre(row: Column) -> Column:
        diffs = F.zip_with(
            _scaled_features(row["mean"], row["deviation"]),
            row["centre"],
            lambda x, y: x - y,
        )
        squared_distance = F.aggregate(
            diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff
        )
        return F.struct(
            F.sqrt(squared_distance).alias("distance"), row["cluster"].alias("cluster")
        )

    nearest = F.array_min(F.transform("_centres", distance_to_centre))
    assigned_df = join_group_aggregates(metrics, model_df).withColumn("_near", nearest)
    return assigned_df.select(*metrics.columns, "_near.cluster", "_near.distance")
