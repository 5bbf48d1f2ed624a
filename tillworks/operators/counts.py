"""Row-count DataFrames for reconciling and auditing job output."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row with ``source_rows``, ``stored_rows`` and ``ok``, true if the counts match."""
    return (
        source.agg(F.count("*").alias("source_rows"))
        .withColumn("stored_rows", target.agg(F.count("*")).scalar())
        .withColumn("ok", F.col("source_rows") == F.col("stored_rows"))
    )


def stage_counts(**tables: DataFrame) -> DataFrame:
    """Return one row per named table, with its ``stage`` and ``row_count``."""
    counts = [
        table.agg(F.lit(stage).alias("stage"), F.count("*").alias("row_count"))
        for stage, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def funnel_counts(df: DataFrame, **conditions: Column) -> DataFrame:
    """Compute :func:`stage_counts` for the rows matching each named condition, in a single scan."""
    counts = df.agg(
        *(F.count_if(condition).alias(stage) for stage, condition in conditions.items())
    )
    return counts.unpivot([], list(conditions), "stage", "row_count")
