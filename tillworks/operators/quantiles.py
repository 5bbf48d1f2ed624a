"""Quantile bucketing of measures.

Buckets are defined by their inclusive upper bounds; the top bucket has none. Computing the bounds
takes a single sort across all measures and groups. Scoring is then a row-level comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.defaults import QUANTILES
from tillworks.operators.joins import join_group_aggregates
from tillworks.operators.ordering import with_rank


def limits_name(measure: str) -> str:
    """Return the name of the column that holds a measure's bucket bounds."""
    return f"{measure}_limits"


def measure_ranks(
    df: DataFrame, measures: Sequence[str], tiebreak: str, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``measure`` and ``value`` rows, and add ``rank`` and ``group_size``."""
    values = df.select(
        *by, tiebreak, *(F.col(name).cast("double") for name in measures)
    )
    unpivoted = values.unpivot([*by, tiebreak], list(measures), "measure", "value")
    return with_rank(unpivoted, ["value", tiebreak], by=[*by, "measure"])


def exact_quantile_bounds(
    df: DataFrame,
    measures: Sequence[str],
    tiebreak: str,
    q: int = QUANTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute bounds that put rank r of n in bucket ``max(1, ceil(q * (r - 1) / (n - 1)))``.

    Ranks are split at their interpolated quantiles. This differs from ``ntile``, which assigns the
    remainder to the first buckets. Each bound is a (value, tiebreak) pair, so ties can be split.
    """
    bound_ranks = [F.expr(f"{k} * (group_size - 1) div {q} + 1") for k in range(1, q)]
    matching_ranks = F.filter(
        F.array(*bound_ranks), lambda bound_rank: bound_rank == F.col("rank")
    )
    bounds = [
        F.collect_list(F.when(F.col("measure") == name, sort_key("value", tiebreak)))
        for name in measures
    ]
    return (
        measure_ranks(df, measures, tiebreak, by)
        .filter(F.col("rank").isin(*bound_ranks))
        .withColumn("rank", F.explode(matching_ranks))
        .groupBy(*by)
        .agg(
            *(
                F.sort_array(col).alias(limits_name(name))
                for col, name in zip(bounds, measures)
            )
        )
    )


def median_bounds(value_counts: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute ``lower_<value>`` and ``upper_<value>`` per group; their mean is the exact median.

    Each row of ``value_counts`` represents ``count`` rows. A group's values are never collected
    into a single task.
    """
    counts = value_counts.groupBy(*by, value).agg(F.sum("count").alias("count"))
    midpoint_offset = 2 * F.col("running_weight") - F.col("group_weight")
    return (
        with_rank(counts, [value], by, weight="count")
        .groupBy(*by)
        .agg(
            F.min(F.when(midpoint_offset >= 0, F.col(value))).alias(f"lower_{value}"),
            F.min(F.when(midpoint_offset > 0, F.col(value))).alias(f"upper_{value}"),
        )
    )


def approximate_quantile_bounds(
    df: DataFrame, measures: Sequence[str], q: int = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Compute value-only bounds without a sort, within a relative error of ``1 / accuracy``."""
    probs = [k / q for k in range(1, q)]
    return df.agg(
        *(
            F.percentile_approx(name, probs, accuracy).alias(limits_name(name))
            for name in measures
        )
    )


def sort_key(value: str, tiebreak: str) -> Column:
    """Build the struct that is compared with the bounds from :func:`exact_quantile_bounds`."""
    return F.struct(
        F.col(value).cast("double").alias("value"), F.col(tiebreak).alias("tiebreak")
    )


def bucket(key: Column, measure: str, q: int = QUANTILES) -> Column:
    """Return the key's bucket: 1 plus the number of the measure's bounds strictly below it."""
    bounds = F.col(limits_name(measure))
    return sum(((bounds[k] < key).cast("int") for k in range(q - 1)), F.lit(1))


def quintile_score(
    df: DataFrame,
    value: str,
    output_col: str,
    q: int = QUANTILES,
    tiebreak: str = "customer_id",
) -> DataFrame:
    """Add a score from 1 to ``q`` that increases with ``value``, using equal-frequency buckets."""
    with_bounds = join_group_aggregates(
        df, exact_quantile_bounds(df, [value], tiebreak, q)
    )
    score = bucket(sort_key(value, tiebreak), value, q)
    return with_bounds.withColumn(output_col, score).drop(limits_name(value))
