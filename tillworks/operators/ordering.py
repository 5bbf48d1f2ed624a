"""Ranks, running totals and lags over groups of any size.

A window function sends a whole group to one task. These operators use range partitioning instead,
so large groups span many partitions and small groups share one. Each partition is processed
independently and gets the state of preceding partitions from a summary with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.session import checkpoint

Order = Sequence[Column | str]


def with_ordered_id(df: DataFrame, order: Order, out: str = "id") -> DataFrame:
    """Add a long ID that increases monotonically with ``order`` but is not consecutive.

    Range bounds are sampled, so checkpoint the result before reading it more than once.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn(out, F.monotonically_increasing_id())


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    indexed = with_ordered_id(df, order, "_row")
    return checkpoint(indexed.withColumn("_slice", F.spark_partition_id()))


def with_rank(
    df: DataFrame, order: Order, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Add ``rank`` (1..n in each group) and ``group_size`` (n). ``order`` must have no ties.

    With a ``weight`` column, also add ``running_weight``, its cumulative sum including the current
    row, and ``group_weight``, its group total.
    """
    rows = _range_partition(df, [*by, *order]).withColumn(
        "_piece", F.struct(*by, "_slice")
    )
    group_window = Window.partitionBy(*(F.col("_piece")[name] for name in by))
    preceding = group_window.orderBy("_first").rowsBetween(
        Window.unboundedPreceding, -1
    )

    aggregates = [F.min("_row").alias("_first"), F.count("*").alias("_rows")]
    offsets = [
        (F.zeroifnull(F.sum("_rows").over(preceding)) + 1 - F.col("_first")).alias(
            "_shift"
        ),
        F.sum("_rows").over(group_window).alias("group_size"),
    ]
    output_columns = {"rank": F.col("_row") + F.col("_shift")}
    if weight:
        local_window = Window.partitionBy("_piece").orderBy("_row")
        aggregates.append(F.sum(weight).alias("_weight"))
        offsets.append(F.zeroifnull(F.sum("_weight").over(preceding)).alias("_carried"))
        offsets.append(F.sum("_weight").over(group_window).alias("group_weight"))
        dtype = df.schema[weight].dataType
        prior_sum = F.col("_carried").cast(dtype)
        local_sum = F.sum(weight).over(local_window).cast(dtype)
        output_columns["running_weight"] = prior_sum + local_sum

    partition_offsets = (
        rows.groupBy("_piece").agg(*aggregates).select("_piece", *offsets)
    )
    ranked = lookup(rows, partition_offsets, "_piece").withColumns(output_columns)
    return ranked.drop("_piece", "_slice", "_row", "_shift", "_carried")


def rank_first(
    df: DataFrame, value: str, tiebreak: str = "customer_id", out: str = "rank"
) -> DataFrame:
    """Rank all rows 1..n by ascending ``value``, breaking ties on the unique ``tiebreak``."""
    return (
        with_rank(df, [value, tiebreak])
        .drop("group_size")
        .withColumnRenamed("rank", out)
    )


def with_previous(
    df: DataFrame, value: str, by: Sequence[str], order: Order, out: str = "previous"
) -> DataFrame:
    """Add the last non-null ``value`` from the group's preceding rows, or null if there is none.

    This is ``lag`` when every row has a value, and an as-of join when only one side's rows do.
    """
    rows = _range_partition(df, [*by, *order])
    group_key = F.struct(*by)
    candidate = F.when(
        F.col(value).isNotNull(), F.struct("_row", group_key.alias("_group"), value)
    )

    def preceding(window: Window, order_col: str) -> Window:
        return window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)

    boundary_values = (
        rows.groupBy("_slice")
        .agg(F.max(candidate).alias("_last"))
        .select(
            "_slice",
            F.last("_last", True).over(preceding(Window, "_slice")).alias("_carried"),
        )
    )
    local_previous = F.last(candidate, True).over(
        preceding(Window.partitionBy("_slice"), "_row")
    )
    previous = F.coalesce("_near", "_carried")
    return (
        lookup(rows.withColumn("_near", local_previous), boundary_values, "_slice")
        .withColumn(out, F.when(previous["_group"] == group_key, previous[value]))
        .select(*df.columns, out)
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position``.

    Spark applies the limit on both sides of the shuffle, so no task receives an entire large group.
    """
    candidates = df if by else df.orderBy(*order).limit(limit)
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return candidates.withColumn("position", position).filter(
        F.col("position") <= limit
    )


def preview(df: DataFrame, n: int = 5, order_by: Order = ()) -> DataFrame:
    """Return the first ``n`` rows. Deterministic only if ``order_by`` is set and has no ties."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
