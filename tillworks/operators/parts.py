"""Hash bucketing of large sets and groups into parts of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.itemsets import sorted_set
from tillworks.operators.joins import lookup
from tillworks.session import checkpoint


def collect_in_parts(
    df: DataFrame, key_col: str, element_col: str, sizes: DataFrame, part_size: int
) -> DataFrame:
    """Collect each key's distinct ``elements`` into sorted arrays of up to about ``part_size``.

    ``sizes`` has an estimated ``size`` per key; missing keys are assumed to be small. A set's
    number of ``parts`` is a power of two, and an element's ``part`` is its hash modulo that number.
    Two sets can therefore overlap only in parts that are equal modulo the smaller part count.
    """
    num_parts = F.pow(F.lit(2), F.ceil(F.log2(F.col("size") / part_size))).cast(
        "bigint"
    )
    part_counts = sizes.filter(F.col("size") > part_size).select(
        key_col, num_parts.alias("parts")
    )
    return (
        lookup(df.select(key_col, element_col), part_counts, key_col, "left")
        .fillna({"parts": 1})
        .groupBy(
            key_col, "parts", F.pmod(F.xxhash64(element_col), "parts").alias("part")
        )
        .agg(sorted_set(element_col).alias("elements"))
    )


def tiled_pairs(
    df: DataFrame, group_col: str, member_col: str, tile: int = 256
) -> DataFrame:
    """Generate all pairs of members within each group, with ``left`` < ``right``.

    Other columns are prefixed with ``left_`` and ``right_``. The self-join is tiled for large
    groups, so a task processes at most about ``tile ** 2`` of a group's pairs at a time.
    """
    group_sizes = df.groupBy(group_col).count().filter(F.col("count") > 1)
    num_buckets = F.ceil(F.col("count") / tile).alias("ways")
    tiled = checkpoint(
        lookup(df, group_sizes.select(group_col, num_buckets), group_col)
    )
    extra_columns = [name for name in df.columns if name not in (group_col, member_col)]

    def build_join_side(side: str, hash_axis: str, replicated_axis: str) -> DataFrame:
        return tiled.select(
            group_col,
            F.col(member_col).alias(side),
            *(F.col(column).alias(f"{side}_{column}") for column in extra_columns),
            F.pmod(F.xxhash64(member_col), "ways").alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col("ways") - 1)).alias(replicated_axis),
        )

    return (
        build_join_side("left", "row", "column")
        .join(
            build_join_side("right", "column", "row").hint("merge"),
            [group_col, "row", "column"],
        )
        .filter(F.col("left") < F.col("right"))
        .drop("row", "column")
    )
