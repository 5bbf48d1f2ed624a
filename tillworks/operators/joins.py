"""Skew-aware joins.

A side is broadcast only after its size has been measured. Above the broadcast limit, a shuffle
join is used and each hot key is salted in proportion to its share of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.session import checkpoint, checkpoint_observed, shuffle_partitions

BROADCAST_SETTING = "spark.tillworks.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20
# Sampling this many fact rows detects every key that is too large for one of 10,000 tasks.
_ROWS_TO_INSPECT = 1_000_000
# A join's hash table cannot spill, so add tasks to stay within this many keys per task.
_KEYS_PER_TASK = 1_000_000


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a join side that can be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


@dataclass(frozen=True)
class Dimension:
    """A materialized dimension table of known size, reusable across joins to larger tables."""

    rows: DataFrame
    count: int
    is_small: bool
    figures: Mapping[str, Any]

    @classmethod
    def of(cls, df: DataFrame, **aggregates: Column) -> Dimension:
        """Checkpoint ``df``, observing its row count, size in bytes and any extra aggregates."""
        size_bytes = F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
        rows, metrics = checkpoint_observed(
            df, _count=F.count("*"), _size=size_bytes, **aggregates
        )
        is_small = metrics.pop("_size") <= broadcast_limit(df.sparkSession)
        return cls(rows, metrics.pop("_count"), is_small, metrics)

    def select(self, *kept: str, **aliases: str) -> Dimension:
        """Select columns, or alias them as ``new="old"``. The measured size stays an upper bound."""
        columns = [*kept, *(F.col(old).alias(new) for new, old in aliases.items())]
        return replace(self, rows=self.rows.select(*columns))

    def join_onto(
        self,
        facts: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        stored: bool = False,
    ) -> DataFrame:
        """Join ``facts`` to this dimension with an inner, left, semi or anti join.

        ``facts`` is evaluated once for both broadcast and shuffle joins, even when chained. Set
        ``stored`` if it is already materialized, to skip the checkpoint and re-read its keys.
        """
        keys = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return facts.join(F.broadcast(self.rows), keys, how)
        if stored:
            return salted_join(facts, facts.count(), self.rows, keys, how)
        facts, metrics = checkpoint_observed(facts, count=F.count("*"))
        return salted_join(facts, metrics["count"], self.rows, keys, how)

    def sift(self, stored: DataFrame, on: str, how: str) -> DataFrame:
        """Semi or anti join the materialized ``stored`` rows to this dimension's distinct keys.

        Uses a hash join, so rows are streamed without sorting and each task holds only its share
        of the keys in memory.
        """
        if self.is_small:
            return self.join_onto(stored, on, how)
        num_tasks = max(math.ceil(self.count / _KEYS_PER_TASK), 1)
        return salted_join(
            stored, stored.count(), self.rows, [on], how, hash_tables=num_tasks
        )


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with few rows per key."""
    return Dimension.of(dimension).join_onto(facts, on, how)


def salted_join(
    facts: DataFrame,
    fact_count: int,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hash_tables: int = 0,
) -> DataFrame:
    """Run a shuffle join, salting each key with more ``facts`` rows than an average partition.

    Hot keys are detected in a sample, so ``facts`` is read twice and should be materialized.
    ``fact_count`` sets the sampling fraction and affects only load balancing. There cannot be more
    hot keys than tasks, which bounds the size of the broadcast key list.

    The salt is a hash of the row and its partition ID. This spreads even exact duplicates and,
    unlike a random salt, is deterministic across task retries.

    Setting ``hash_tables`` uses a shuffle hash join with at least that many partitions, so neither
    side is sorted.
    """

    def join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        if hash_tables > shuffle_partitions(facts.sparkSession):
            left, right = (
                side.repartition(hash_tables, *keys) for side in (left, right)
            )
        return left.join(
            right.hint("shuffle_hash") if hash_tables else right, keys, how
        )

    join_key = F.struct(*on)
    sample_fraction = min(1.0, _ROWS_TO_INSPECT / max(fact_count, 1))
    hot_keys = _hot_keys(
        facts.select(join_key.alias("_hot")).sample(sample_fraction, seed=0)
    )
    if hot_keys.isEmpty():
        return join(facts, dimension, list(on))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        tagged = df.withColumn("_hot", join_key).join(
            F.broadcast(hot_keys), "_hot", "left"
        )
        return tagged.withColumn("_salt", salt).drop("_hot", "_ways")

    num_salts = F.coalesce("_ways", F.lit(1))
    hashable = [f"`{name}`" for name, dtype in facts.dtypes if "map<" not in dtype]
    salted_facts = with_salt(
        facts, F.pmod(F.xxhash64(F.spark_partition_id(), *hashable), num_salts)
    )
    replicated_dimension = with_salt(
        dimension, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join(salted_facts, replicated_dimension, [*on, "_salt"]).drop("_salt")


def _hot_keys(keys: DataFrame) -> DataFrame:
    """Return keys with more rows than an average partition, with their salt count in ``_ways``."""
    # The sample is bounded in size, so summing it in a single task is faster.
    counts = keys.groupBy("_hot").count().coalesce(1)
    target_rows = F.sum("count").over(Window.partitionBy()) / shuffle_partitions(
        keys.sparkSession
    )
    salt_counts = counts.select(
        "_hot", F.ceil(F.col("count") / target_rows).alias("_ways")
    )
    return checkpoint(salt_counts.filter(F.col("_ways") > 1))


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's aggregates. Without ``by``, ``aggregates`` must be one row."""
    if by:
        return lookup(df, aggregates, by)
    aggregate_struct = aggregates.select(F.struct("*")).scalar()
    return (
        df.withColumn("_figures", aggregate_struct)
        .select("*", "_figures.*")
        .drop("_figures")
    )


def with_group_aggregate(
    df: DataFrame, name: str, agg_expr: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint ``df`` and add a per-group aggregate without moving a whole group to one task."""
    if by:
        rows = checkpoint(df)
        return lookup(rows, rows.groupBy(*by).agg(agg_expr.alias(name)), by)
    # Cast to string so timestamps round-trip through Python without time zone conversion.
    rows, metrics = checkpoint_observed(df, text=agg_expr.cast("string"))
    return rows.withColumn(
        name, F.lit(metrics["text"]).cast(rows.agg(agg_expr).schema[0].dataType)
    )
