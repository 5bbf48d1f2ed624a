"""Running totals with exact distinct counts, which streaming aggregations do not support natively.

``dropDuplicates`` would shuffle every row of a hot key to one task. Instead, a single aggregation
keeps one state row per key and one per (key, distinct value), with partial aggregation before the
shuffle. A value is new if it has appeared only in the current batch, and the number of new values
is added to the stored counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.session import checkpoint
from tillworks.sources.tables import read_rows_by_keys


@dataclass(frozen=True)
class AggregationSpec:
    """A streaming aggregation grouped by ``key``.

    ``totals`` maps output names to aggregate expressions, and ``distinct`` maps output names to the
    columns whose distinct values are counted.
    """

    key: Sequence[str]
    totals: Mapping[str, Column]
    distinct: Mapping[str, str]

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation, which must run in update output mode."""
        distinct_columns = list(self.distinct.values())
        grouping_sets = [
            list(self.key),
            *([*self.key, column] for column in distinct_columns),
        ]
        return (
            stream_df.withColumn("_batch_time", F.current_timestamp())
            .groupingSets(grouping_sets, *self.key, *distinct_columns)
            .agg(
                *(total.alias(name) for name, total in self.totals.items()),
                (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
                (F.grouping_id() == 2 ** len(distinct_columns) - 1).alias("_is_total"),
            )
        )

    def changed_rows(self, df: DataFrame, table: str) -> DataFrame:
        """Return the rows to upsert into ``table`` for the keys in one batch of :meth:`updates`."""

        def build_aggs(is_total: Column, count_fn) -> list[Column]:
            totals = [
                F.max(F.when(is_total, F.col(name))).alias(name) for name in self.totals
            ]
            return [*totals, *(count_fn(name).alias(name) for name in self.distinct)]

        def count_new_values(name: str) -> Column:
            return F.count(F.when(F.col("_is_new"), F.col(self.distinct[name])))

        changes_df = checkpoint(
            df.groupBy(*self.key).agg(*build_aggs(F.col("_is_total"), count_new_values))
        )
        existing_df = read_rows_by_keys(
            table, changes_df.select(*self.key), changes_df.schema
        )
        union_df = changes_df.unionByName(
            existing_df.select(*self.key, *self.distinct), allowMissingColumns=True
        )
        return union_df.groupBy(*self.key).agg(*build_aggs(F.lit(True), F.sum))
