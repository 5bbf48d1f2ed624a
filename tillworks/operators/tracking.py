"""Incremental maintenance of frequent itemsets from changed baskets.

Frequent and near-frequent itemsets are tracked with exact counts. All others share an upper bound
on their count. Changed baskets update the counts and raise the bound. As long as the bound stays
below the minimum support count, the tracked itemsets include every frequent itemset, and unchanged
baskets do not need to be read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.itemsets import sorted_set
from tillworks.functions.ratios import required_count
from tillworks.operators.baskets import join_on_containment, filter_to_itemset_items
from tillworks.operators.itemsets import frequent_itemsets
from tillworks.session import checkpoint


@dataclass(frozen=True)
class TrackedItemsets:
    """Exact ``counts`` (``items``, ``baskets``) and a ``ceiling`` on untracked itemset counts."""

    counts: DataFrame
    total_baskets: int
    ceiling: int

    def updated(
        self, before: DataFrame, after: DataFrame, support: float, min_baskets: int
    ) -> TrackedItemsets:
        """Return the new state, given the changed baskets' lines ``before`` and ``after``.

        An untracked itemset's count grows by at most the number of changed baskets containing it.
        Mining those baskets at the tracking threshold ``support`` bounds that increase.
        """
        signed = after.withColumn("sign", F.lit(1)).union(
            before.withColumn("sign", F.lit(-1))
        )
        net_counts = (
            filter_to_itemset_items(signed, self.counts, "items")
            .groupBy("invoice", "sign")
            .agg(sorted_set("item").alias("held"))
            .groupBy("held")
            .agg(F.sum("sign").alias("baskets"))
        )
        deltas = join_on_containment(
            net_counts, self.counts.select("items"), "held", "items"
        )
        combined = self.counts.unionByName(deltas.select("items", "baskets"))
        counts = checkpoint(
            combined.groupBy("items").agg(F.sum("baskets").alias("baskets"))
        )

        n_old, n_new = (
            lines.select("invoice").distinct().count() for lines in (before, after)
        )
        emerging = frequent_itemsets(after, support, min_baskets).join(
            counts, "items", "left_anti"
        )
        max_infrequent_count = min(
            required_count(n_new, support, min_baskets) - 1, n_new
        )
        max_gain = emerging.agg(F.max("baskets")).first()[0] or max_infrequent_count
        return TrackedItemsets(
            counts, self.total_baskets + n_new - n_old, self.ceiling + max_gain
        )
