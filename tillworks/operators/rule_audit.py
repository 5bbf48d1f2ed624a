"""Validation of externally supplied association rules against invoice data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.defaults import MIN_CONFIDENCE, MIN_LIFT, MIN_SUPPORT
from tillworks.functions import ratios
from tillworks.functions.itemsets import parse_itemset, sorted_set
from tillworks.operators import prefix_counts
from tillworks.operators.baskets import filter_to_itemset_items
from tillworks.operators.joins import Dimension
from tillworks.operators.ordering import with_rank
from tillworks.operators.rules import SIDES, is_strong
from tillworks.session import checkpoint, checkpoint_observed

_SETS_PER_SHARD = 250_000
_MIN_ITEMS_PER_TILE = 100_000
_MOST_ITEMS_PER_TILE = 8_000_000


def audit_rules(
    rules: DataFrame,
    basket_items: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recompute each distinct rule's metrics and set ``holds`` if it meets the thresholds.

    Items in ``basket_items`` are split and trimmed like a rule's side, because a rule file cannot
    preserve a name that contains a comma. Rules with an empty side are skipped, sides may overlap,
    and a metric is null if its denominator is zero.
    """
    distinct_rules = checkpoint(
        rules.filter(F.least(*map(F.size, SIDES)) > 0)
        .groupBy(*(F.sort_array(F.array_distinct(side)).alias(side) for side in SIDES))
        .agg(
            F.count("*").alias("file_rows"),
            F.max("confidence").alias("stated_confidence"),
        )
        .withColumn("items", F.sort_array(F.array_union(*SIDES)))
    )
    sets = distinct_rules.select(
        F.explode(F.array("items", *SIDES)).alias("items")
    ).distinct()
    parsed_items = basket_items.select(
        "invoice", F.explode(parse_itemset("item")).alias("item")
    )
    counts = Dimension.of(count_containing_baskets(parsed_items, sets))

    total = F.lit(basket_items.select("invoice").distinct().count())
    counted = distinct_rules
    for side in ("", "antecedent_", "consequent_"):
        renamed = counts.select(
            **{f"{side}items": "items", f"{side}baskets": "baskets"}
        )
        counted = renamed.join_onto(counted, f"{side}items", "left").fillna(
            {f"{side}baskets": 0}
        )
    is_frequent = ratios.ratio_at_least("baskets", total, min_support)
    return counted.withColumn("total_baskets", total).select(
        *SIDES,
        "file_rows",
        "stated_confidence",
        "antecedent_baskets",
        "baskets",
        F.try_divide("baskets", total).alias("support"),
        F.try_divide("baskets", "antecedent_baskets").alias("confidence"),
        ratios.lift("baskets", "antecedent_baskets", "consequent_baskets", total).alias(
            "lift"
        ),
        (is_frequent & is_strong(min_lift, min_confidence)).alias("holds"),
    )


def count_containing_baskets(basket_items: DataFrame, sets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each itemset in ``items``, and each of its single items.

    Itemsets found in no basket are omitted. Itemsets are sharded by their least frequent item, and
    each basket is routed only to the shards of its own items. A task processes one shard and a
    bounded share of its baskets, traversing only the itemset prefixes that each basket contains.
    This avoids a join explosion on products that appear in most baskets and many itemsets.
    """
    item_counts = filter_to_itemset_items(
        basket_items.groupBy("item").count(), sets, "items"
    )
    ranked_items = with_rank(checkpoint(item_counts), ["count", "item"])
    item_ids = Dimension.of(
        ranked_items.select("item", F.col("rank").cast("int").alias("id"))
    )
    exploded_sets = sets.filter(F.size("items") > 1).withColumn(
        "item", F.explode("items")
    )
    encoded_sets, set_metrics = checkpoint_observed(
        item_ids.join_onto(exploded_sets, "item")
        .groupBy("items")
        .agg(sorted_set("id").alias("ids"))
        .filter(F.size("ids") == F.size("items"))
        .withColumn("set", F.monotonically_increasing_id()),
        sets=F.count("*"),
    )
    shards = max(math.ceil(set_metrics["sets"] / _SETS_PER_SHARD), 1)
    basket_size = F.size("held").cast("bigint")
    baskets, shuffle_size = checkpoint_observed(
        item_ids.join_onto(basket_items, "item")
        .groupBy("invoice")
        .agg(sorted_set("id").alias("held"))
        .select(F.hash("invoice").alias("draw"), "held"),
        items=F.zeroifnull(
            F.sum(basket_size * F.least(basket_size / 2, F.lit(shards)))
        ),
    )
    parallelism = basket_items.sparkSession.sparkContext.defaultParallelism
    min_tasks = min(shuffle_size["items"] / _MIN_ITEMS_PER_TILE, parallelism)
    replicas = math.ceil(
        max(shuffle_size["items"] / _MOST_ITEMS_PER_TILE, min_tasks, 1) / shards
    )

    def get_partition_id(shard: Column, replica: Column) -> Column:
        return (shard * replicas + replica).cast("int").alias("tile")

    set_rows = encoded_sets.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
    ).select(get_partition_id(F.get("ids", 0) % shards, F.col("copy")), "set", "ids")
    basket_rows = (
        baskets.withColumn("copy", F.pmod("draw", F.lit(replicas)))
        .withColumn("homes", F.transform("held", lambda item: item % shards))
        .withColumn("shard", F.explode(F.array_distinct("homes")))
        .withColumn("from", F.array_position("homes", F.col("shard")).cast("int"))
        .withColumn("held", F.slice("held", F.col("from"), F.size("held")))
        .select(get_partition_id(F.col("shard"), F.col("copy")), "held")
        .filter(F.size("held") > 1)
    )
    set_rows, basket_rows = (
        df.repartitionById(shards * replicas, "tile").groupBy("tile")
        for df in (set_rows, basket_rows)
    )
    multi_item_counts = (
        set_rows.cogroup(basket_rows)
        .applyInArrow(prefix_counts.count_sets, "set long, baskets long")
        .groupBy("set")
        .agg(F.sum("baskets").alias("baskets"))
        .join(encoded_sets, "set")
    )
    counts_by_id = baskets.select(F.explode("held").alias("id")).groupBy("id").count()
    single_item_counts = item_ids.join_onto(counts_by_id, "id").select(
        F.array("item"), "count"
    )
    return multi_item_counts.select("items", "baskets").union(single_item_counts)
