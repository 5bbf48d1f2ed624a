"""Frequent itemset mining by pattern growth (Han, Pei and Yin, 2000), using joins and aggregations.

MLlib's ``FPGrowth`` collects all baskets containing an item into one in-memory tree, and mines one
dataset at a time. Here the same conditional pattern bases are stored as DataFrame rows::

    prefix: items chosen so far    rest: candidate extensions    weight: basket count

Each iteration finds the frequent extensions of each prefix and extends the prefix with them.
Identical rows are merged as they would be in an FP-tree, counts are partially aggregated before
the shuffle, and any number of groups can be mined in the same iterations.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.defaults import MIN_SUPPORT
from tillworks.functions.itemsets import (
    items_after,
    select_by_mask,
    sorted_set,
    subset_masks,
)
from tillworks.functions.ratios import required_count_column
from tillworks.operators.baskets import line_counts
from tillworks.operators.joins import Dimension, with_group_aggregate
from tillworks.operators.ordering import with_ordered_id
from tillworks.session import checkpoint, checkpoint_for_expansion

logger = logging.getLogger(__name__)

# Up to this many extensions per prefix, enumerating all subsets is cheaper than more iterations.
_FEW_EXTENSIONS = 10
# More itemsets of one size than this usually means the support threshold is too low.
_SUSPICIOUSLY_MANY = 1_000_000
# Maximum subsets enumerated per row. Larger itemsets are first split across several rows.
_MASKS_PER_ROW = 1024


def frequent_itemsets(
    basket_items: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_baskets: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Mine all itemsets, of any size, that meet both ``min_support`` and ``min_baskets``.

    ``basket_items`` has one row per basket line. The result has the sorted ``items``, the number of
    ``baskets`` containing them, ``total_baskets`` and ``support``. With ``by``, each group is mined
    independently.

    At a low threshold, a few large, similar baskets can produce billions of frequent itemsets.
    A warning is logged, but all of them are still mined.
    """
    increment = F.when(F.col("item").isNull(), 1).otherwise(F.col("lines"))
    item_counts = (
        line_counts(basket_items, by)
        .groupBy(*by, "item")
        .agg(F.sum(increment).alias("count"))
    )
    candidates = _candidate_items(item_counts, min_support, min_baskets, by)
    return _mine_itemsets(basket_items, candidates, by)


def itemsets_over_time(
    basket_items: DataFrame,
    period_col: str,
    periods: Sequence,
    min_support: float = MIN_SUPPORT,
    min_baskets: int = 1,
) -> DataFrame:
    """Compute :func:`frequent_itemsets` as of each of the ``periods``, mining them all together.

    Baskets are cumulative: a line counts in the period given by ``period_col`` and all later ones.
    """

    def explode_periods(df: DataFrame) -> DataFrame:
        exploded = df.withColumnRenamed(period_col, "since").withColumn(
            period_col, F.explode(F.lit(periods))
        )
        return exploded.filter(F.col(period_col) >= F.col("since")).drop("since")

    new_baskets = (
        basket_items.groupBy("invoice")
        .agg(F.min(period_col).alias(period_col))
        .groupBy(period_col)
        .count()
    )
    increments = (
        basket_items.groupBy(period_col, "item")
        .count()
        .unionByName(new_baskets, allowMissingColumns=True)
    )
    item_counts = (
        explode_periods(increments)
        .groupBy(period_col, "item")
        .agg(F.sum("count").alias("count"))
    )
    candidates = _candidate_items(item_counts, min_support, min_baskets, [period_col])
    candidate_lines = candidates.select("item").join_onto(
        basket_items, "item", "left_semi"
    )
    return _mine_itemsets(explode_periods(candidate_lines), candidates, [period_col])


def _candidate_items(
    item_counts: DataFrame, min_support: float, min_baskets: int, by: Sequence[str]
) -> Dimension:
    """Return the items with enough lines to be frequent, with the minimum count as ``needed``.

    ``item_counts`` has the line ``count`` per item, and the total basket count under a null item.
    Counting lines rather than baskets avoids shuffling the lines, and leaves each group at most
    (lines per basket / ``min_support``) items. IDs are unique across groups and sort rare items
    first, which keeps the pattern bases small.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, not {min_support}"
        )
    total_baskets = F.max(F.when(F.col("item").isNull(), F.col("count")))
    candidates = (
        with_group_aggregate(item_counts, "total_baskets", total_baskets, by)
        .withColumn(
            "needed", required_count_column("total_baskets", min_support, min_baskets)
        )
        .filter(F.col("item").isNotNull() & (F.col("count") >= F.col("needed")))
    )
    return Dimension.of(
        with_ordered_id(candidates, [*by, "count", "item"]).drop("count")
    )


def _mine_itemsets(
    basket_items: DataFrame, candidates: Dimension, by: Sequence[str]
) -> DataFrame:
    patterns = (
        candidates.join_onto(basket_items, [*by, "item"])
        .groupBy(*by, "invoice", "needed")
        .agg(sorted_set("id").alias("rest"))
        .groupBy("rest", "needed")
        .agg(F.count("*").alias("weight"))
        .withColumn("prefix", F.array().cast("array<bigint>"))
    )
    counts = reduce(DataFrame.unionByName, _count_all_sizes(patterns))
    itemsets = (
        candidates.join_onto(counts.withColumn("id", F.explode("ids")), "id")
        .groupBy(*by, "ids", "baskets", "total_baskets")
        .agg(sorted_set("item").alias("items"))
        .select(*by, "items", "baskets", "total_baskets")
        .withColumn("support", F.col("baskets") / F.col("total_baskets"))
    )
    return checkpoint(itemsets)


def _count_all_sizes(patterns: DataFrame) -> list[DataFrame]:
    """Return DataFrames of ``ids`` and ``baskets`` that together list each frequent itemset once."""
    estimated_pairs = F.size("rest") ** 2 / 2
    extended_ids = F.array_append("prefix", F.col("added")).alias("ids")
    bases = checkpoint_for_expansion(patterns, estimated_pairs)
    results = [_count(bases, F.explode("rest")).select(extended_ids, "baskets")]
    while True:
        bases = _extend_prefixes(bases)
        extensions = _frequent_extensions(bases)
        results.append(
            extensions.rows.select("prefix", F.inline("sets")).select(
                extended_ids, "baskets"
            )
        )
        if (num_itemsets := extensions.figures["sets"]) > _SUSPICIOUSLY_MANY:
            logger.warning(
                "%d itemsets of %d items are frequent", num_itemsets, len(results)
            )
        if extensions.figures["widest"] < 2:
            return results
        bases = _prune_infrequent(bases, extensions)
        if extensions.figures["widest"] <= _FEW_EXTENSIONS:
            return [*results, _count_all_subsets(bases)]
        bases = checkpoint_for_expansion(bases, estimated_pairs)


def _count(bases: DataFrame, added: Column) -> DataFrame:
    """Count the baskets for each prefix extension, keeping those that meet the minimum count."""
    return (
        bases.withColumn("added", added)
        .groupBy("prefix", "added", "needed")
        .agg(F.sum("weight").alias("baskets"))
        .filter(F.col("baskets") >= F.col("needed"))
    )


def _extend_prefixes(bases: DataFrame) -> DataFrame:
    """Emit a row per item in ``rest``, appending it to ``prefix`` and keeping the items after it."""
    return bases.select("*", F.posexplode("rest").alias("place", "id")).select(
        F.concat("prefix", F.array("id")).alias("prefix"),
        items_after("rest", "place").alias("rest"),
        "needed",
        "weight",
    )


def _frequent_extensions(bases: DataFrame) -> Dimension:
    """Return each prefix's frequent ``extensions``, along with their basket counts in ``sets``."""
    return Dimension.of(
        _count(bases, F.explode("rest"))
        .groupBy("prefix")
        .agg(F.collect_list(F.struct("added", "baskets")).alias("sets"))
        .withColumn("extensions", F.col("sets.added")),
        sets=F.zeroifnull(F.sum(F.size("sets"))),
        widest=F.zeroifnull(F.max(F.size("sets"))),
    )


def _prune_infrequent(bases: DataFrame, extensions: Dimension) -> DataFrame:
    """Prune infrequent extensions, drop rows left with fewer than two, and merge identical rows."""
    return (
        extensions.select("prefix", "extensions")
        .join_onto(bases.filter(F.size("rest") > 1), "prefix")
        .filter(F.size("extensions") > 1)
        .withColumn("rest", F.array_intersect("rest", "extensions"))
        .filter(F.size("rest") > 1)
        .groupBy("prefix", "rest", "needed")
        .agg(F.sum("weight").alias("weight"))
    )


def _count_all_subsets(bases: DataFrame) -> DataFrame:
    bases = checkpoint_for_expansion(bases, F.size("rest") * 2 ** F.size("rest"))
    subsets = bases.withColumn("mask", F.explode(subset_masks("rest")))
    counts = _count(
        subsets.filter(F.bit_count("mask") > 1), select_by_mask("rest", "mask")
    )
    return counts.select(F.concat("prefix", "added").alias("ids"), "baskets")


def with_split_masks(sets: DataFrame, items: str) -> DataFrame:
    """Return one row with a bit ``mask`` for each non-empty proper subset of ``items``.

    Masks are generated in blocks, which are distributed across tasks before being exploded.
    """
    max_mask = F.pow(F.lit(2), F.size(items)).cast("bigint") - 2
    block_starts = F.explode(
        F.sequence(F.lit(1).cast("bigint"), max_mask, F.lit(_MASKS_PER_ROW))
    )
    blocks = sets.filter(F.size(items) > 1).withColumn("mask", block_starts)
    blocks = checkpoint_for_expansion(blocks, F.least(max_mask, F.lit(_MASKS_PER_ROW)))
    masks = F.sequence("mask", F.least(F.col("mask") + _MASKS_PER_ROW - 1, max_mask))
    return blocks.withColumn("mask", F.explode(masks))


def with_maximal(itemsets: DataFrame) -> DataFrame:
    """Add ``maximal``, which is true if the itemset has no frequent proper superset."""
    immediate_subsets = F.transform("items", lambda item: F.array_remove("items", item))
    non_maximal = itemsets.select(
        F.explode(immediate_subsets).alias("items")
    ).distinct()
    flagged = itemsets.join(
        non_maximal.withColumn("maximal", F.lit(False)), "items", "left"
    )
    return flagged.fillna({"maximal": True})


def sampled_itemsets(
    basket_items: DataFrame,
    min_support: float = MIN_SUPPORT,
    error: float = 0.005,
    failure_prob: float = 1e-6,
) -> DataFrame:
    """Estimate frequent ``items`` and their ``approx_support`` from a fixed-size basket sample.

    By Hoeffding's bound, each support is within ``error`` of its true value, except with
    probability ``failure_prob``. Baskets are sampled deterministically by a hash of the invoice.
    An input smaller than the sample size is mined exactly.
    """
    sample_size = math.log(2 / failure_prob) / (2 * error**2)
    num_baskets = basket_items.agg(F.approx_count_distinct("invoice", 0.02)).first()[0]
    # Oversample by 10% to allow for error in the approximate distinct count.
    fraction = 1.1 * sample_size / max(num_baskets, 1)
    if fraction < 1:
        is_sampled = F.pmod(F.xxhash64("invoice"), F.lit(2**48)) < fraction * 2**48
        basket_items = checkpoint(basket_items.filter(is_sampled))
    itemsets = frequent_itemsets(basket_items, min_support)
    return itemsets.select("items", F.col("support").alias("approx_support"))
