"""High-revenue product bundles, found by high-utility itemset mining (Zida et al., 2015).

An itemset can earn more than any of its subsets, so revenue cannot prune the search. Pruning uses
an upper bound, ``potential``: the itemset's revenue plus that of all possible extension items, in
the baskets containing it. As in :mod:`tillworks.operators.itemsets`, the search state is a table::

    prefix: the current itemset    earned: its revenue    rest: candidate extension items

Each pass prunes unpromising items from every ``rest``, tightening the bounds for the next pass.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.itemsets import items_after, sorted_set
from tillworks.functions.money import as_decimal, money_sum
from tillworks.functions.ratios import ratio_at_least
from tillworks.operators.columns import drop_nulls
from tillworks.operators.joins import Dimension
from tillworks.operators.ordering import with_ordered_id
from tillworks.session import (
    checkpoint,
    checkpoint_observed,
    checkpoint_for_expansion,
    shuffle_partitions,
)

# Collecting baskets holds their lines in memory, so scale the task count with the line count.
_LINES_PER_TASK = 250_000


def premium_bundles(
    lines: DataFrame, min_share: float = 0.005, min_baskets: int = 10
) -> DataFrame:
    """Find bundles of two or more descriptions that earn at least ``min_share`` of total revenue.

    Only invoices containing the whole bundle count, and there must be at least ``min_baskets``.
    The result has the sorted ``items``, ``baskets``, ``support``, ``bundle_revenue`` and
    ``revenue_share``. The share is compared exactly, using sums rounded to four decimal places.
    Lines without an invoice or a description are excluded from all totals.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, not {min_share}")
    sales = checkpoint(
        drop_nulls(lines, "invoice", "description").select(
            "invoice",
            F.col("description").alias("item"),
            F.col("total_revenue").alias("revenue"),
        )
    ).withColumn("hash", F.hash("item"))
    invoices, metrics = checkpoint_observed(
        sales.groupBy("invoice").agg(
            F.count("*").alias("lines"),
            money_sum("revenue").alias("potential"),
            F.collect_set("hash").alias("hashes"),
        ),
        invoices=F.count("*"),
        lines=F.zeroifnull(F.sum("lines")),
        longest=F.zeroifnull(F.max("lines")),
        total=money_sum("potential"),
    )
    total = metrics["total"]
    if not math.isfinite(total):
        raise ValueError(
            "A line has an infinite revenue, so no bundle has a share of the total"
        )
    # Lower the threshold slightly so rounding or summation order cannot prune a valid itemset.
    min_utility = min_share * total * (1 - 1e-6) - 0.001
    is_promising = (F.col("baskets") >= min_baskets) & (
        F.col("potential") >= min_utility
    )

    items = _candidate_items(sales, invoices, is_promising)
    item_lines = items.join_onto(sales, "item", stored=True).select(
        "invoice", "id", "revenue"
    )
    # At any input size, the number of invoices above this limit is less than the partition count.
    max_lines = max(
        metrics["lines"] / shuffle_partitions(lines.sparkSession), _LINES_PER_TASK
    )
    if metrics["longest"] > max_lines:
        item_lines = _preaggregate_long_invoices(
            item_lines, invoices.filter(F.col("lines") > max_lines)
        )
    bases = _baskets(item_lines, items.figures["lines"]).select(
        F.array().cast("array<bigint>").alias("prefix"),
        F.lit(0.0).alias("earned"),
        "rest",
    )
    bundles = _mine_candidate_bundles(bases, is_promising).filter(
        ratio_at_least(
            _to_fixed_point(F.col("bundle_revenue")),
            _to_fixed_point(F.lit(total)),
            min_share,
        )
    )
    return (
        items.join_onto(bundles.withColumn("id", F.explode("ids")), "id")
        .groupBy("ids", "baskets", "bundle_revenue")
        .agg(sorted_set("item").alias("items"))
        .select(
            "items",
            "baskets",
            F.try_divide("baskets", F.lit(metrics["invoices"])).alias("support"),
            "bundle_revenue",
            F.try_divide("bundle_revenue", F.lit(total)).alias("revenue_share"),
        )
    )


def _to_fixed_point(amount: Column) -> Column:
    return as_decimal(amount) * 10_000


def _candidate_keys(rows: DataFrame, key: str, is_promising: Column) -> Dimension:
    """Return the promising ``key`` values, given one ``potential`` row per key and basket."""
    return Dimension.of(
        rows.groupBy(key)
        .agg(F.count("*").alias("baskets"), F.sum("potential").alias("potential"))
        .filter(is_promising)
    )


def _candidate_items(
    sales: DataFrame, invoices: DataFrame, is_promising: Column
) -> Dimension:
    """Return each candidate ``item`` with an ``id`` that sorts rare items first.

    Items are filtered by hash to avoid shuffling a name with every line. A hash collision only
    loosens the upper bound, and each item still gets a unique ID.
    """
    basket_hashes = invoices.select("potential", F.explode("hashes").alias("hash"))
    item_counts = (
        _candidate_keys(basket_hashes, "hash", is_promising)
        .join_onto(sales.select("item", "hash"), "hash", stored=True)
        .groupBy("item", "baskets")
        .count()
    )
    indexed = with_ordered_id(item_counts, ["baskets", "item"])
    return Dimension.of(indexed, lines=F.zeroifnull(F.sum("count"))).select(
        "item", "id"
    )


def _merge_duplicate_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("invoice", "id").agg(money_sum("revenue").alias("revenue"))


def _preaggregate_long_invoices(
    lines: DataFrame, long_invoices: DataFrame
) -> DataFrame:
    """Pre-aggregate duplicate lines of the few oversized invoices to avoid partition skew."""
    invoice_keys = F.broadcast(long_invoices.select("invoice"))
    aggregated = _merge_duplicate_lines(
        lines.join(invoice_keys, "invoice", "left_semi")
    )
    return lines.join(invoice_keys, "invoice", "left_anti").unionByName(aggregated)


def _baskets(lines: DataFrame, line_count: int) -> DataFrame:
    """Collect each invoice's items and revenue into ``rest``. Both groupings share one shuffle."""
    num_tasks = max(math.ceil(line_count / _LINES_PER_TASK), 1)
    if num_tasks > (num_partitions := shuffle_partitions(lines.sparkSession)):
        # Round up to a multiple of the partition count so the search can coalesce evenly.
        num_tasks = math.ceil(num_tasks / num_partitions) * num_partitions
    return (
        _merge_duplicate_lines(lines.repartition(num_tasks, "invoice"))
        .groupBy("invoice")
        .agg(F.sort_array(F.collect_list(F.struct("id", "revenue"))).alias("rest"))
    )


def _mine_candidate_bundles(bases: DataFrame, is_promising: Column) -> DataFrame:
    """Return ``ids``, ``baskets`` and ``bundle_revenue`` for promising itemsets of size >= 2."""
    levels = []
    while True:
        bases = checkpoint_for_expansion(
            bases.filter(F.size("rest") > 1), F.size("rest") ** 2 / 2
        )
        # Each task emits a partial sum per itemset, so coalesce to limit shuffle volume.
        bases = _extend_prefixes(bases.coalesce(shuffle_partitions(bases.sparkSession)))
        candidates = bases if levels else _prune_by_first_item(bases, is_promising)
        level = _extensions(candidates, is_promising)
        levels.append(level.rows.select("prefix", F.inline("sets")))
        if level.figures["widest"] < 2:
            bundles = reduce(DataFrame.unionByName, levels)
            return bundles.select(
                _extended_prefix().alias("ids"), "baskets", "bundle_revenue"
            )
        pruned_suffix = F.filter(
            "rest", lambda entry: F.array_contains("extensions", entry["id"])
        )
        bases = (
            level.select("prefix", "extensions")
            .join_onto(bases.filter(F.size("rest") > 1), "prefix")
            .select("prefix", "earned", pruned_suffix.alias("rest"))
        )


def _extended_prefix() -> Column:
    return F.concat("prefix", F.array("id"))


def _extend_prefixes(bases: DataFrame) -> DataFrame:
    """Emit one row per item in ``rest``, appending it to ``prefix`` and keeping the later items."""
    return bases.select("*", F.posexplode("rest.id").alias("place", "id")).select(
        _extended_prefix().alias("prefix"),
        (F.col("earned") + F.get("rest", "place")["revenue"]).alias("earned"),
        items_after("rest", "place").alias("rest"),
    )


def _with_upper_bound(bases: DataFrame) -> DataFrame:
    upper_bound = F.aggregate(
        "rest.revenue", "earned", lambda total, amount: total + amount
    )
    return bases.withColumn("potential", upper_bound)


def _prune_by_first_item(bases: DataFrame, is_promising: Column) -> DataFrame:
    """Drop rows whose first item is a candidate but cannot start a promising bundle."""
    keyed = bases.withColumn("start", F.get("prefix", 0))
    first_items = _candidate_keys(_with_upper_bound(keyed), "start", is_promising)
    return first_items.join_onto(keyed, "start", "left_semi", stored=True)


def _extensions(bases: DataFrame, is_promising: Column) -> Dimension:
    """Return each prefix's promising ``extensions``, with their counts and revenue in ``sets``."""
    return Dimension.of(
        _with_upper_bound(bases)
        .select("prefix", "earned", "potential", F.inline("rest"))
        .groupBy("prefix", "id")
        .agg(
            F.count("*").alias("baskets"),
            money_sum(F.col("earned") + F.col("revenue")).alias("bundle_revenue"),
            F.sum("potential").alias("potential"),
        )
        .filter(is_promising)
        .groupBy("prefix")
        .agg(F.collect_list(F.struct("id", "baskets", "bundle_revenue")).alias("sets"))
        .withColumn("extensions", F.col("sets.id")),
        widest=F.zeroifnull(F.max(F.size("sets"))),
    )
