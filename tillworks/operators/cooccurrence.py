"""Exact co-occurrence counts for products in the same basket or in consecutive orders.

Pair counting is quadratic in basket size, so as few pairs as possible are generated: infrequent
items are pruned first, prefix filtering shrinks large baskets, and the remainder is split into
tiles of bounded size and partially aggregated before the shuffle. No task ever holds an entire
large basket in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.defaults import MIN_LIFT
from tillworks.functions import ratios
from tillworks.functions.itemsets import items_after, sorted_set
from tillworks.operators.baskets import line_counts
from tillworks.operators.cleaning import drop_undated, with_account_number
from tillworks.operators.columns import drop_nulls
from tillworks.operators.graphs import symmetrize_edges
from tillworks.operators.joins import Dimension
from tillworks.operators.ordering import top_per_group, with_ordered_id, with_previous
from tillworks.operators.parts import collect_in_parts
from tillworks.session import checkpoint, checkpoint_observed, checkpoint_for_expansion


@dataclass(frozen=True)
class Cooccurrence:
    """A sparse, symmetric item co-occurrence matrix.

    ``items`` maps each ``item`` to an ``id`` with the same sort order. ``pairs`` has two item IDs
    (``left`` < ``right``), the number of baskets containing both (``together``), and the number
    containing each (``left_baskets`` and ``right_baskets``).
    """

    items: Dimension
    pairs: DataFrame
    total_baskets: int

    def named(self, df: DataFrame, **ids: str) -> DataFrame:
        """Replace ID columns with item names, specified as ``name_column="id_column"``."""
        for name_column, id_column in ids.items():
            item_names = self.items.select(**{id_column: "id", name_column: "item"})
            df = item_names.join_onto(df, id_column).drop(id_column)
        return df


def cooccurrence(
    basket_items: DataFrame, min_pair_count: int = 3, tile: int = 512
) -> Cooccurrence:
    """Count the item pairs that co-occur in at least ``min_pair_count`` baskets.

    Uses prefix filtering: with baskets sorted by size, the first basket containing such a pair
    cannot be among the last ``min_pair_count - 1`` baskets of either item. Each item is therefore
    excluded from pair generation in those baskets, if they are larger than ``tile``, and looked up
    in them afterwards. The cost of a large basket is then quadratic only in the items that also
    appear in that many larger baskets.
    """
    is_large_basket = F.col("invoice").isNotNull() & (F.col("lines") > tile)
    counts, metrics = checkpoint_observed(
        line_counts(basket_items),
        baskets=F.count("invoice"),
        long=F.count_if(is_large_basket),
    )
    candidates = (
        drop_nulls(counts, "item")
        .filter(F.col("lines") >= min_pair_count)
        .select("item")
    )
    items = Dimension.of(with_ordered_id(candidates, ["item"]))
    size = F.least("lines", F.lit(items.count)).alias("size")
    sizes = counts.filter(is_large_basket).select("invoice", size)
    parts = collect_in_parts(
        items.join_onto(basket_items, "item"), "invoice", "id", sizes, tile
    )
    parts = checkpoint_for_expansion(parts, F.size("elements") ** 2 / 2)

    pairs = (
        _filtered_counts(parts, min_pair_count, tile)
        if metrics["long"]
        else _pair_counts(parts)
    )
    pairs = checkpoint(pairs.filter(F.col("together") >= min_pair_count))
    basket_counts = Dimension.of(
        parts.select(F.explode("elements").alias("id")).groupBy("id").count()
    )
    for side in ("left", "right"):
        pairs = basket_counts.select(
            **{side: "id", f"{side}_baskets": "count"}
        ).join_onto(pairs, side)
    return Cooccurrence(items, pairs, metrics["baskets"])


def _pair_counts(parts: DataFrame, is_any_split: bool = False) -> DataFrame:
    pairs = _pairs_within_parts(parts)
    if is_any_split:
        pairs = pairs.unionByName(_pairs_across_parts(parts))
    return pairs.groupBy("left", "right").agg(F.count("*").alias("together"))


def _filtered_counts(parts: DataFrame, min_pair_count: int, tile: int) -> DataFrame:
    """Compute exact :func:`_pair_counts` using prefix filtering.

    The result includes every pair that reaches ``min_pair_count``, and may include others.
    """
    is_large_basket = F.col("parts") > 1
    postings = parts.filter(is_large_basket).select(
        "invoice", "parts", F.explode("elements").alias("id")
    )
    largest_baskets = top_per_group(
        postings, ["id"], [F.desc("parts"), "invoice"], min_pair_count - 1
    )
    exclusions = Dimension.of(
        largest_baskets.groupBy("id").agg(F.collect_list("invoice").alias("spared"))
    )

    is_excluded = F.array_contains("spared", F.col("invoice")).eqNullSafe(True)
    prefixes = checkpoint(
        exclusions.join_onto(postings, "id", "left").filter(~is_excluded).drop("spared")
    )
    sizes = prefixes.groupBy("invoice").agg(F.count("*").alias("size"))
    pruned_parts = collect_in_parts(prefixes, "invoice", "id", sizes, tile)
    pruned_parts = checkpoint_for_expansion(pruned_parts, F.size("elements") ** 2 / 2)
    pairs = _pair_counts(
        parts.filter(~is_large_basket).unionByName(pruned_parts), is_any_split=True
    )

    # Any uncounted co-occurrences are in baskets from which at least one of the items was excluded.
    for side in ("left", "right"):
        pairs = exclusions.select(**{side: "id", f"{side}_in": "spared"}).join_onto(
            pairs, side, "left"
        )
    uncounted_baskets = F.array_union("left_in", "right_in").alias("unseen")
    pairs = pairs.select("left", "right", "together", uncounted_baskets)
    candidates = checkpoint(
        pairs.filter((F.col("together") >= min_pair_count) | F.isnotnull("unseen"))
    )
    pair_baskets = candidates.select(
        "left", "right", F.explode("unseen").alias("invoice")
    )
    postings_lookup = Dimension.of(postings)
    for side in ("left", "right"):
        pair_baskets = postings_lookup.select("invoice", **{side: "id"}).join_onto(
            pair_baskets, ["invoice", side]
        )
    partial_counts = candidates.drop("unseen").union(
        pair_baskets.select("left", "right", F.lit(1))
    )
    return partial_counts.groupBy("left", "right").agg(
        F.sum("together").alias("together")
    )


def _pairs_within_parts(parts: DataFrame) -> DataFrame:
    exploded = parts.select("elements", F.posexplode("elements").alias("place", "left"))
    return exploded.select(
        "left", F.explode(items_after("elements", "place")).alias("right")
    )


def _pairs_across_parts(parts: DataFrame) -> DataFrame:
    """Pair items across the parts of a split basket, with one independent tile per pair of parts."""

    def replicate_parts(axis: str, other_axis: str, other_indices: Column) -> DataFrame:
        return parts.filter(F.col("parts") > 1).select(
            "invoice",
            F.col("part").alias(axis),
            F.explode(other_indices).alias(other_axis),
            F.col("elements").alias(f"{axis}_ids"),
        )

    row_parts = replicate_parts("row", "column", F.sequence("part", F.col("parts") - 1))
    column_parts = replicate_parts("column", "row", F.sequence(F.lit(0), "part"))
    tiles = row_parts.join(column_parts, ["invoice", "row", "column"]).filter(
        F.col("row") < F.col("column")
    )
    tiles = checkpoint_for_expansion(tiles, F.size("row_ids") * F.size("column_ids"))
    pairs = _cross_pairs(tiles, F.col("row_ids"), F.col("column_ids"))
    return pairs.select(F.least(*pairs.columns), F.greatest(*pairs.columns)).toDF(
        *pairs.columns
    )


def _cross_pairs(tiles: DataFrame, left_ids: Column, right_ids: Column) -> DataFrame:
    exploded = tiles.select(
        F.explode(left_ids).alias("left"), right_ids.alias("rights")
    )
    return exploded.select("left", F.explode("rights").alias("right"))


def overlap_at_least(threshold: float) -> Column:
    """Return whether the Jaccard similarity of two items' baskets is at least ``threshold``."""
    union_size = F.col("left_baskets") + F.col("right_baskets") - F.col("together")
    return ratios.ratio_at_least("together", union_size, threshold)


def product_affinity(
    basket_items: DataFrame, min_pair_count: int = 3, limit: int = 10
) -> DataFrame:
    """Return the top co-purchased products by lift for each product, including low-volume ones."""
    matrix = cooccurrence(basket_items, min_pair_count)
    lift = ratios.lift(
        "together", "left_baskets", "right_baskets", F.lit(matrix.total_baskets)
    )
    edges = symmetrize_edges(matrix.pairs.withColumn("lift", lift), "baskets")
    top_pairs = top_per_group(
        edges, ["left"], [F.desc("lift"), F.desc("together"), "right"], limit
    )
    confidence = (F.col("together") / F.col("left_baskets")).alias("confidence")
    named_pairs = matrix.named(checkpoint(top_pairs), product="left", partner="right")
    return named_pairs.select(
        "product", "position", "partner", "together", confidence, "lift"
    )


def next_order_rules(
    lines: DataFrame,
    min_support: float = 0.002,
    min_transitions: int = 10,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Mine sequential rules from a product in one order to a product in the customer's next order.

    The two products may be the same. A transition is a pair of consecutive orders from one
    customer, sorted by earliest timestamp and then by invoice.
    """
    order_keys = ["customer_id", "invoice"]
    sales = drop_undated(
        drop_nulls(with_account_number(lines), "invoice", "description")
    )
    sales = sales.select(*order_keys, "description", "invoice_date")
    counts = checkpoint(
        sales.groupingSets(
            [order_keys, ["description"]], *order_keys, "description"
        ).count()
    )
    transition_count = F.count("invoice") - F.count_distinct("customer_id")
    min_count_expr = ratios.required_count_column(
        transition_count, min_support, min_transitions
    )
    total_transitions, min_count = counts.agg(transition_count, min_count_expr).first()

    # Prune products with too few lines to form a rule, which bounds the pairs per transition.
    candidates = drop_nulls(counts, "description").filter(F.col("count") >= min_count)
    products = Dimension.of(
        with_ordered_id(candidates.select("description"), ["description"])
    )
    orders = checkpoint(
        products.join_onto(sales, "description", "left")
        .groupBy(*order_keys)
        .agg(F.min("invoice_date").alias("placed"), sorted_set("id").alias("ids"))
    )
    transitions = with_previous(orders, "ids", ["customer_id"], ["placed", "invoice"])
    transitions = (
        drop_nulls(transitions, "previous")
        .repartition(*order_keys)
        .select("previous", "ids")
    )
    transitions = checkpoint_for_expansion(
        transitions, F.size("previous") * F.size("ids").cast("bigint")
    )
    rules = checkpoint(
        _cross_pairs(transitions, F.col("previous"), F.col("ids"))
        .groupBy("left", "right")
        .agg(F.count("*").alias("transitions"))
        .filter(F.col("transitions") >= min_count)
    )
    item_counts = (
        transitions.select(
            F.posexplode(F.array("previous", "ids")).alias("side", "ids")
        )
        .select("side", F.explode("ids").alias("id"))
        .groupBy("id")
        .agg(
            F.count_if(F.col("side") == 0).alias("first"), F.sum("side").alias("second")
        )
    )
    marginal_counts = Dimension.of(products.join_onto(item_counts, "id"))
    antecedents = marginal_counts.select("first", left="id", product="description")
    consequents = marginal_counts.select(
        "second", right="id", next_product="description"
    )
    rules = consequents.join_onto(antecedents.join_onto(rules, "left"), "right")
    counts = ("transitions", "first", "second", F.lit(total_transitions))
    return rules.filter(ratios.lift_at_least(*counts, min_lift)).select(
        "product",
        "next_product",
        "transitions",
        (F.col("transitions") / total_transitions).alias("support"),
        (F.col("transitions") / F.col("first")).alias("confidence"),
        ratios.lift(*counts).alias("lift"),
    )
