"""Revenue and target customers for bundles, which are frequent itemsets of two or more products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.itemsets import sorted_set
from tillworks.functions.money import money_sum
from tillworks.operators.baskets import (
    nullify_other_items,
    join_on_containment,
    filter_to_itemset_items,
)
from tillworks.operators.cleaning import with_account_number
from tillworks.operators.columns import drop_nulls
from tillworks.operators.itemsets import with_maximal
from tillworks.operators.joins import lookup
from tillworks.operators.recommend import owned_items
from tillworks.operators.rules import SIDES, association_rules, filter_rules
from tillworks.operators.segmentation import CHAMPIONS
from tillworks.session import checkpoint


def _bundles(itemsets: DataFrame) -> DataFrame:
    return itemsets.filter(F.size("items") > 1).select("items")


def bundle_revenue(lines: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Sum bundle revenue and total invoice revenue over the invoices containing each full bundle.

    A line counts towards every complete bundle it belongs to, so the rows are not additive.
    """
    bundles = _bundles(itemsets)
    item = F.col("description").alias("item")
    sales = drop_nulls(lines, "invoice").select("invoice", item, "total_revenue")
    # Aggregate all non-bundle items under a null item to bound the number of rows per invoice.
    item_revenue = (
        nullify_other_items(sales, bundles, "items")
        .groupBy("invoice", "item")
        .agg(money_sum().alias("revenue"))
    )
    entry = F.when(F.col("item").isNotNull(), F.struct("item", "revenue"))
    invoices = item_revenue.groupBy("invoice").agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("earned"),
        money_sum("revenue").alias("revenue"),
    )
    revenue_map = F.col("earned")
    bundle_total = F.aggregate(
        "items", F.lit(0.0), lambda acc, name: acc + revenue_map[name]
    )
    return (
        join_on_containment(
            invoices.withColumn("held", F.map_keys("earned")), bundles, "held", "items"
        )
        .groupBy("items")
        .agg(
            F.count("*").alias("baskets"),
            money_sum(bundle_total).alias("bundle_revenue"),
            money_sum("revenue").alias("invoice_revenue"),
        )
        .withColumn("revenue_per_basket", F.col("bundle_revenue") / F.col("baskets"))
    )


def bundle_audience(
    lines: DataFrame, itemsets: DataFrame, segments: DataFrame, segment: str = CHAMPIONS
) -> DataFrame:
    """Count the segment's ``buyers`` and ``prospects`` per bundle, and sum the prospects' spend.

    Buyers purchased the full bundle on a single invoice. Prospects did not, but have purchased at
    least one of its items.
    """
    bundles = _bundles(itemsets)
    members = with_account_number(segments.filter(F.col("segment") == segment))
    purchases = with_account_number(lines).select(
        "customer_id", "invoice", F.col("description").alias("item")
    )
    orders = (
        filter_to_itemset_items(purchases, bundles, "items")
        .groupBy("customer_id", "invoice")
        .agg(sorted_set("item").alias("held"))
    )
    orders = checkpoint(
        lookup(orders, members.select("customer_id", "monetary"), "customer_id")
    )
    group_keys = ["items", "customer_id", "monetary"]
    full_matches = join_on_containment(
        orders.filter(F.col("invoice").isNotNull()), bundles, "held", "items"
    )
    customer_items = orders.select(
        "customer_id", "monetary", F.explode("held").alias("item")
    ).distinct()
    partial_matches = lookup(
        customer_items, bundles.withColumn("item", F.explode("items")), "item"
    )
    customer_bundles = (
        full_matches.select(*group_keys, F.lit(True).alias("bought"))
        .unionByName(partial_matches.select(*group_keys, F.lit(False).alias("bought")))
        .groupBy(*group_keys)
        .agg(F.bool_or("bought").alias("bought"))
    )
    is_prospect = ~F.col("bought")
    prospect_spend = money_sum(F.when(is_prospect, F.col("monetary")))
    return (
        customer_bundles.unionByName(bundles, allowMissingColumns=True)
        .groupBy("items")
        .agg(
            F.count_if("bought").alias("buyers"),
            F.count_if(is_prospect).alias("prospects"),
            prospect_spend.alias("prospect_monetary"),
        )
    )


def bundle_completion_candidates(
    lines: DataFrame, itemsets: DataFrame, min_items: int = 3
) -> DataFrame:
    """Find customers missing exactly one item of a maximal itemset whose other items predict it.

    ``confidence`` and ``lift`` describe the rule from the purchased items to the missing item.
    """
    maximal_itemsets = with_maximal(itemsets).filter(
        F.col("maximal") & (F.size("items") >= min_items)
    )
    completion_rules = checkpoint(
        filter_rules(association_rules(itemsets), min_confidence=0)
        .filter(F.size("consequent_items") == 1)
        .select(
            F.sort_array(F.concat(*SIDES)).alias("items"),
            "antecedent_items",
            F.get("consequent_items", 0).alias("missing_item"),
            "confidence",
            "lift",
        )
        .join(maximal_itemsets, "items", "left_semi")
    )
    customer_items = owned_items(lines, completion_rules, "items")
    return (
        join_on_containment(
            customer_items, completion_rules, "held", "antecedent_items"
        )
        .filter(~F.array_contains("held", F.col("missing_item")))
        .select("customer_id", "items", "missing_item", "confidence", "lift")
    )
