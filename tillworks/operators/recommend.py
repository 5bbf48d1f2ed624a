"""Product, cart and customer recommendations from association rules.

When several rules recommend the same product, each metric is the maximum across those rules, so
the metrics of one recommendation may come from different rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import money_sum, round_money
from tillworks.functions.numbers import normalize_id
from tillworks.operators.baskets import join_on_containment, filter_to_itemset_items
from tillworks.operators.cleaning import with_account_number, with_customer_key
from tillworks.operators.joins import lookup
from tillworks.operators.ordering import with_rank, top_per_group
from tillworks.operators.rules import RULE_METRICS, SIDES
from tillworks.operators.segmentation import HIBERNATING
from tillworks.session import checkpoint


def rule_products(rules: DataFrame) -> DataFrame:
    """List every product in the rules with its antecedent and consequent rule counts."""
    product = F.col("product")
    return (
        rules.select(*SIDES, F.explode(F.array_union(*SIDES)).alias("product"))
        .groupBy("product")
        .agg(
            F.count_if(F.array_contains("antecedent_items", product)).alias(
                "antecedent_rules"
            ),
            F.count_if(F.array_contains("consequent_items", product)).alias(
                "consequent_rules"
            ),
        )
        .orderBy("product")
    )


def rule_points(rules: DataFrame) -> DataFrame:
    """Build chart data from text-format rules: a ``label``, metrics and a lift-based ``weight``."""
    sides = [F.coalesce(side, F.lit("")) for side in ("antecedents", "consequents")]
    weight = (3 * F.greatest("lift", F.lit(0.0))).alias("weight")
    return rules.select(
        F.concat_ws(" -> ", *sides).alias("label"), *RULE_METRICS, weight
    )


def rules_for_product(rules: DataFrame, product: str) -> DataFrame:
    """Return the rules where any antecedent item exactly matches the product."""
    return rules.filter(F.array_contains("antecedent_items", product))


def explode_consequents(rules: DataFrame) -> DataFrame:
    """Return one row per rule and consequent item, with the item in ``recommended``."""
    return rules.withColumn("recommended", F.explode("consequent_items"))


def best_rule_metrics(exploded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the maximum support, confidence and lift per recommended product, ignoring nulls."""
    aggs = [
        F.max(name).alias(f"best_{name}")
        for name in RULE_METRICS
        if name in exploded.columns
    ]
    return exploded.groupBy(*by, "recommended").agg(*aggs)


def top_recommendations(
    metrics: DataFrame, limit: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top rows of :func:`best_rule_metrics` by lift, then confidence, then name."""
    order = [F.desc("best_lift"), F.desc("best_confidence"), "recommended"]
    value_cols = [name for name in metrics.columns if name not in by]
    return top_per_group(metrics, by, order, limit).select(*by, "position", *value_cols)


def _product_links(rules: DataFrame) -> DataFrame:
    return explode_consequents(
        rules.withColumn("product", F.explode("antecedent_items"))
    )


def recommend(
    rules: DataFrame, product: str | None = None, limit: int = 10
) -> DataFrame:
    """Recommend items frequently bought with ``product``, or with each product if ``None``."""
    if product is None:
        pairs = _product_links(rules)
    else:
        matched_rules = rules_for_product(rules, product).withColumn(
            "product", F.lit(product)
        )
        pairs = explode_consequents(matched_rules)
    return top_recommendations(
        best_rule_metrics(pairs, ["product"]), limit, ["product"]
    )


def with_matched_rules(recommendations: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``matched_rules``, the number of rules with the row's ``product`` as an antecedent."""
    antecedents = rules.select(
        F.explode(F.array_distinct("antecedent_items")).alias("product")
    )
    rule_counts = antecedents.groupBy("product").agg(
        F.count("*").alias("matched_rules")
    )
    return recommendations.join(rule_counts, "product")


def product_report(rules: DataFrame, limit: int = 10) -> DataFrame:
    """List every product in the rules, numbered in name order, with its matched rule count.

    ``recommendations`` lists the product's rows from :func:`recommend` in order, and may be empty.
    """
    entry = F.struct("recommended", *(f"best_{name}" for name in RULE_METRICS)).alias(
        "entry"
    )
    ranked = F.sort_array(F.collect_list(F.struct("position", entry)))["entry"]
    recommendations = (
        recommend(rules, limit=limit).groupBy("product").agg(ranked.alias("listed"))
    )
    return (
        with_rank(rule_products(rules), ["product"])
        .join(recommendations, "product", "left")
        .select(
            "product",
            F.col("rank").alias("list_position"),
            F.col("antecedent_rules").alias("matched_rules"),
            F.coalesce("listed", F.array()).alias("recommendations"),
        )
    )


def _top_unowned_recommendations(
    candidates: DataFrame, group_col: str, limit: int
) -> DataFrame:
    unowned = candidates.filter(~F.array_contains("held", F.col("recommended")))
    return top_recommendations(
        best_rule_metrics(unowned, [group_col]), limit, [group_col]
    )


def cart_recommendations(
    carts: DataFrame, rules: DataFrame, limit: int = 10
) -> DataFrame:
    """Recommend products to add to each cart, using rules whose antecedents are all in the cart."""
    items = carts.select(
        "cart_id", F.array_distinct(F.array_compact("products")).alias("held")
    )
    rule_metrics = rules.select(*SIDES, "confidence", "lift")
    matched_rules = join_on_containment(items, rule_metrics, "held", "antecedent_items")
    return _top_unowned_recommendations(
        explode_consequents(matched_rules), "cart_id", limit
    )


def cart_offers(carts: DataFrame, rules: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row per cart with its customer segment and top offer; either may be null."""
    offers = cart_recommendations(carts, rules, limit=1).select(
        "cart_id",
        F.col("recommended").alias("offer"),
        F.col("best_confidence").alias("offer_confidence"),
        F.col("best_lift").alias("offer_lift"),
    )
    customers = carts.select(
        "cart_id", normalize_id("customer_id").alias("customer_id")
    )
    segmented = lookup(
        customers, segments.select("customer_id", "segment"), "customer_id", "left"
    )
    return segmented.select("cart_id", "segment").join(offers, "cart_id", "left")


def owned_items(lines: DataFrame, itemsets: DataFrame, *columns: str) -> DataFrame:
    """Collect each customer's purchased items into ``held``, limited to items in ``itemsets``."""
    purchases = with_account_number(lines).select(
        "customer_id", F.col("description").alias("item")
    )
    by_customer = filter_to_itemset_items(purchases, itemsets, *columns).groupBy(
        "customer_id"
    )
    return with_customer_key(by_customer.agg(F.collect_set("item").alias("held")))


def cross_sell(lines: DataFrame, rules: DataFrame, limit: int = 10) -> DataFrame:
    """Recommend products each customer never bought, using rules with an antecedent they bought."""
    pairs = (
        _product_links(rules)
        .groupBy("product", "recommended")
        .agg(F.max("confidence").alias("confidence"), F.max("lift").alias("lift"))
    )
    purchased = owned_items(lines, rules, *SIDES).withColumn(
        "product", F.explode("held")
    )
    return _top_unowned_recommendations(
        lookup(purchased, pairs, "product"), "customer_id", limit
    )


def favourite_products(lines: DataFrame) -> DataFrame:
    """Return each customer's highest-spend product description, breaking ties by name."""
    spend = (
        with_customer_key(lines)
        .filter(F.col("description").isNotNull())
        .groupBy("customer_id", "description")
        .agg(round_money(money_sum()).alias("spend"))
    )
    favourites = top_per_group(
        spend, ["customer_id"], [F.desc("spend"), "description"], 1
    )
    return favourites.select("customer_id", F.col("description").alias("favourite"))


def winback_offers(
    lines: DataFrame, segments: DataFrame, rules: DataFrame
) -> DataFrame:
    """Rank hibernating customers by descending spend, adding a favourite product and an offer."""
    lapsed = checkpoint(segments.filter(F.col("segment") == HIBERNATING))
    purchases = with_customer_key(lines).select(
        "customer_id", "description", "total_revenue"
    )
    history = checkpoint(
        lookup(purchases, lapsed.select("customer_id"), "customer_id", "left_semi")
    )
    offers = cross_sell(history, rules, limit=1).select(
        "customer_id",
        F.col("recommended").alias("offer"),
        F.col("best_lift").alias("offer_lift"),
    )
    return (
        with_rank(lapsed, [F.desc("monetary"), "customer_id"])
        .select(
            "customer_id", F.col("rank").alias("priority"), "recency_days", "monetary"
        )
        .join(favourite_products(history), "customer_id", "left")
        .join(offers, "customer_id", "left")
    )
