"""Queries for recommendations, targeted offers and product relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import bundles, catalogue, cooccurrence, premium, recommend
from tillworks.plans import mining
from tillworks.queries import inputs
from tillworks.session import scratch_folder


def recommend_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return co-purchase recommendations per product, keeping product names intact."""
    table_path = scratch_folder(spark, "recommendations")
    return mining.store_recommendations(
        spark, inputs.sales(spark, data_dir), table_path
    ).result


def cart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products for each open cart."""
    carts = inputs.table(spark, data_dir, "open_carts")
    return recommend.cart_recommendations(carts, inputs.mined_rules(spark, data_dir))


def customer_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products that each customer has not purchased before."""
    return recommend.cross_sell(
        inputs.sales(spark, data_dir), inputs.mined_rules(spark, data_dir)
    )


def winback_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hibernating customers by value, each with a favourite product and an offer."""
    segments, rules = inputs.load_concurrently(
        spark, data_dir, inputs.segments, inputs.mined_rules
    )
    return recommend.winback_offers(inputs.sales(spark, data_dir), segments, rules)


def bundle_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each frequent itemset's revenue from purchases of the complete bundle."""
    itemsets = inputs.frequent_sets(spark, data_dir)
    return bundles.bundle_revenue(inputs.sales(spark, data_dir), itemsets)


def champion_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report existing and prospective buyers of each complete bundle in the champions segment."""
    segments, itemsets = inputs.load_concurrently(
        spark, data_dir, inputs.segments, inputs.frequent_sets
    )
    return bundles.bundle_audience(inputs.sales(spark, data_dir), itemsets, segments)


def complete_the_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who have purchased all but one product in a frequent itemset."""
    itemsets = inputs.frequent_sets(spark, data_dir)
    return bundles.bundle_completion_candidates(inputs.sales(spark, data_dir), itemsets)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most strongly associated products for each product."""
    return cooccurrence.product_affinity(inputs.basket_items(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families linked directly or transitively by co-purchases."""
    return catalogue.product_families(inputs.basket_items(spark, data_dir))


def product_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve stock codes with shared descriptions to a single product."""
    return catalogue.resolve_product_identity(inputs.sales(spark, data_dir))


def premium_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top bundles by revenue from complete purchases, including low-support bundles."""
    return premium.premium_bundles(inputs.sales(spark, data_dir))
