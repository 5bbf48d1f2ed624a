"""Queries over an imported association rule file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import catalogue, rule_audit, rules
from tillworks.operators import recommend as recommending
from tillworks.plans import reporting
from tillworks.queries import inputs
from tillworks.session import scratch_folder
from tillworks.sources import exports


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rule CSV file into typed metrics and item lists."""
    return exports.read_rules(spark, inputs.write_rule_file(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-purchase recommendations per product from the rule file."""
    return recommending.recommend(read_rules(spark, data_dir))


def rule_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the imported rules containing each product as an antecedent or consequent."""
    return recommending.rule_products(inputs.imported_rules(spark, data_dir))


def rules_for_product(
    spark: SparkSession, data_dir: str, product: str = inputs.PRODUCT
) -> DataFrame:
    """Return the rules behind a product's recommendations, one row per recommended item."""
    matching_rules = recommending.rules_for_product(
        inputs.imported_rules(spark, data_dir), product
    )
    exploded = recommending.explode_consequents(matching_rules)
    return exploded.select("antecedent_items", "recommended", *rules.RULE_METRICS)


def rule_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule as a labelled, weighted point for a support vs. confidence plot."""
    return recommending.rule_points(inputs.imported_rules(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the recommendation graph."""
    return catalogue.product_centrality(inputs.imported_rules(spark, data_dir))


def recommend(
    spark: SparkSession, data_dir: str, product: str = inputs.PRODUCT
) -> DataFrame:
    """Return a product's top ten co-purchase recommendations and its matched rule count."""
    rules_df = inputs.imported_rules(spark, data_dir)
    return recommending.with_matched_rules(
        recommending.recommend(rules_df, product), rules_df
    )


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the matched rules and recommendations for each product in the rule file."""
    table_path = scratch_folder(spark, "product-report")
    return reporting.product_report(
        spark, inputs.write_rule_file(spark, data_dir), table_path
    )


def rule_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each imported rule against metrics recomputed from the invoices."""
    rules_df = inputs.imported_rules(spark, data_dir)
    return rule_audit.audit_rules(rules_df, inputs.basket_items(spark, data_dir))
