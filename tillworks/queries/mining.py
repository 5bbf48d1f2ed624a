"""Queries for baskets, frequent itemsets and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import cooccurrence, itemsets, rules
from tillworks.plans import loading, mining, quarterly
from tillworks.queries import inputs
from tillworks.session import scratch_folder


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the strong product association rules mined from the clean table."""
    output_dir = scratch_folder(spark, "rules")
    loading.clean_table(spark, inputs.path(data_dir), f"{output_dir}/clean")
    return mining.export_rules(
        spark, f"{output_dir}/clean", f"{output_dir}/export"
    ).result


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the set of products on each invoice."""
    table_path = scratch_folder(spark, "baskets")
    return mining.store_baskets(spark, inputs.sales(spark, data_dir), table_path).result


def encode_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the baskets as a sparse matrix over a stored vocabulary."""
    output_dir = scratch_folder(spark, "matrix")
    sales = inputs.sales(spark, data_dir)
    return mining.store_matrix(
        spark, sales, f"{output_dir}/matrix", f"{output_dir}/vocabulary"
    ).result


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itemsets with at least 2% support, flagging the maximal ones."""
    return itemsets.with_maximal(inputs.frequent_sets(spark, data_dir)).drop(
        "total_baskets"
    )


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent itemsets from a sample, with support within 0.5 percentage points."""
    return itemsets.sampled_itemsets(inputs.basket_items(spark, data_dir))


def incremental_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets as of the end of each load quarter."""
    output_dir = scratch_folder(spark, "itemsets")
    return quarterly.update_itemsets(
        spark, inputs.table(spark, data_dir), output_dir
    ).result


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate rules, flagging those that meet the default thresholds."""
    return rules.association_rules(inputs.frequent_sets(spark, data_dir)).select(
        *rules.SIDES,
        (F.col("antecedent_baskets") / F.col("total_baskets")).alias(
            "antecedent_support"
        ),
        (F.col("consequent_baskets") / F.col("total_baskets")).alias(
            "consequent_support"
        ),
        "support",
        "confidence",
        "lift",
        rules.is_strong().alias("kept"),
    )


def stockcode_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules between stock codes, requiring at least 0.2% support and 20 baskets."""
    sales = inputs.sales(spark, data_dir)
    rules_df = rules.basket_rules(
        sales, item="stockcode", min_support=0.002, min_baskets=20
    )
    return rules_df.select(*rules.RULE_COLUMNS)


def rules_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules per country from itemsets in at least 10 of that country's baskets."""
    rules_df = rules.basket_rules(
        inputs.sales(spark, data_dir), min_baskets=10, by=["country"]
    )
    return rules_df.select(
        "country", *rules.SIDES, "baskets", "support", "confidence", "lift"
    )


def rules_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules per segment, flagging those that also appear in the overall rules."""
    segments, overall_rules = inputs.load_concurrently(
        spark, data_dir, inputs.segments, inputs.mined_rules
    )
    return rules.rules_by_segment(
        inputs.sales(spark, data_dir), segments, overall_rules
    )


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets, rules and products for twelve support and confidence threshold pairs."""
    return rules.threshold_sweep(inputs.basket_items(spark, data_dir))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from the earlier year and evaluate them on the latest year."""
    return rules.backtest(inputs.sales(spark, data_dir))


def prune_redundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rules whose confidence is at least five percentage points above every simpler rule's."""
    return rules.prune_redundant(inputs.mined_rules(spark, data_dir))


def next_order_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential rules from a product in one order to one in the customer's next order."""
    return cooccurrence.next_order_rules(inputs.sales(spark, data_dir))
