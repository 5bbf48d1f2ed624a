"""Reports over the stored outputs. A missing input gives an empty report rather than an error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import MIN_CONFIDENCE, MIN_LIFT, MIN_SUPPORT
from tillworks.operators import (
    baskets,
    outliers,
    premium,
    recommend,
    reports,
    rule_audit,
    sketches,
)
from tillworks.plans.job import JobReport, Source, load, logger, report
from tillworks.session import checkpoint_observed
from tillworks.sources.exports import read_rules, read_segments
from tillworks.sources.schemas import CLEAN_LINES
from tillworks.sources.tables import read_table, write_table


def country_report(
    spark: SparkSession, clean: Source, segments: str, limit: int = 10
) -> DataFrame:
    """Report KPIs, customers per segment and top products for each country and overall."""
    lines = load(spark, clean, CLEAN_LINES)
    return reports.country_report(lines, read_segments(spark, segments), limit)


def list_countries(spark: SparkSession, clean: Source) -> DataFrame:
    """List the countries available for reporting."""
    return reports.list_countries(load(spark, clean, CLEAN_LINES))


def sales_kpis(
    spark: SparkSession, clean: Source, country: str | None = None
) -> DataFrame:
    """Return revenue, customer count and average order value, optionally filtered by country."""
    return reports.format_kpis(
        reports.sales_kpis(load(spark, clean, CLEAN_LINES), country)
    )


def top_products(
    spark: SparkSession, clean: Source, country: str | None = None, limit: int = 10
) -> DataFrame:
    """List the top products by revenue, optionally filtered by country."""
    return reports.top_products(load(spark, clean, CLEAN_LINES), country, limit)


def segments_in_country(
    spark: SparkSession, clean: Source, segments: str, country: str | None = None
) -> DataFrame:
    """List the customers in the segment export, optionally filtered by country of purchase."""
    lines = load(spark, clean, CLEAN_LINES)
    return reports.segments_in_country(read_segments(spark, segments), lines, country)


def segment_mix(
    spark: SparkSession, clean: Source, segments: str, country: str | None = None
) -> DataFrame:
    """Return the customer count and share per segment, optionally filtered by country."""
    counts = reports.segment_counts(
        segments_in_country(spark, clean, segments, country)
    )
    return reports.segment_share(counts).orderBy(F.desc("share"), "segment")


def rule_products(spark: SparkSession, rules: str) -> DataFrame:
    """List the products in a rule CSV file with the number of rules matching each."""
    return recommend.rule_products(read_rules(spark, rules))


def recommend_products(
    spark: SparkSession, rules: str, product: str | None = None, limit: int = 10
) -> DataFrame:
    """List co-purchase recommendations from a rule CSV file for one product or all products."""
    rules_df = read_rules(spark, rules)
    recommendations = recommend.with_matched_rules(
        recommend.recommend(rules_df, product, limit), rules_df
    )
    return recommendations.orderBy("product", "position")


def product_report(
    spark: SparkSession,
    rules: str,
    table: str,
    product: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Write every product's matched rules and recommendations, and return one product or all."""
    rules_df, metrics = checkpoint_observed(
        read_rules(spark, rules), rules=F.count("*")
    )
    if not metrics["rules"]:
        logger.warning("No rules at %s; the product report is empty", rules)
    write_table(recommend.product_report(rules_df, limit), table)
    report_df = read_table(spark, table).orderBy("list_position")
    return (
        report_df if product is None else report_df.filter(F.col("product") == product)
    )


def audit_rules(
    spark: SparkSession,
    rules: str,
    clean: Source,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Validate each rule in a CSV file against metrics recomputed from the invoices."""
    rules_df = read_rules(spark, rules)
    basket_items = baskets.basket_lines(load(spark, clean, CLEAN_LINES))
    return rule_audit.audit_rules(
        rules_df, basket_items, min_support, min_lift, min_confidence
    )


def outlier_lines(
    spark: SparkSession,
    clean: Source,
    quantity_factor: int = 100,
    price_factor: int = 10,
) -> DataFrame:
    """List the lines whose quantity or price is an outlier relative to the product median."""
    return outliers.outlier_lines(
        load(spark, clean, CLEAN_LINES), quantity_factor, price_factor
    )


def premium_bundles(
    spark: SparkSession, clean: Source, min_share: float = 0.005, min_baskets: int = 10
) -> DataFrame:
    """List the bundles with the highest revenue from purchases of the complete bundle."""
    bundles = premium.premium_bundles(
        load(spark, clean, CLEAN_LINES), min_share, min_baskets
    )
    return bundles.orderBy(F.desc("bundle_revenue"), "items")


def rule_points(spark: SparkSession, rules: str) -> DataFrame:
    """Return data for a support vs. confidence plot from a rule CSV file."""
    return recommend.rule_points(read_rules(spark, rules))


def summarise_sales(spark: SparkSession, clean: Source, summaries: str) -> JobReport:
    """Write compact pre-aggregates by month and country, and compute all roll-ups from them."""
    write_table(sketches.kpi_summaries(load(spark, clean)), summaries)
    return report(summaries, sketches.roll_up_kpis(read_table(spark, summaries)))
