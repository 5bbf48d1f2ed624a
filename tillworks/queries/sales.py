"""Queries for revenue by country, month and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import quality, reports
from tillworks.plans import loading, reporting, segments
from tillworks.queries import inputs
from tillworks.session import scratch_folder


def country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-country and overall report from the clean table and segment export."""
    output_dir = scratch_folder(spark, "report")
    clean_path = f"{output_dir}/clean"
    export_path = f"{output_dir}/segments"
    loading.clean_table(spark, inputs.path(data_dir), clean_path)
    segments.export_segments(spark, clean_path, export_path)
    return reporting.country_report(spark, clean_path, export_path)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric and formatted revenue, customers and order value per country and overall."""
    return reports.format_kpis(reports.kpis_by_country(inputs.sales(spark, data_dir)))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs by month and country, with prior-month and prior-year revenue."""
    return reports.monthly_kpis(inputs.sales(spark, data_dir))


def approx_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and approximate customer and order counts for every month/country roll-up."""
    summaries_path = scratch_folder(spark, "summaries")
    return reporting.summarise_sales(
        spark, inputs.sales(spark, data_dir), summaries_path
    ).result


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with cumulative revenue share."""
    return reports.ranked_catalogue(inputs.sales(spark, data_dir))


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue net of cancellations and its unit return rate."""
    return quality.product_returns(inputs.table(spark, data_dir))


def top_products(
    spark: SparkSession, data_dir: str, country: str = inputs.COUNTRY
) -> DataFrame:
    """Return the top ten products by revenue in the given country."""
    return reporting.top_products(spark, inputs.sales(spark, data_dir), country)


def top_products_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each segment."""
    segments_df = inputs.segments(spark, data_dir)
    return reports.top_products_by_segment(inputs.sales(spark, data_dir), segments_df)
