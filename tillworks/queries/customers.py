"""Queries for customer metrics, segments and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import cleaning, lifecycle, reports, segmentation, similarity
from tillworks.plans import loading, reporting, segments
from tillworks.queries import inputs
from tillworks.queries.loading import merge_invoice_revisions
from tillworks.session import checkpoint, scratch_folder
from tillworks.sources import exports, tables


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return each customer's RFM metrics, scores and segment from the clean table."""
    output_dir = scratch_folder(spark, "segments")
    loading.clean_table(spark, inputs.path(data_dir), f"{output_dir}/clean")
    return segments.export_segments(
        spark, f"{output_dir}/clean", f"{output_dir}/export"
    ).result


def _write_segments_csv(spark: SparkSession, data_dir: str) -> str:
    return exports.write_csv(
        inputs.segments(spark, data_dir), scratch_folder(spark, "segments")
    )


def read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the segments to CSV and read them back."""
    return exports.read_segments(spark, _write_segments_csv(spark, data_dir))


def segments_in_country(
    spark: SparkSession, data_dir: str, country: str = inputs.COUNTRY
) -> DataFrame:
    """Return the customers in the segment export with purchases in the given country."""
    sales = inputs.sales(spark, data_dir)
    return reporting.segments_in_country(
        spark, sales, _write_segments_csv(spark, data_dir), country
    )


def upsert_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the segment table after invoice revisions and return the change per customer."""
    table_path = scratch_folder(spark, "segments")
    old_segments, revised_lines = inputs.load_concurrently(
        spark, data_dir, inputs.segments, merge_invoice_revisions
    )
    tables.write_table(old_segments, table_path)
    return segments.upsert_segments(
        spark, cleaning.clean(revised_lines), table_path
    ).result


def rfm_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment customers per country, so small markets get their own quantiles."""
    return segmentation.rfm_segments(inputs.sales(spark, data_dir), by=["country"])


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment customers using stored approximate quintile boundaries."""
    bounds_path = scratch_folder(spark, "limits")
    return segments.score_approximately(
        spark, inputs.sales(spark, data_dir), bounds_path
    ).result


def customer_value_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact ranks and cumulative revenue share by descending spend."""
    return segmentation.value_ranks(inputs.metrics(spark, data_dir))


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and share of customers in each segment, per country and overall."""
    segments_df = checkpoint(inputs.segments(spark, data_dir))
    return reports.segment_mix(inputs.sales(spark, data_dir), segments_df)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size, revenue and typical customer metrics."""
    return segmentation.segment_profile(checkpoint(inputs.segments(spark, data_dir)))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return each customer's segment membership periods."""
    history_path = scratch_folder(spark, "history")
    return segments.backfill_history(
        spark, inputs.sales(spark, data_dir), history_path
    ).result


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer and spend migration between segments over the last 90 days."""
    return lifecycle.segment_migration(inputs.sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for cohorts defined by first-purchase month."""
    return lifecycle.cohort_retention(inputs.sales(spark, data_dir))


def reorder_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's regularly purchased products that are overdue for reorder."""
    return lifecycle.reorder_reminders(inputs.sales(spark, data_dir))


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers who buy nearly the same products."""
    return similarity.similar_customers(inputs.sales(spark, data_dir))
