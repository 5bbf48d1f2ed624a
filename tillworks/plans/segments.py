"""Jobs that score customers and write their segments."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import HIGH_SCORE, QUANTILES
from tillworks.operators import lifecycle, quantiles, segmentation
from tillworks.plans.job import JobReport, Source, load, report
from tillworks.session import checkpoint, checkpoint_observed
from tillworks.sources import schemas
from tillworks.sources.exports import write_csv
from tillworks.sources.tables import read_table, upsert_table, write_table


def export_segments(
    spark: SparkSession,
    clean: Source,
    export: str,
    quantile_count: int = QUANTILES,
    threshold: int = HIGH_SCORE,
) -> JobReport:
    """Score and segment every customer, and overwrite the segment CSV export."""
    segments_df = segmentation.rfm_segments(
        load(spark, clean), quantile_count, threshold
    )
    sorted_df, metrics = checkpoint_observed(
        segmentation.order_segments(segments_df), customers=F.count("*")
    )
    return report(write_csv(sorted_df, export), sorted_df, **metrics)


def upsert_segments(spark: SparkSession, clean: Source, segments: str) -> JobReport:
    """Merge only the changed customers into the segment table.

    All customers are re-ranked, because one corrected invoice can shift the quantile boundaries.
    The result contains each customer's change type. The table is created if it does not exist.
    """
    old_segments = load(spark, segments, schemas.SEGMENTS)
    new_segments = segmentation.rfm_segments(load(spark, clean))
    changes = checkpoint(segmentation.segment_changes(old_segments, new_segments))
    changed_rows = changes.filter(F.col("change") != "unchanged").select(
        *segmentation.SEGMENT_COLUMNS
    )
    upserts = changed_rows.filter(F.col("segment").isNotNull())
    upsert_table(upserts, segments, ["customer_id"], removed=changed_rows)
    return report(
        segments, changes, **dict(changes.groupBy("change").count().collect())
    )


def backfill_history(spark: SparkSession, clean: Source, history: str) -> JobReport:
    """Score every historical month and overwrite the customer segment history table."""
    write_table(lifecycle.segment_history(load(spark, clean)), history)
    history_df = read_table(spark, history)
    return report(history, history_df, periods=history_df.count())


def score_approximately(spark: SparkSession, clean: Source, limits: str) -> JobReport:
    """Write approximate RFM quintile boundaries and score customers against them."""
    metrics = segmentation.rfm_metrics(load(spark, clean))
    write_table(
        quantiles.approximate_quantile_bounds(metrics, segmentation.MEASURES), limits
    )
    return report(
        limits, segmentation.score_against_bounds(metrics, read_table(spark, limits))
    )
