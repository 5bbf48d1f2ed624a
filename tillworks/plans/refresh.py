"""The end-to-end nightly pipeline: ingest, clean, segment and mine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillworks.plans.job import JobReport, Source, report
from tillworks.plans.loading import clean_table, ingest
from tillworks.plans.mining import export_rules
from tillworks.plans.segments import export_segments
from tillworks.sources.schemas import STAGE_COUNTS_SCHEMA
from tillworks.sources.tables import create_literal_df, read_table, write_table
from tillworks.sources.workbooks import YEARLY_SHEETS

STAGES = (
    "workbook_lines",
    "raw_lines",
    "clean_lines",
    "customers",
    "itemsets",
    "rules",
)


def full_refresh(
    spark: SparkSession,
    delivery: str,
    output: str,
    other_lines: Sequence[Source] = (),
    sheets: Sequence[str] = YEARLY_SHEETS,
) -> JobReport:
    """Run ingestion, cleaning, segmentation and mining in order, and write each stage's row count.

    Each job reads its upstream table under ``output``, and the first failure aborts the run.
    Outputs are replaced only once fully written, so an interrupted run is safe to retry.
    """
    raw_path, clean_path, counts_path = (
        f"{output}/{name}" for name in ("raw", "clean", "stage_counts")
    )
    # A job's result is its output table, so reusing it avoids listing and opening every file again.
    ingest_report = ingest(
        spark, delivery, raw_path, f"{output}/rejected", sheets, other_lines
    )
    clean_report = clean_table(spark, ingest_report.result, clean_path)
    job_reports = [
        ingest_report,
        clean_report,
        export_segments(spark, clean_report.result, f"{output}/segments"),
        export_rules(spark, clean_report.result, f"{output}/rules", allow_empty=True),
    ]
    metrics = {
        name: value for job in job_reports for name, value in job.figures.items()
    }
    stage_counts = {stage: metrics[stage] for stage in STAGES}
    write_table(
        create_literal_df(spark, list(stage_counts.items()), STAGE_COUNTS_SCHEMA),
        counts_path,
    )
    return report(counts_path, read_table(spark, counts_path), **stage_counts)
