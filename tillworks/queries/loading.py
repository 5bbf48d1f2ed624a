"""Queries that load, clean, audit and correct invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import cleaning, outliers, quality
from tillworks.plans import loading, publishing, refresh, restating
from tillworks.queries import inputs
from tillworks.session import scratch_folder
from tillworks.sources import tables, workbooks


def _run_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    delivery_dir = inputs.write_delivery_folder(spark, data_dir)
    output_dir = scratch_folder(spark, "ingest")
    return loading.ingest(
        spark, delivery_dir, f"{output_dir}/raw", f"{output_dir}/rejected"
    ).result


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both yearly sheets of every delivered workbook and return the raw table."""
    return _run_ingestion(spark, data_dir).drop("extras")


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbooks and return the raw table's row count per file and sheet."""
    return (
        _run_ingestion(spark, data_dir)
        .groupBy("file_name", "sheet")
        .agg(F.count("*").alias("lines"))
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines directly from the readable workbook files without writing a table."""
    delivery_dir = inputs.write_delivery_folder(spark, data_dir)
    return workbooks.read_workbooks(spark, delivery_dir, strict=False).drop("extras")


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's load status, line count, and missing or extra columns."""
    return workbooks.get_workbook_statuses(
        inputs.decoded_workbooks(spark, data_dir)
    ).drop("reason")


def doubled_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks with double-counted sales from overlapping sheets or duplicate deliveries."""
    lines = workbooks.workbook_lines(inputs.decoded_workbooks(spark, data_dir))
    return quality.duplicate_deliveries(
        lines, inputs.table(spark, data_dir, "workbooks")
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh over the workbooks and invoice lines, and return row counts per stage."""
    delivery_dir = inputs.write_delivery_folder(spark, data_dir)
    output_dir = scratch_folder(spark, "refresh")
    return refresh.full_refresh(
        spark, delivery_dir, output_dir, [inputs.path(data_dir)]
    ).result


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of valid sale lines."""
    return loading.clean_table(
        spark, inputs.path(data_dir), scratch_folder(spark, "clean")
    ).result


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sale lines without writing them, parsing all date formats used by branches."""
    return cleaning.clean(
        inputs.table(spark, data_dir), list(quality.OTHER_DATE_FORMATS.values())
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines, invoices and revenue (GBP) that cleaning retains or drops, by reason."""
    quarantine_path = scratch_folder(spark, "quarantine")
    return loading.audit_cleaning(spark, inputs.path(data_dir), quarantine_path).result


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw date string with its parsed timestamp and age."""
    return quality.profile_date_formats(inputs.table(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate sale lines and the excess revenue they add."""
    return quality.duplicate_lines(inputs.sales(spark, data_dir))


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes sold under more than one description."""
    return quality.description_conflicts(inputs.sales(spark, data_dir))


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled product to its original sale."""
    return quality.match_cancellations(inputs.table(spark, data_dir))


def merge_invoice_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest revision of each invoice into the raw table and return the table."""
    raw_path = scratch_folder(spark, "raw")
    tables.write_table(inputs.table(spark, data_dir), raw_path)
    revisions = inputs.table(spark, data_dir, "invoice_revisions")
    return loading.merge_revisions(spark, raw_path, revisions).result


def outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale lines whose quantity or price is an outlier relative to the product median."""
    return outliers.outlier_lines(inputs.sales(spark, data_dir))


def restate_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply invoice revisions to the clean table and return the changes per month."""
    table_path = scratch_folder(spark, "clean")
    lines = inputs.sales(spark, data_dir)
    lines_by_month = cleaning.with_sale_month(lines).hint(
        "rebalance", cleaning.SALE_MONTH
    )
    tables.write_table(lines_by_month, table_path, [cleaning.SALE_MONTH])
    revisions = inputs.table(spark, data_dir, "invoice_revisions")
    return restating.restate_clean_table(spark, table_path, revisions).result


def publish_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and summarise the four outputs before and after applying the invoice revisions."""
    output_dir = scratch_folder(spark, "published")
    paths = [
        f"{output_dir}/{name}" for name in ("clean", "segments", "rules", "countries")
    ]

    def publish_version(version: int, raw_df: DataFrame) -> DataFrame:
        summary = publishing.publish(spark, raw_df, *paths).result
        return summary.select(F.lit(version).alias("edition"), "*")

    initial_summary = publish_version(1, inputs.table(spark, data_dir))
    return initial_summary.union(
        publish_version(2, merge_invoice_revisions(spark, data_dir).drop("revision"))
    )
