"""Streaming jobs that ingest new files into the raw and clean tables with exactly-once semantics."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.dates import days_interval
from tillworks.session import checkpoint
from tillworks.sources import files, workbooks
from tillworks.sources.commits import is_committed
from tillworks.sources.tables import append_table
from tillworks.streaming.runner import Pace, read_file_stream, read_sales_stream, start


def watch_deliveries(
    spark: SparkSession,
    delivery: str,
    raw: str,
    rejected: str,
    sheets: Sequence[str] = workbooks.YEARLY_SHEETS,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append the lines of each new workbook to the raw table, or record the file as rejected.

    Files are identified by name, so the same content under a new name is loaded again. Files that
    Spark's file source skips are loaded individually. Finding them requires a full directory
    listing, so it runs at startup and is repeated per batch only if a trigger interval is set.
    """

    def load_files(files_df: DataFrame, label: str) -> None:
        decoded_df = checkpoint(workbooks.decode_workbooks(files_df, sheets))
        append_table(workbooks.get_rejected_workbooks(decoded_df), rejected, label)
        append_table(workbooks.workbook_lines(decoded_df), raw, label)

    def load_skipped_files() -> None:
        for entry in workbooks.overlooked_entries(spark, delivery):
            file_key = f"{files.full_uri(spark, raw)}\n{entry.name}"
            label = f"file-{hashlib.sha256(file_key.encode()).hexdigest()}"
            if not is_committed(spark, raw, label):
                load_files(workbooks.read_listed_files(spark, delivery, [entry]), label)

    def load_batch(batch_df: DataFrame, label: str) -> None:
        # Repartition to avoid skew and small files: the scan packs the largest inputs into one
        # of many tasks, and each task writes its own output file.
        load_files(
            batch_df.repartition(spark.sparkContext.defaultParallelism, "file_name"),
            label,
        )
        if pace.interval:
            load_skipped_files()

    stream_df = read_file_stream(
        spark, delivery, workbooks.FILE_SCHEMA, pace, "binaryFile"
    )
    load_skipped_files()
    return start(workbooks.select_name_and_content(stream_df), raw, load_batch, pace)


def clean_arrivals(
    spark: SparkSession, arrivals: str, clean: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Clean incoming lines and append them to the clean table, flagging those over a day late."""
    is_late = F.col("loaded_at") > F.col("invoice_date") + days_interval(1)
    sales_df = read_sales_stream(spark, arrivals, pace).withColumn(
        "arrived_late", is_late
    )
    return start(
        sales_df, clean, lambda df, label: append_table(df, clean, label), pace
    )
