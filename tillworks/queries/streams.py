"""Queries that run a streaming job over the data directory and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.queries import inputs
from tillworks.session import scratch_folder
from tillworks.sources.schemas import WORKBOOK_LINES
from tillworks.sources.tables import read_table, write_table
from tillworks.streaming import customers, loading, rules, sales
from tillworks.streaming.runner import Pace, limit_listing_parallelism


def stream_ingest_workbooks(
    spark: SparkSession, data_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Ingest all workbooks from the delivery folder and return the raw table."""
    source = inputs.write_delivery_folder(spark, data_dir)
    root = scratch_folder(spark, "ingest")
    sink = f"{root}/raw"
    quarantine = f"{root}/rejected"
    with limit_listing_parallelism(spark):
        loading.watch_deliveries(
            spark, source, sink, quarantine, pace=pace
        ).awaitTermination()
    return read_table(spark, sink, WORKBOOK_LINES, missing_ok=True).drop("extras")


def stream_clean_lines(
    spark: SparkSession, data_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Build the clean table from streamed lines, flagging late arrivals."""
    sink = scratch_folder(spark, "clean")
    loading.clean_arrivals(spark, inputs.path(data_dir), sink, pace).awaitTermination()
    return read_table(spark, sink)


def stream_daily_kpis(
    spark: SparkSession, data_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Return KPIs per day and country, updated incrementally from streamed lines."""
    sink = scratch_folder(spark, "days")
    sales.track_daily_kpis(spark, inputs.path(data_dir), sink, pace).awaitTermination()
    return read_table(spark, sink)


def stream_top_products(
    spark: SparkSession, data_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Return the ten best-selling products per country as of the last micro-batch."""
    sink = scratch_folder(spark, "leaders")
    sales.track_top_products(
        spark, inputs.path(data_dir), sink, pace=pace
    ).awaitTermination()
    return read_table(spark, sink)


def stream_rfm_segments(
    spark: SparkSession, data_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Return RFM scores and segments from incrementally updated customer metrics."""
    sink = scratch_folder(spark, "measures")
    customers.track_measures(
        spark, inputs.path(data_dir), sink, pace
    ).awaitTermination()
    return customers.current_segments(spark, sink)


def stream_lapse_alerts(
    spark: SparkSession, data_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Return customer activity sessions, flagging those followed by over 90 days of inactivity."""
    root = scratch_folder(spark, "spells")
    customers.track_spells(
        spark, inputs.path(data_dir), root, pace=pace
    ).awaitTermination()
    return customers.current_spells(spark, root)


def stream_rule_monitor(
    spark: SparkSession, data_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Return each mined rule's monthly confidence over baskets built from streamed lines."""
    root = scratch_folder(spark, "monitor")
    rules_dir = scratch_folder(spark, "rules")
    write_table(inputs.mined_rules(spark, data_dir), rules_dir)
    rules.monitor_rules(
        spark, inputs.path(data_dir), rules_dir, root, pace=pace
    ).awaitTermination()
    return read_table(spark, f"{root}/confidence")


def stream_cart_offers(
    spark: SparkSession, data_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Return the best add-on product and the customer segment for each streamed cart."""
    root = scratch_folder(spark, "offers")
    rules_dir, segments_dir, sink = (
        f"{root}/{name}" for name in ("rules", "segments", "offers")
    )
    model_dfs = inputs.load_concurrently(
        spark, data_dir, inputs.mined_rules, inputs.segments
    )
    for model_df, path in zip(model_dfs, (rules_dir, segments_dir)):
        write_table(model_df, path)
    source = inputs.path(data_dir, "open_carts")
    rules.offer_on_carts(
        spark, source, rules_dir, segments_dir, sink, pace
    ).awaitTermination()
    return read_table(spark, sink)
