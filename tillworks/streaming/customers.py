"""Streaming jobs that maintain per-customer metrics and activity sessions.

Scores and lapse flags depend on the latest sale across all customers, so one batch could change
every row. The tables store only values computed from each customer's own invoice lines; the rest is
derived at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.defaults import LAPSE_DAYS
from tillworks.functions.money import money_sum
from tillworks.operators import lifecycle
from tillworks.operators.segmentation import (
    dated_sales,
    measures_from_totals,
    score_customers,
)
from tillworks.session import checkpoint
from tillworks.sources.tables import (
    append_table,
    read_rows_by_keys,
    read_table,
    upsert_table,
)
from tillworks.streaming.runner import Pace, read_sales_stream, start
from tillworks.streaming.tallies import AggregationSpec


def track_measures(
    spark: SparkSession, arrivals: str, table: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain a table of each customer's last purchase date, invoice count and total spend."""
    agg_spec = AggregationSpec(
        key=["customer_id"],
        totals={"last_purchase": F.max("invoice_date"), "spend": money_sum()},
        distinct={"frequency": "invoice"},
    )

    def upsert_customers(batch_df: DataFrame, label: str) -> None:
        upsert_table(
            agg_spec.changed_rows(batch_df, table), table, agg_spec.key, label=label
        )

    updates_df = agg_spec.updates(dated_sales(read_sales_stream(spark, arrivals, pace)))
    return start(updates_df, table, upsert_customers, pace, "update")


def current_segments(spark: SparkSession, table: str) -> DataFrame:
    """Score and segment all customers from the stored metrics."""
    return score_customers(measures_from_totals(read_table(spark, table)))


def track_spells(
    spark: SparkSession,
    arrivals: str,
    store: str,
    silence_days: int = LAPSE_DAYS,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain a table of each customer's activity sessions, split by long inactivity gaps.

    Each batch replaces the sessions of the affected customers, so late data can merge two sessions.
    """
    activity_table = f"{store}/activity"

    def update_sessions(batch_df: DataFrame, label: str) -> None:
        new_df = checkpoint(lifecycle.purchase_activity(batch_df, silence_days))
        existing_df = read_rows_by_keys(
            activity_table, new_df.select("customer_id"), new_df.schema
        )
        sessions_df = lifecycle.sessionize_activity(
            new_df.unionByName(existing_df), silence_days
        )
        upsert_table(sessions_df, f"{store}/spells", ["customer_id"], label=label)
        append_table(new_df, activity_table, label)

    return start(read_sales_stream(spark, arrivals, pace), store, update_sessions, pace)


def current_spells(
    spark: SparkSession, store: str, silence_days: int = LAPSE_DAYS
) -> DataFrame:
    """Return the stored activity sessions, flagging those followed by a long gap as lapsed."""
    return lifecycle.with_lapsed(read_table(spark, f"{store}/spells"), silence_days)
