"""Streaming jobs that incrementally update sales metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.money import money_sum
from tillworks.functions.numbers import safe_ratio
from tillworks.operators.cleaning import drop_undated
from tillworks.operators.reports import best_sellers, labelled_revenue
from tillworks.session import checkpoint
from tillworks.sources.tables import read_table, upsert_table, write_table
from tillworks.streaming.runner import Pace, read_sales_stream, start
from tillworks.streaming.tallies import AggregationSpec


def track_daily_kpis(
    spark: SparkSession, arrivals: str, table: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain a table of revenue, customers, orders and average order value per day and country.

    Late-arriving lines update their original sale day. Lines without a date are dropped.
    """
    agg_spec = AggregationSpec(
        key=["sale_day", "country"],
        totals={"total_revenue": money_sum()},
        distinct={"total_customers": "customer_id", "orders": "invoice"},
    )

    def upsert_daily_kpis(batch_df: DataFrame, label: str) -> None:
        kpis_df = agg_spec.changed_rows(batch_df, table)
        kpis_df = kpis_df.withColumn(
            "avg_order_value", safe_ratio("total_revenue", "orders")
        )
        upsert_table(kpis_df, table, agg_spec.key, label=label)

    sales_df = drop_undated(read_sales_stream(spark, arrivals, pace))
    updates_df = agg_spec.updates(
        sales_df.withColumn("sale_day", F.col("invoice_date").cast("date"))
    )
    return start(updates_df, table, upsert_daily_kpis, pace, "update")


def track_top_products(
    spark: SparkSession, arrivals: str, table: str, limit: int = 10, pace: Pace = Pace()
) -> StreamingQuery:
    """Publish each country's top products by revenue after every batch.

    Revenue only increases, so the new top N must come from the previous top N or the top N of the
    products updated in this batch. Totals for other products stay in the state store, unread.
    """

    def write_top_products(batch_df: DataFrame, label: str) -> None:
        batch_top_df = checkpoint(best_sellers(batch_df, ["country"], limit))
        existing_top_df = read_table(
            batch_df.sparkSession, table, batch_top_df.schema, missing_ok=True
        )
        candidates_df = (
            batch_top_df.unionByName(existing_top_df)
            .groupBy("country", "stockcode")
            .agg(
                F.max("description").alias("description"),
                F.max("revenue").alias("revenue"),
            )
        )
        write_table(best_sellers(candidates_df, ["country"], limit), table, label=label)

    sales_df = read_sales_stream(spark, arrivals, pace).filter(
        F.col("country").isNotNull()
    )
    return start(
        labelled_revenue(sales_df, ["country"]),
        table,
        write_top_products,
        pace,
        "update",
    )
