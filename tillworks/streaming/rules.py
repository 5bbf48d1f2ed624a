"""Streaming jobs that apply stored association rules and monitor their confidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.defaults import MIN_CONFIDENCE
from tillworks.functions.dates import month_start
from tillworks.functions.itemsets import contains_all, sorted_set
from tillworks.functions.numbers import normalize_id
from tillworks.functions.ratios import ratio_above
from tillworks.operators.baskets import nullify_other_items, join_on_containment
from tillworks.operators.cleaning import drop_undated
from tillworks.operators.columns import drop_nulls
from tillworks.operators.recommend import cart_offers
from tillworks.operators.rules import SIDES
from tillworks.session import checkpoint
from tillworks.sources import schemas
from tillworks.sources.tables import (
    append_table,
    read_rows_by_keys,
    read_table,
    upsert_table,
    write_table,
)
from tillworks.streaming.runner import Pace, read_file_stream, read_sales_stream, start


def offer_on_carts(
    spark: SparkSession,
    carts: str,
    rules: str,
    segments: str,
    offers: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append each incoming cart's top recommendation and customer segment to the offers table.

    ``rules`` and ``segments`` are stored tables that are re-read for every batch. Segments are
    read only for the customers in the batch.
    """

    def append_offers(df: DataFrame, label: str) -> None:
        segments_df = read_rows_by_keys(
            segments, df.select(normalize_id("customer_id").alias("customer_id"))
        )
        rules_df = read_table(df.sparkSession, rules)
        append_table(cart_offers(df, rules_df, segments_df), offers, label)

    return start(
        read_file_stream(spark, carts, schemas.CARTS, pace), offers, append_offers, pace
    )


def monitor_rules(
    spark: SparkSession,
    arrivals: str,
    rules: str,
    store: str,
    min_confidence: float = MIN_CONFIDENCE,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain monthly ``fired`` and ``confirmed`` counts for each rule in ``store/confidence``.

    The rules are snapshotted on the first run and never refreshed. When a late line adds an item to
    a basket or moves its date earlier, the basket's previous contribution is retracted.
    """
    snapshot_table, basket_table, counts_table = (
        f"{store}/{n}" for n in ("rules", "baskets", "confidence")
    )
    write_table(
        read_table(spark, rules).select(*SIDES), snapshot_table, label="deployed"
    )

    def update_counts(batch_df: DataFrame, label: str) -> None:
        batch_spark = batch_df.sparkSession
        rules_df = read_table(batch_spark, snapshot_table)
        incoming_df = checkpoint(_build_partial_baskets(batch_df, rules_df))
        invoice_keys_df = incoming_df.select("invoice")
        old_df = checkpoint(
            read_rows_by_keys(basket_table, invoice_keys_df, incoming_df.schema)
        )
        new_df = checkpoint(_merge_partial_baskets(incoming_df.unionByName(old_df)))
        signed_df = new_df.withColumn("sign", F.lit(1)).unionByName(
            old_df.withColumn("sign", F.lit(-1))
        )
        deltas_df = _evaluate_rules(signed_df, rules_df)
        existing_counts_df = read_table(
            batch_spark, counts_table, deltas_df.schema, missing_ok=True
        )
        counts_df = (
            deltas_df.unionByName(existing_counts_df.select(*deltas_df.columns))
            .groupBy("sale_month", *SIDES)
            .agg(F.sum("fired").alias("fired"), F.sum("confirmed").alias("confirmed"))
            .filter(F.col("fired") > 0)
            .withColumn("confidence", F.col("confirmed") / F.col("fired"))
            .withColumn("weak", ~ratio_above("confirmed", "fired", min_confidence))
        )
        write_table(counts_df, counts_table, label=label)
        upsert_table(new_df, basket_table, ["invoice"], label=label)

    sales_df = drop_undated(
        drop_nulls(read_sales_stream(spark, arrivals, pace), "invoice", "description")
    )
    return start(
        sales_df.select("invoice", "description", "invoice_date"),
        store,
        update_counts,
        pace,
    )


def _build_partial_baskets(lines_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each invoice's earliest month and its items that appear in at least one rule."""
    return (
        nullify_other_items(
            lines_df.withColumnRenamed("description", "item"), rules, *SIDES
        )
        .groupBy("invoice")
        .agg(
            month_start(F.min("invoice_date")).alias("sale_month"),
            sorted_set("item").alias("held"),
        )
    )


def _merge_partial_baskets(partial_baskets_df: DataFrame) -> DataFrame:
    items = F.sort_array(F.array_distinct(F.flatten(F.collect_list("held"))))
    earliest_month = F.min("sale_month").alias("sale_month")
    return partial_baskets_df.groupBy("invoice").agg(
        earliest_month, items.alias("held")
    )


def _evaluate_rules(signed_baskets_df: DataFrame, rules: DataFrame) -> DataFrame:
    net_df = signed_baskets_df.groupBy("sale_month", "held").agg(
        F.sum("sign").alias("fired")
    )
    matched_df = join_on_containment(
        net_df.filter(F.col("fired") != 0), rules, "held", "antecedent_items"
    )
    confirmed = F.when(
        contains_all("held", "consequent_items"), F.col("fired")
    ).otherwise(0)
    return matched_df.select(
        "sale_month", *SIDES, "fired", confirmed.alias("confirmed")
    )
