"""Point-in-time customer features as of a cutoff, with labels from the period after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import days_interval
from tillworks.functions.money import money_sum
from tillworks.operators.cleaning import with_customer_key
from tillworks.operators.lifecycle import aggregate_orders
from tillworks.operators.segmentation import snapshot_date
from tillworks.session import checkpoint

# Lookback windows for order counts, in days before the cutoff.
RECENT_ORDERS = {f"orders_in_{days}_days": days for days in (30, 90, 180, 365)}


def customer_features(lines: DataFrame, horizon_days: int = 0) -> DataFrame:
    """Build one row per customer with a purchase at or before the cutoff.

    The cutoff is ``horizon_days`` before the latest sale. ``silent_days``, ``tenure_days``,
    ``orders``, ``spend`` and the recent order counts use no data after it. ``churned``,
    ``later_orders`` and ``actual_revenue`` are the labels, and ``held_out`` flags the 20% holdout
    set, which must not be used for training. A horizon of 0 yields current features for scoring.
    """
    orders = aggregate_orders(lines)
    cutoff = snapshot_date(orders).scalar() - days_interval(horizon_days)
    age_seconds = (cutoff - F.col("invoice_date")).cast("decimal(18,6)").cast("double")
    age = F.col("age")
    invoices = (
        orders.withColumn("age", age_seconds / 86400)
        .groupBy("customer_id", "invoice", (age >= 0).alias("known"))
        .agg(
            F.min(age).alias("age"),
            F.max(age).alias("first_age"),
            money_sum().alias("revenue"),
        )
    )
    is_historical = F.col("known")

    def sum_revenue_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("revenue")))).cast("double")

    return checkpoint(
        invoices.groupBy("customer_id")
        .agg(
            F.min(F.when(is_historical, age)).alias("silent_days"),
            F.max("first_age").alias("tenure_days"),
            F.count_if(is_historical).alias("orders"),
            *(
                F.count_if(is_historical & (age < days)).alias(name)
                for name, days in RECENT_ORDERS.items()
            ),
            sum_revenue_if(is_historical).alias("spend"),
            F.count_if(~is_historical).alias("later_orders"),
            sum_revenue_if(~is_historical).alias("actual_revenue"),
        )
        .filter(F.col("orders") > 0)
        .withColumn("churned", F.col("later_orders") == 0)
        .withColumn("held_out", F.col("customer_id") % 5 == 0)
        .transform(with_customer_key)
    )
