"""Customer lifecycle analysis: segment history, migration, cohorts and activity sessions.

Lines are first aggregated to one row per customer and period, so window partitions are bounded by
the number of periods rather than by a customer's line count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.defaults import LAPSE_DAYS
from tillworks.functions.dates import days_interval, month_index, month_start
from tillworks.functions.itemsets import sorted_set
from tillworks.functions.money import money_sum
from tillworks.operators.cleaning import with_customer_key
from tillworks.operators.segmentation import (
    dated_sales,
    measures_from_totals,
    rfm_segments,
    score_customers,
    snapshot_date,
)
from tillworks.session import checkpoint

NEW_CUSTOMER = "New"

_LINES_PER_TASK = 1_000_000


def aggregate_orders(lines: DataFrame) -> DataFrame:
    """Aggregate dated lines by customer, invoice and timestamp, and checkpoint them for reuse.

    The result can replace the lines when computing customer metrics and gives the same values.
    """
    orders = dated_sales(lines).groupBy("customer_id", "invoice", "invoice_date")
    return checkpoint(orders.agg(money_sum().alias("total_revenue")))


def monthly_segments(lines: DataFrame) -> DataFrame:
    """Return each customer's month-end segment for months with sales, from their first purchase.

    Running totals allow all months to be scored in one sort, without rescanning the lines.
    """
    per_invoice = (
        dated_sales(lines)
        .groupBy("customer_id", "invoice", month_start("invoice_date").alias("month"))
        .agg(F.max("invoice_date").alias("last_purchase"), money_sum().alias("spend"))
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id", "invoice"))
    active_months = checkpoint(
        per_invoice.withColumn(
            "is_new", F.col("invoice").isNotNull() & (F.col("month") == first_month)
        )
        .groupBy("customer_id", "month")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.count_if("is_new").alias("frequency"),
            money_sum("spend").alias("spend"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    running_totals = active_months.withColumns(
        {
            "frequency": F.sum("frequency").over(customer_window),
            "spend": money_sum("spend", customer_window),
            "next_active": F.lead("month").over(customer_window),
        }
    ).withColumn("calendar", active_months.agg(sorted_set("month")).scalar())
    months_to_fill = F.filter(
        "calendar",
        lambda month: (month >= F.col("month"))
        & (F.col("next_active").isNull() | (month < F.col("next_active"))),
    )
    totals = running_totals.select(
        F.explode(months_to_fill).alias("month"),
        "customer_id",
        "last_purchase",
        "frequency",
        "spend",
    )
    scored = score_customers(measures_from_totals(totals, ["month"]), by=["month"])
    return scored.drop("last_purchase")


def segment_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's monthly segment.

    ``valid_to`` is the start of the next record, or null for the current record.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    months = monthly_segments(lines).select(
        "customer_id",
        "month",
        "segment",
        F.lag("segment").over(customer_window).alias("earlier"),
        F.row_number().over(customer_window).alias("place"),
        (F.count("*").over(Window.partitionBy("customer_id")) + 1).alias("end"),
    )
    run_length = F.coalesce(F.lead("place").over(customer_window), "end") - F.col(
        "place"
    )
    return months.filter(~F.col("segment").eqNullSafe(F.col("earlier"))).select(
        "customer_id",
        F.col("month").alias("valid_from"),
        F.lead("month").over(customer_window).alias("valid_to"),
        "segment",
        run_length.alias("scoring_months"),
    )


def segment_migration(lines: DataFrame, period_days: int = 90) -> DataFrame:
    """Aggregate customers and their current spend by segment transition over ``period_days``.

    Customers with no purchase by the cutoff start in ``New``. ``share`` is per ``from_segment``.
    """
    orders = aggregate_orders(lines)
    cutoff = snapshot_date(orders).scalar() - days_interval(period_days)
    prior_orders = orders.filter(F.col("invoice_date") <= cutoff).withColumn(
        "now", F.lit(False)
    )
    scored = rfm_segments(
        orders.withColumn("now", F.lit(True)).unionByName(prior_orders), by=["now"]
    )
    is_current = F.col("now")
    segment = F.col("segment")
    transitions = scored.groupBy("customer_id").agg(
        F.coalesce(F.max(F.when(~is_current, segment)), F.lit(NEW_CUSTOMER)).alias(
            "from_segment"
        ),
        F.max(F.when(is_current, segment)).alias("to_segment"),
        F.max(F.when(is_current, F.col("monetary"))).alias("monetary"),
    )
    from_segment_window = Window.partitionBy("from_segment")
    return (
        transitions.groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customers"), money_sum("monetary").alias("monetary"))
        .withColumn(
            "share", F.col("customers") / F.sum("customers").over(from_segment_window)
        )
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    active_months = (
        dated_sales(lines)
        .groupBy("customer_id", month_start("invoice_date").alias("month"))
        .agg(money_sum().alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def purchase_activity(lines: DataFrame, silence_days: int = LAPSE_DAYS) -> DataFrame:
    """Aggregate dated lines by customer, invoice and ``period``, a ``silence_days`` time bucket.

    A gap within a period cannot exceed ``silence_days``, so this grain is sufficient for
    :func:`sessionize_activity`. Results from separate batches can be unioned.
    """
    period = F.floor(F.unix_date(F.col("invoice_date").cast("date")) / silence_days)
    return (
        dated_sales(lines)
        .groupBy("customer_id", period.alias("period"), "invoice")
        .agg(
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
            money_sum().alias("revenue"),
        )
    )


def sessionize_activity(
    activity: DataFrame, silence_days: int = LAPSE_DAYS
) -> DataFrame:
    """Group each customer's purchases into sessions with no gap longer than ``silence_days``.

    An invoice counts once in each session it appears in. To avoid sending all of a customer's
    invoices to one task, they are counted by the period in which they were last seen. Those last
    seen before the session started are new to that session.
    """
    time_bounds = [
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    ]
    invoice_window = Window.partitionBy("customer_id", "invoice").orderBy("period")
    period_totals = (
        activity.withColumn("last_seen", F.lag("period").over(invoice_window))
        .groupBy("customer_id", "period", "last_seen")
        .agg(
            *time_bounds,
            F.count("invoice").alias("invoices"),
            money_sum("revenue").alias("revenue"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        "period", "first_purchase", "last_seen"
    )
    preceding = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    is_same_session = (F.col("period") == F.max("period").over(preceding)) | (
        F.col("first_purchase")
        <= F.max("last_purchase").over(preceding) + days_interval(silence_days)
    )
    is_new = F.col("last_seen").isNull() | (F.col("last_seen") < F.col("spell"))
    return (
        period_totals.withColumn(
            "opens", F.when(~is_same_session.eqNullSafe(True), F.col("period"))
        )
        .withColumn("spell", F.max("opens").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            *time_bounds,
            F.zeroifnull(F.sum(F.when(is_new, F.col("invoices")))).alias("orders"),
            money_sum("revenue").alias("revenue"),
        )
        .drop("spell")
        .transform(with_customer_key)
    )


def with_lapsed(sessions: DataFrame, silence_days: int = LAPSE_DAYS) -> DataFrame:
    """Flag sessions as ``lapsed`` if they ended over ``silence_days`` before the latest sale."""
    latest = sessions.agg(F.max("last_purchase")).scalar()
    return sessions.withColumn(
        "lapsed", latest > F.col("last_purchase") + days_interval(silence_days)
    )


def reorder_reminders(
    lines: DataFrame, min_days: int = 3, max_gap_factor: int = 3
) -> DataFrame:
    """Find products that a customer buys regularly and is overdue to reorder.

    A product needs purchases on at least ``min_days`` distinct days, and ``usual_gap_days`` is the
    mean gap between them. It is overdue once the days from the last purchase to the latest sale in
    the dataset exceed that gap, and is dropped as churned after ``max_gap_factor`` times the gap.
    """
    if min_days < 2:
        raise ValueError(f"A gap takes at least 2 days with purchases, not {min_days}")
    # Repartition before deduplicating. Few lines share a customer, product and day, so map-side
    # aggregation would save little and would hold each task's entire input in memory.
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(lines.count() / _LINES_PER_TASK), parallelism)
    repeat_purchases = (
        dated_sales(lines)
        .select(
            "customer_id", "stockcode", F.col("invoice_date").cast("date").alias("day")
        )
        .repartition(num_partitions, "customer_id", "stockcode")
        .distinct()
        .groupBy("customer_id", "stockcode")
        .agg(
            F.count("*").alias("purchase_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .filter(F.col("stockcode").isNotNull() & (F.col("purchase_days") >= min_days))
    )
    inactive_days = F.datediff(snapshot_date(lines).scalar().cast("date"), "last_day")
    span = F.datediff("last_day", "first_day")
    num_gaps = F.col("purchase_days") - 1
    scaled_inactivity = F.col("silent_days") * num_gaps
    return (
        repeat_purchases.withColumns(
            {"usual_gap_days": span / num_gaps, "silent_days": inactive_days}
        )
        .filter(
            (scaled_inactivity > span) & (scaled_inactivity <= span * max_gap_factor)
        )
        .drop("first_day")
        .transform(with_customer_key)
    )
