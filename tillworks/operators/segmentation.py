"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.defaults import HIGH_SCORE, QUANTILES
from tillworks.functions.dates import elapsed_days
from tillworks.functions.money import as_decimal, money_sum, round_money
from tillworks.functions.numbers import as_column, normalize_id, safe_ratio
from tillworks.operators import quantiles
from tillworks.operators.cleaning import (
    drop_anonymous,
    drop_undated,
    with_account_number,
)
from tillworks.operators.columns import conform_schema
from tillworks.operators.joins import (
    Dimension,
    join_group_aggregates,
    with_group_aggregate,
)
from tillworks.operators.ordering import with_rank
from tillworks.session import checkpoint

CHAMPIONS, LOYAL, AT_RISK, HIBERNATING = SEGMENTS = (
    "Champions",
    "Loyal",
    "At Risk",
    "Hibernating",
)
MEASURES = ("recency_days", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")
SEGMENT_COLUMNS = ("customer_id", *MEASURES, *SCORES, "segment")

_REQUIRED_COLUMNS = ("customer_id", "invoice", "invoice_date", "total_revenue")


def dated_sales(lines: DataFrame) -> DataFrame:
    """Return the clean lines used for RFM measures, keyed by integer account number."""
    conformed = conform_schema(lines, _REQUIRED_COLUMNS, table="The clean table")
    return with_account_number(drop_undated(conformed))


def snapshot_date(lines: DataFrame) -> DataFrame:
    """Return one row with the recency reference date: the latest sale to a known customer."""
    return drop_anonymous(lines).agg(F.max("invoice_date").alias("snapshot_date"))


def with_recency(lines: DataFrame) -> DataFrame:
    """Add ``recency_days``: the whole days from each line to the :func:`snapshot_date`."""
    recency_days = elapsed_days("invoice_date", snapshot_date(lines).scalar())
    return lines.withColumn("recency_days", recency_days)


def customer_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``last_purchase``, ``frequency`` (distinct invoices) and exact ``spend`` by customer.

    The distinct count shuffles by customer and invoice first, avoiding skew from large customers.
    """
    return (
        dated_sales(lines)
        .groupBy(*by, "customer_id")
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            F.count_distinct("invoice").alias("frequency"),
            money_sum().alias("spend"),
        )
    )


def measures_from_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive the RFM measures from :func:`customer_totals`, as of each group's latest sale."""
    return with_group_aggregate(
        totals, "snapshot_date", F.max("last_purchase"), by
    ).select(
        *by,
        normalize_id("customer_id").alias("customer_id"),
        "last_purchase",
        elapsed_days("last_purchase", "snapshot_date").alias("recency_days"),
        "frequency",
        round_money("spend").alias("monetary"),
    )


def rfm_metrics(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each customer's whole days since last purchase, distinct invoice count and spend."""
    return measures_from_totals(customer_totals(lines, by), by).drop("last_purchase")


def segment_label(
    r_score: Column | str, f_score: Column | str, threshold: int = HIGH_SCORE
) -> Column:
    """Map recency and frequency scores to a segment label. The monetary score is not used."""
    is_recent = as_column(r_score) >= threshold
    is_frequent = as_column(f_score) >= threshold
    return (
        F.when(is_recent & is_frequent, CHAMPIONS)
        .when(is_recent, LOYAL)
        .when(is_frequent, AT_RISK)
        .otherwise(HIBERNATING)
    )


def recency_score(metrics: DataFrame, q: int = QUANTILES) -> DataFrame:
    """Add ``r_score`` by inverting quantile labels; reversing the sort would reassign ties."""
    scored = quantiles.quintile_score(metrics, "recency_days", "r_score", q)
    return scored.withColumn("r_score", q + 1 - F.col("r_score"))


def score_customers(
    metrics: DataFrame,
    q: int = QUANTILES,
    threshold: int = HIGH_SCORE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the RFM scores and segment. Ties are broken by customer ID, compared as a string."""
    bounds = quantiles.exact_quantile_bounds(metrics, MEASURES, "customer_id", q, by)
    key = partial(quantiles.sort_key, tiebreak="customer_id")
    return _with_scores(join_group_aggregates(metrics, bounds, by), key, q, threshold)


def score_against_bounds(
    metrics: DataFrame,
    bounds: DataFrame,
    q: int = QUANTILES,
    threshold: int = HIGH_SCORE,
) -> DataFrame:
    """Score against stored approximate quantile bounds, so that equal values get equal scores."""
    return _with_scores(join_group_aggregates(metrics, bounds), F.col, q, threshold)


def _with_scores(
    metrics_with_bounds: DataFrame, key: Callable[[str], Column], q: int, threshold: int
) -> DataFrame:
    r_bucket, f_bucket, m_bucket = (
        quantiles.bucket(key(name), name, q) for name in MEASURES
    )
    return (
        metrics_with_bounds.withColumns(
            dict(zip(SCORES, (q + 1 - r_bucket, f_bucket, m_bucket)))
        )
        .withColumn("segment", segment_label("r_score", "f_score", threshold))
        .drop(*map(quantiles.limits_name, MEASURES))
    )


def rfm_segments(
    lines: DataFrame,
    q: int = QUANTILES,
    threshold: int = HIGH_SCORE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Score and segment every customer who has a dated clean line.

    With ``by``, each group is scored separately, and lines with a null group key are excluded.
    """
    return score_customers(rfm_metrics(lines, by), q, threshold, by)


def with_segment(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Join ``segment`` onto the lines by integer account number, keeping only scored customers.

    If the join requires a shuffle, the result is checkpointed so that it is cheap to reuse.
    """
    labels = Dimension.of(
        with_account_number(segments).select("customer_id", "segment")
    )
    labelled = labels.join_onto(with_account_number(lines), "customer_id")
    return labelled if labels.is_small else checkpoint(labelled)


def order_segments(segments: DataFrame) -> DataFrame:
    """Sort by segment, then by RFM scores in descending order."""
    return segments.orderBy("segment", *map(F.desc, SCORES), "customer_id")


def value_ranks(metrics: DataFrame) -> DataFrame:
    """Add each customer's ascending rank for each RFM measure, and ``top_share``.

    ``top_share`` is the cumulative share of total spend from this customer and higher spenders.
    """
    rank_cols = ("recency_rank", "frequency_rank", "monetary_rank")
    unpivoted = metrics.select(
        "*",
        as_decimal("monetary").alias("spend"),
        F.posexplode(F.array(*MEASURES)).alias("measure", "value"),
    )
    ranks = with_rank(
        unpivoted, ["value", "customer_id"], by=["measure"], weight="spend"
    )
    top_spend = as_decimal("group_weight") - F.col("running_weight") + F.col("spend")

    def pivot(measure: str, value: Column) -> Column:
        return F.max(F.when(F.col("measure") == MEASURES.index(measure), value))

    return ranks.groupBy(*metrics.columns).agg(
        *(
            pivot(measure, F.col("rank")).alias(name)
            for measure, name in zip(MEASURES, rank_cols)
        ),
        pivot("monetary", safe_ratio(top_spend, "group_weight")).alias("top_share"),
    )


def segment_profile(segments: DataFrame) -> DataFrame:
    """Compute size, revenue, revenue share, average order value and exact medians per segment."""
    ranks = quantiles.measure_ranks(segments, MEASURES, "customer_id", by=["segment"])
    is_median_row = F.abs(2 * F.col("rank") - F.col("group_size") - 1) <= 1

    def get_value(measure: str) -> Column:
        return F.when(F.col("measure") == measure, F.col("value"))

    medians = {
        f"median_{name}": F.avg(F.when(is_median_row, get_value(name)))
        for name in MEASURES
    }
    segment_stats = ranks.groupBy("segment").agg(
        F.max("group_size").alias("customers"),
        money_sum(get_value("monetary")).alias("revenue"),
        F.sum(get_value("frequency")).alias("orders"),
        *(median.alias(name) for name, median in medians.items()),
    )
    all_segments_window = Window.partitionBy()
    return segment_stats.select(
        "segment",
        "customers",
        "revenue",
        safe_ratio("revenue", money_sum("revenue", all_segments_window)).alias(
            "revenue_share"
        ),
        safe_ratio("revenue", "orders").alias("avg_order_value"),
        *medians,
    )


def segment_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two segment snapshots, marking customers as inserted, deleted, updated or unchanged.

    ``old_segment`` comes from ``before``. Other values come from ``after`` and are null if deleted.
    """
    value_cols = SEGMENT_COLUMNS[1:]
    old = before.select("customer_id", F.struct(*value_cols).alias("old"))
    new = after.select("customer_id", F.struct(*value_cols).alias("new"))
    change = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return old.join(new, "customer_id", "full").select(
        "customer_id",
        change.alias("change"),
        F.col("old.segment").alias("old_segment"),
        "new.*",
    )
