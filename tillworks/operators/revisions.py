"""Invoice revisions: full resends that correct or void an invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import money_sum, round_money
from tillworks.operators.cleaning import SALE_MONTH
from tillworks.operators.joins import lookup

ADDED, REPLACED, REMOVED = EFFECTS = ("added", "replaced", "removed")


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the highest ``revision`` per ``invoice``, marked ``voided`` if any of its lines is."""
    latest = F.max(F.struct("revision", "voided")).alias("newest")
    return revisions.groupBy("invoice").agg(latest).select("invoice", "newest.*")


def revision_effects(
    latest: DataFrame, existing: DataFrame, tombstones: DataFrame
) -> DataFrame:
    """Drop stale revisions from ``latest`` and label the rest with their ``effect``.

    ``existing`` holds the ``invoice`` and ``revision`` of these invoices' stored rows, and
    ``tombstones`` holds those of the voids seen so far. A replayed void still applies, in case its
    rows were not deleted. ``effect`` is null when voiding an invoice that is not stored.
    """
    applied_revisions = existing.groupBy("invoice").agg(
        F.max("revision").alias("applied"), F.lit(True).alias("present")
    )
    voided_revisions = tombstones.groupBy("invoice").agg(
        F.max("revision").alias("withdrawn")
    )
    revision = F.col("revision")
    voided = F.col("voided")
    is_stale = (
        (revision <= F.col("applied"))
        | (revision < F.col("withdrawn"))
        | ((revision == F.col("withdrawn")) & ~voided)
    )
    effect = (
        F.when(voided, F.when(F.col("present"), REMOVED))
        .when(F.col("present"), REPLACED)
        .otherwise(ADDED)
    )
    return (
        latest.join(applied_revisions, "invoice", "left")
        .join(voided_revisions, "invoice", "left")
        .filter(~is_stale.eqNullSafe(True))
        .select("invoice", "revision", "voided", effect.alias("effect"))
    )


def restated_lines(revisions: DataFrame, effects: DataFrame) -> DataFrame:
    """Return the deduplicated lines of the revisions that add or replace an invoice."""
    upserts = effects.filter(F.col("effect").isin(ADDED, REPLACED)).select(
        "invoice", "revision"
    )
    lines = lookup(
        revisions.drop("voided").distinct(), upserts, ["invoice", "revision"]
    )
    return lines.select(*lines.drop("line_no", "revision").columns, "revision")


def current_lines(revisions: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the deduplicated raw lines of the ``latest`` revisions that are not voided."""
    active = latest.filter(~F.col("voided")).withColumn("effect", F.lit(REPLACED))
    return restated_lines(revisions, active)


def monthly_restatement(
    existing: DataFrame, revised: DataFrame, added: DataFrame
) -> DataFrame:
    """Total monthly lines and revenue before and after ``added`` replaces ``revised`` invoices."""
    month = F.col(SALE_MONTH).try_cast("date").alias(SALE_MONTH)
    removed = revised.select("invoice", F.lit(REMOVED).alias("effect"))
    old = lookup(
        existing.select("invoice", month, "total_revenue"), removed, "invoice", "left"
    )
    new = added.select("invoice", month, "total_revenue", F.lit(ADDED).alias("effect"))
    is_added, is_removed = (
        F.col("effect").eqNullSafe(effect) for effect in (ADDED, REMOVED)
    )
    revenue = F.col("total_revenue")
    return (
        old.unionByName(new)
        .groupBy(SALE_MONTH)
        .agg(
            F.count_if(~is_added).alias("lines_before"),
            F.count_if(is_removed).alias("lines_removed"),
            F.count_if(is_added).alias("lines_added"),
            F.count_if(~is_removed).alias("lines_after"),
            round_money(money_sum(F.when(~is_added, revenue))).alias("revenue_before"),
            round_money(money_sum(F.when(~is_removed, revenue))).alias("revenue_after"),
        )
    )
