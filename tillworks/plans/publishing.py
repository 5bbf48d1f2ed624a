"""Publish outputs to stable paths for downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.joins import Dimension
from tillworks.operators.reports import list_countries
from tillworks.plans.job import JobReport, Source, report
from tillworks.plans.loading import clean_table
from tillworks.plans.mining import export_rules
from tillworks.plans.segments import export_segments
from tillworks.session import checkpoint, run_concurrently
from tillworks.sources.commits import wrap_file_in_folder
from tillworks.sources.exports import read_csv, write_csv


def publish(
    spark: SparkSession,
    raw: Source,
    clean: str,
    segments: str,
    rules: str,
    countries: str,
) -> JobReport:
    """Publish a snapshot: the clean table as Parquet, and segments, rules and countries as CSV.

    Each path becomes a directory with only this snapshot's rows, whichever tool wrote it before.
    The result summarizes the data read back from those paths. Publishing is not atomic across
    outputs, so rerun an interrupted job to bring all four to the same snapshot.
    """
    for path in (clean, segments, rules, countries):
        wrap_file_in_folder(spark, path)
    lines = clean_table(spark, raw, clean).result
    *_, country_totals = run_concurrently(
        spark,
        lambda: export_segments(spark, lines, segments),
        lambda: export_rules(spark, lines, rules, allow_empty=True),
        lambda: _export_countries(lines, countries),
    )
    segments_df = read_csv(spark, segments, ["segment", "monetary"], line_breaks=False)
    sides = ["antecedents", "consequents"]
    summaries = [
        _summarize_output("clean", country_totals),
        _summarize_output("segments", _totals(segments_df, ["segment"], "monetary")),
        _summarize_output(
            "rules",
            _totals(read_csv(spark, rules, [*sides, "support"]), sides, "support"),
        ),
        _summarize_output(
            "countries", _totals(read_csv(spark, countries, ["country"]), ["country"])
        ),
    ]
    paths = ", ".join([clean, segments, rules, countries])
    return report(paths, checkpoint(reduce(DataFrame.unionByName, summaries)))


def _export_countries(lines: DataFrame, export_path: str) -> DataFrame:
    """Overwrite the country list and return per-country totals computed in the same scan."""
    totals = Dimension.of(
        _totals(lines, ["description"], "total_revenue", by=["country"])
    )
    # Coalesce a small result to one partition so it can be sorted and aggregated without a shuffle.
    country_totals = totals.rows.coalesce(1) if totals.is_small else totals.rows
    write_csv(list_countries(country_totals), export_path)
    return country_totals


def _totals(
    df: DataFrame, text_cols: list[str], amount_col: str = "", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, total length of ``text_cols`` and sum of ``amount_col`` per group."""
    amount = F.col(amount_col).cast("double") if amount_col else F.lit(0.0)
    return df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.sum(F.length(F.concat_ws("", *text_cols))).alias("characters"),
        F.sum(amount).alias("amount"),
    )


def _summarize_output(output_name: str, totals: DataFrame) -> DataFrame:
    """Sum an output's :func:`_totals` into a single row, with zeros if the output is empty."""
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("row_count", "characters", "amount")
    )
    return totals.agg(F.lit(output_name).alias("output"), *sums)
