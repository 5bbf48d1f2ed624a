"""Incremental restatement of a month-partitioned clean table, avoiding a full rebuild."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillworks.operators import cleaning
from tillworks.operators.cleaning import SALE_MONTH
from tillworks.operators.columns import conform_schema
from tillworks.operators.revisions import (
    current_lines,
    monthly_restatement,
    latest_revisions,
)
from tillworks.plans.job import JobReport, RowCountError, Source, load, report
from tillworks.session import checkpoint, checkpoint_observed
from tillworks.sources.tables import read_table, upsert_table, write_table

_REQUIRED_COLUMNS = ("invoice", "total_revenue", SALE_MONTH)
_COUNT_COLUMNS = ("lines_before", "lines_removed", "lines_added", "lines_after")


def restate_clean_table(
    spark: SparkSession, clean: str, revisions: Source
) -> JobReport:
    """Apply revisions to a clean table partitioned by sale_month, and report changes per month.

    The table may have been written by any tool. Only files containing a revised invoice are
    rewritten, and the operation is idempotent. The table does not store revision numbers, so
    ``revisions`` must include the latest revision of every invoice it references.
    """
    existing_lines = conform_schema(
        read_table(spark, clean), _REQUIRED_COLUMNS, table="The clean table"
    )
    revisions_df = load(spark, revisions)
    latest_df = checkpoint(latest_revisions(revisions_df))
    new_lines = cleaning.with_sale_month(
        cleaning.clean(current_lines(revisions_df, latest_df))
    )
    new_lines = checkpoint(
        new_lines.select(
            *(name for name in new_lines.columns if name in existing_lines.columns)
        )
    )
    monthly_changes, counts = checkpoint_observed(
        monthly_restatement(existing_lines, latest_df, new_lines),
        **{name: F.zeroifnull(F.sum(name)) for name in _COUNT_COLUMNS},
    )
    if not counts["lines_before"]:
        write_table(new_lines, clean, [SALE_MONTH])
    elif counts["lines_removed"] or counts["lines_added"]:
        # Months are read as strings when another tool uses its own name for the null partition.
        updates = new_lines.withColumn(SALE_MONTH, F.col(SALE_MONTH).cast("string"))
        upsert_table(updates, clean, ["invoice"], removed=latest_df)

    if (count := read_table(spark, clean).count()) != counts["lines_after"]:
        raise RowCountError(
            f"Expected {counts['lines_after']} lines, but {clean} has {count}"
        )
    return report(clean, monthly_changes.orderBy(SALE_MONTH), **counts)
