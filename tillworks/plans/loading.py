"""Jobs that ingest, clean and upsert invoice lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillworks.operators import cleaning, quality
from tillworks.operators.columns import union_sources
from tillworks.operators.revisions import (
    EFFECTS,
    latest_revisions,
    restated_lines,
    revision_effects,
)
from tillworks.plans.job import JobReport, RowCountError, Source, load, report
from tillworks.session import checkpoint, checkpoint_observed, observe_row_count
from tillworks.sources import workbooks
from tillworks.sources.commits import has_data
from tillworks.sources.tables import (
    append_table,
    read_rows_by_keys,
    read_table,
    upsert_table,
    write_table,
)

# Subdirectory of the raw table that holds tombstones for voided invoices, hidden from its readers.
_VOIDS_PATH = "_revisions/voids"


def ingest(
    spark: SparkSession,
    delivery: str,
    raw: str,
    rejected: str,
    sheets: Sequence[str] = workbooks.YEARLY_SHEETS,
    other_lines: Sequence[Source] = (),
) -> JobReport:
    """Overwrite the raw table with the lines from all workbooks and validate its row count.

    Each file in ``delivery`` is either loaded or recorded in the ``rejected`` table with a reason.
    Rows from ``other_lines`` are unioned by column name. Rows are not deduplicated.
    """
    files = workbooks.read_workbook_files(spark, delivery)
    decoded, ingest_metrics = checkpoint_observed(
        workbooks.decode_workbooks(files, sheets),
        workbook_lines=F.count_if(F.col("status").isNull()),
        loaded_files=F.count_if(F.col("status") == "ok"),
        rejected_files=F.count_if(F.col("status") != "ok"),
    )
    other_sources = [observe_row_count(load(spark, source)) for source in other_lines]
    write_table(workbooks.get_rejected_workbooks(decoded), rejected)
    if has_data(spark, voids_path := f"{raw}/{_VOIDS_PATH}"):
        write_table(read_table(spark, voids_path).limit(0), voids_path)
    sources = [
        workbooks.workbook_lines(decoded),
        *(lines for lines, _ in other_sources),
    ]
    write_table(union_sources(*sources), raw)

    expected = ingest_metrics["workbook_lines"] + sum(
        get_count() for _, get_count in other_sources
    )
    raw_lines = read_table(spark, raw)
    if (actual := raw_lines.count()) != expected:
        raise RowCountError(f"Read {expected} lines, but {raw} has {actual}")
    return report(raw, raw_lines, raw_lines=actual, **ingest_metrics)


def clean_table(
    spark: SparkSession, raw: Source, clean: str, date_formats: Sequence[str] = ()
) -> JobReport:
    """Overwrite the clean table with the valid sale lines from the raw table."""
    lines, get_count = observe_row_count(cleaning.clean(load(spark, raw), date_formats))
    write_table(lines, clean)
    return report(clean, read_table(spark, clean), clean_lines=get_count())


def audit_cleaning(spark: SparkSession, raw: Source, quarantine: str) -> JobReport:
    """Quarantine the lines dropped by cleaning, with the reason, and reconcile row counts."""
    lines = load(spark, raw)
    valid = cleaning.clean(lines).count()
    write_table(quality.dropped_lines(lines), quarantine)
    dropped = read_table(spark, quarantine).count()
    audit = checkpoint(quality.cleaning_audit(lines))
    total = audit.agg(F.sum("lines")).first()[0]
    if valid + dropped != total:
        raise RowCountError(
            f"Of {total} lines, {valid} are kept and {dropped} are in {quarantine}"
        )
    return report(quarantine, audit, raw_lines=total, kept=valid, quarantined=dropped)


def merge_revisions(spark: SparkSession, raw: str, revisions: Source) -> JobReport:
    """Merge corrected, new and voided invoices into the raw table (any Parquet directory).

    Only files containing a revised invoice are rewritten. Each invoice's revision is retained even
    after a void, so the merge is idempotent and independent of arrival order and batching.
    """
    incoming = load(spark, revisions)
    voids_path = f"{raw}/{_VOIDS_PATH}"
    latest = checkpoint(latest_revisions(incoming))
    existing = _with_revision(read_rows_by_keys(raw, latest.select("invoice")))
    tombstones = read_rows_by_keys(voids_path, latest.select("invoice"), latest.schema)
    effects, counts = checkpoint_observed(
        revision_effects(latest, existing, tombstones),
        voids=F.count_if("voided"),
        **{name: F.count_if(F.col("effect") == name) for name in EFFECTS},
    )
    if counts.pop("voids"):
        append_table(effects.filter("voided").drop("effect"), voids_path)
    if any(counts.values()):
        upsert_table(
            restated_lines(incoming, effects), raw, ["invoice"], removed=effects
        )
    return report(raw, _with_revision(read_table(spark, raw)), **counts)


def _with_revision(lines: DataFrame) -> DataFrame:
    """Make ``revision`` the last column, adding it as null if no line has been revised yet."""
    revision = (
        F.col("revision") if "revision" in lines.columns else F.lit(None).cast("int")
    )
    other_cols = (f"`{name}`" for name in lines.columns if name != "revision")
    return lines.select(*other_cols, revision.alias("revision"))
