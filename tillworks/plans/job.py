"""Shared input loading and reporting helpers for batch jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from tillworks.operators.ordering import preview
from tillworks.sources.tables import read_table

logger = logging.getLogger("tillworks")

# A job input is either a table path or a DataFrame, which does not need to be written first.
Source = str | DataFrame


class RowCountError(RuntimeError):
    """Raised when a job's output row count does not reconcile with its input."""


@dataclass(frozen=True)
class JobReport:
    """A job's output path, counts or quality metrics, sample rows and result."""

    output: str
    figures: Mapping[str, float | None]
    sample: Sequence[Row]
    result: DataFrame

    def __str__(self) -> str:
        metric_lines = (f"{name}: {value}" for name, value in self.figures.items())
        return "\n  ".join(
            [f"Wrote {self.output}", *metric_lines, *map(str, self.sample)]
        )


def load(
    spark: SparkSession, source: Source, schema_if_missing: str | None = None
) -> DataFrame:
    """Load a source as a DataFrame. A missing table raises unless ``schema_if_missing`` is set."""
    if isinstance(source, DataFrame):
        return source
    return read_table(
        spark, source, schema_if_missing, missing_ok=schema_if_missing is not None
    )


def report(output: str, result: DataFrame, **metrics: float | None) -> JobReport:
    """Log and return a job report with five sample rows from the result."""
    job_report = JobReport(output, metrics, preview(result).collect(), result)
    logger.info("%s", job_report)
    return job_report
