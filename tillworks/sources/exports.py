"""CSV exports of segments and rules, in the dialect that spreadsheets and pandas use."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.itemsets import format_itemset, parse_itemset
from tillworks.functions.numbers import normalize_id, to_number
from tillworks.operators.columns import conform_schema
from tillworks.operators.rules import RULE_METRICS
from tillworks.session import ensure_parallelism
from tillworks.sources import csv_records, schemas
from tillworks.sources.commits import committing, has_data
from tillworks.sources.tables import empty_table

logger = logging.getLogger(__name__)

# Quotes are escaped by doubling, and whitespace around a product name is significant.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite the CSV export directory and return its path.

    Every part file has a header. Reading them in name order preserves the row order of ``df``.
    """
    with committing(df.sparkSession, path) as staging_dir:
        df.write.options(**_DIALECT).csv(staging_dir)
    return path


def read_csv(
    spark: SparkSession, path: str, columns: list[str], line_breaks: bool = True
) -> DataFrame:
    """Read ``columns`` from a CSV file or directory as strings, splitting large files across tasks.

    Pass ``line_breaks=False`` for a cheaper read when no field spans multiple lines. A missing
    column raises ``KeyError``. A missing or empty file logs a warning and yields no rows.
    """
    reader = spark.read.options(
        **_DIALECT, multiLine=line_breaks, enforceSchema="false"
    )
    if not has_data(spark, path) or not (raw_df := reader.csv(path)).columns:
        logger.warning(
            "No CSV file at %s, or an empty one; continuing without its rows", path
        )
        return empty_table(spark, ", ".join(f"{name} string" for name in columns))
    conform_schema(raw_df, columns, table=f"The CSV file {path}")
    if line_breaks and csv_records.has_large_file(spark, path):
        raw_df = csv_records.read_split(spark, path, raw_df.columns, _DIALECT)
    return raw_df.select(*columns)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read a segment export by column name, normalising IDs such as ``123.0`` to ``123``."""
    schema = empty_table(spark, schemas.SEGMENTS).schema
    numeric_cols = {
        field.name: F.col(field.name).try_cast("double").try_cast(field.dataType)
        for field in schema
        if field.dataType.typeName() != "string"
    }
    raw_df = read_csv(spark, path, schema.names, line_breaks=False)
    return raw_df.withColumns(
        {"customer_id": normalize_id("customer_id"), **numeric_cols}
    )


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule export by column name; see :func:`parse_rules`."""
    return parse_rules(
        ensure_parallelism(
            read_csv(spark, path, schemas.column_names(schemas.RULE_TEXT))
        )
    )


def parse_rules(raw_df: DataFrame) -> DataFrame:
    """Parse a rule file's five string columns and add antecedent and consequent item arrays.

    No rows are dropped: an empty itemset string becomes null and yields no items, and an
    unparseable metric becomes null.
    """
    return raw_df.select(
        F.nullif("antecedents", F.lit("")).alias("antecedents"),
        F.nullif("consequents", F.lit("")).alias("consequents"),
        *(to_number(metric).alias(metric) for metric in RULE_METRICS),
        parse_itemset("antecedents").alias("antecedent_items"),
        parse_itemset("consequents").alias("consequent_items"),
    )


def with_arrays_as_text(df: DataFrame) -> DataFrame:
    """Convert array columns to strings delimited by ``", "``, since CSV has no array type."""
    array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    string_cols = {
        name: F.array_join(df[name].cast("array<string>"), ", ") for name in array_cols
    }
    return df.withColumns(string_cols)


def with_rule_text(rules_df: DataFrame) -> DataFrame:
    """Return mined rules with antecedents and consequents as both arrays and export strings."""
    return rules_df.select(
        "antecedent_items",
        "consequent_items",
        format_itemset("antecedent_items").alias("antecedents"),
        format_itemset("consequent_items").alias("consequents"),
        *RULE_METRICS,
    )


def write_rules(rules_df: DataFrame, path: str) -> str:
    """Overwrite the rule export, sorted by descending lift, and return its path."""
    export_df = with_rule_text(rules_df).select(
        *schemas.column_names(schemas.RULE_TEXT)
    )
    return write_csv(
        export_df.orderBy(F.desc("lift"), "antecedents", "consequents"), path
    )
