"""Input tables in a data directory, each stored as ``<name>.parquet``.

``invoice_lines``      raw invoice lines with load timestamps
``workbooks``          delivered ``.xlsx`` files, one per row
``invoice_revisions``  resubmitted, corrected or voided invoices
``imported_rules``     rows from an external rule file, as strings
``open_carts``         shopping carts that have not been invoiced yet
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import baskets, cleaning, itemsets, rules, segmentation
from tillworks.session import run_concurrently, scratch_folder, ensure_parallelism
from tillworks.sources import exports, schemas, workbooks

# Default country and product filters for queries.
COUNTRY = "Brevonia"
PRODUCT = "GREMORTHE SLATE SOUP BOWL"

SCHEMAS = {
    "invoice_lines": schemas.RAW_LINES,
    "workbooks": schemas.WORKBOOK_ARCHIVE,
    "invoice_revisions": schemas.REVISIONS,
    "imported_rules": schemas.RULE_TEXT,
    "open_carts": schemas.CARTS,
}


def path(data_dir: str, name: str = "invoice_lines") -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str = "invoice_lines") -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path(data_dir, name))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned invoice lines."""
    return cleaning.clean(table(spark, data_dir))


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice and description of cleaned lines where both are present."""
    return baskets.basket_lines(sales(spark, data_dir))


def metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) metrics."""
    return segmentation.rfm_metrics(sales(spark, data_dir))


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM scores and segment."""
    return segmentation.rfm_segments(sales(spark, data_dir))


def frequent_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets with the default minimum support."""
    return itemsets.frequent_itemsets(basket_items(spark, data_dir))


def mined_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with the default thresholds."""
    return rules.basket_rules(sales(spark, data_dir))


def load_concurrently(
    spark: SparkSession,
    data_dir: str,
    *loaders: Callable[[SparkSession, str], DataFrame],
) -> list[DataFrame]:
    """Load independent inputs concurrently."""
    return run_concurrently(
        spark, *(partial(loader, spark, data_dir) for loader in loaders)
    )


def imported_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the imported rules into typed columns and item lists."""
    return exports.parse_rules(table(spark, data_dir, "imported_rules"))


def write_rule_file(spark: SparkSession, data_dir: str) -> str:
    """Write the imported rules to CSV and return the path."""
    rules_df = table(spark, data_dir, "imported_rules")
    return exports.write_csv(rules_df, scratch_folder(spark, "rules"))


def decoded_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the workbooks directly from their input table."""
    return workbooks.decode_workbooks(
        ensure_parallelism(table(spark, data_dir, "workbooks"))
    )


def write_delivery_folder(spark: SparkSession, data_dir: str) -> str:
    """Extract the workbooks to files and return their directory."""
    delivery_dir = scratch_folder(spark, "delivery")
    workbooks.unpack_archive(table(spark, data_dir, "workbooks"), delivery_dir)
    return delivery_dir
