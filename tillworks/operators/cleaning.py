"""Clean raw invoice lines into valid sales. Every step is shuffle-free and supports streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import parse_timestamp
from tillworks.functions.numbers import (
    to_account_number,
    is_finite,
    is_positive,
    normalize_id,
)
from tillworks.operators.columns import conform_schema

CANCELLATION_PREFIX = "C"
REQUIRED_COLUMNS = ("invoice", "quantity", "invoice_date", "price", "customer_id")
SALE_MONTH = "sale_month"
# Metadata key marking a date column that is still an unmaterialised string-parsing expression.
_PARSED_FROM_TEXT = "parsed_from_text"


def has_customer() -> Column:
    """Return whether the line has a customer ID. Guest purchases have a null or NaN ID."""
    return is_finite(F.col("customer_id").try_cast("double"))


def is_cancellation(prefix: str = CANCELLATION_PREFIX) -> Column:
    """Return whether the invoice starts with ``prefix`` (case-sensitive), or false if it is null."""
    return F.col("invoice").isNotNull() & F.col("invoice").cast("string").startswith(
        prefix
    )


def is_sale() -> Column:
    """Return whether the line passes the filters in :func:`clean`."""
    return (
        has_customer()
        & ~is_cancellation()
        & is_positive("quantity")
        & is_positive("price")
    )


def conform_lines(raw_lines: DataFrame) -> DataFrame:
    """Validate the required columns, accepting ``invoicedate`` as an alias of ``invoice_date``."""
    return conform_schema(
        raw_lines, REQUIRED_COLUMNS, {"invoicedate": "invoice_date"}, "The raw table"
    )


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Drop lines without a customer ID."""
    return lines.filter(has_customer())


def drop_cancellations(
    lines: DataFrame, prefix: str = CANCELLATION_PREFIX
) -> DataFrame:
    """Drop lines on cancellation invoices. Lines with a null invoice are kept."""
    return lines.filter(~is_cancellation(prefix))


def keep_positive(
    lines: DataFrame, columns: Sequence[str] = ("quantity", "price")
) -> DataFrame:
    """Keep lines where all the given columns are greater than zero."""
    for name in columns:
        lines = lines.filter(is_positive(name))
    return lines


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add ``total_revenue``, the unrounded product of quantity and price."""
    return lines.withColumn(
        "total_revenue", F.col("quantity") * F.col("price").cast("double")
    )


def with_parsed_date(lines: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Convert ``invoice_date`` to ``timestamp_ntz``. Unparseable strings become null."""
    if dict(lines.dtypes)["invoice_date"] != "string":
        return lines.withColumn(
            "invoice_date", F.col("invoice_date").cast("timestamp_ntz")
        )
    parsed = parse_timestamp("invoice_date", formats).cast("timestamp_ntz")
    return lines.withColumn("invoice_date", parsed).withMetadata(
        "invoice_date", {_PARSED_FROM_TEXT: 1}
    )


def with_sale_month(lines: DataFrame) -> DataFrame:
    """Add ``sale_month``, the first day of the month of sale, or null if the date is null."""
    return lines.withColumn(
        SALE_MONTH, F.trunc(F.col("invoice_date").cast("date"), "month")
    )


def drop_undated(lines: DataFrame) -> DataFrame:
    """Drop cleaned lines with a null date. Supports predicate pushdown on stored tables."""
    if _PARSED_FROM_TEXT in lines.schema["invoice_date"].metadata:
        # Spark would push the filter below the projection and parse every date twice. Exploding a
        # single-element array prevents this, as the filter cannot be pushed through a generator.
        lines = lines.withColumn("invoice_date", F.explode(F.array("invoice_date")))
    return lines.filter(F.col("invoice_date").isNotNull())


def with_account_number(lines: DataFrame) -> DataFrame:
    """Convert ``customer_id`` to an integer, the cheapest grouping key, dropping invalid IDs."""
    account_number = to_account_number("customer_id")
    return lines.filter(account_number.isNotNull()).withColumn(
        "customer_id", account_number
    )


def with_customer_key(lines: DataFrame) -> DataFrame:
    """Normalise ``customer_id`` to an integer string, the customer key used in output tables."""
    return with_account_number(lines).withColumn(
        "customer_id", normalize_id("customer_id")
    )


def clean(raw_lines: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return sales to known customers, with ``total_revenue`` and a parsed ``invoice_date``.

    Drops guest purchases, cancellations and lines without a positive quantity and price. Keeps
    duplicates and lines with a null date or invoice. Other columns pass through unchanged.
    """
    return (
        conform_lines(raw_lines)
        .transform(drop_anonymous)
        .transform(drop_cancellations)
        .transform(keep_positive)
        .transform(with_revenue)
        .transform(with_parsed_date, date_formats)
    )
