"""Lenient numeric helpers: invalid input becomes null, with or without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(number: Column | str) -> Column:
    """Return whether the number is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < float("inf")


def is_positive(number: Column | str) -> Column:
    """Return whether the number is positive, excluding NaN, which Spark orders above any number."""
    return (as_column(number) > 0) & ~F.isnan(number)


def to_number(text: Column | str) -> Column:
    """Parse a double with optional sign, exponent and space padding. Invalid text yields null.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats.
    """
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def to_account_number(value: Column | str) -> Column:
    """Truncate an ID to an integer-valued double. Anything but a finite number yields null."""
    number = as_column(value).try_cast("double")
    return F.coalesce(
        number.try_cast("bigint").cast("double"), F.when(is_finite(number), number)
    )


def normalize_id(value: Column | str) -> Column:
    """Return :func:`to_account_number` as a string at any size: ``13085.0`` yields ``"13085"``."""
    number = as_column(value).try_cast("double")
    overflow_fallback = F.when(is_finite(number), F.format_string("%.0f", number))
    return F.coalesce(number.try_cast("bigint").cast("string"), overflow_fallback)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning 0 if either operand is null or the denominator is zero."""
    quotient = F.try_divide(as_column(numerator).cast("double"), denominator)
    return F.coalesce(quotient, F.lit(0.0))
