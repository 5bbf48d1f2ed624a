"""Support, confidence and lift, evaluated on integer counts.

In floating point 0.07 * 100 exceeds 7, so an itemset in 7 of 100 baskets would miss a 7% threshold.
Thresholds are therefore converted to exact fractions and compared by cross-multiplication, using
decimals with enough precision for a trillion baskets.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.numbers import as_column

# Long division computes two fractional digits in this base, which exceeds double precision.
_LONG_DIVISION_BASE = 2**36


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**9)


def wide_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two counts as decimals, since the product may exceed 64 bits."""
    return (as_column(left).cast("decimal(18,0)") * as_column(right)).cast(
        "decimal(25,0)"
    )


def _threshold_margin(
    numerator: Column | str, denominator: Column | str, threshold: float
) -> Column:
    fraction = _to_fraction(threshold)
    num, denom = (
        as_column(operand).cast("decimal(26,0)") for operand in (numerator, denominator)
    )
    return num * fraction.denominator - denom * fraction.numerator


def ratio_at_least(
    numerator: Column | str, denominator: Column | str, threshold: float
) -> Column:
    """Return whether the exact ratio of two integers is at least the threshold."""
    return _threshold_margin(numerator, denominator, threshold) >= 0


def ratio_above(
    numerator: Column | str, denominator: Column | str, threshold: float
) -> Column:
    """Return whether the exact ratio of two integers is strictly above the threshold."""
    return _threshold_margin(numerator, denominator, threshold) > 0


def required_count_column(
    total: Column | str, min_ratio: float, min_count: int = 1
) -> Column:
    """Return the exact ceiling of ``total * min_ratio``, or ``min_count`` if that is larger."""
    fraction = _to_fraction(min_ratio)
    scaled = wide_product(total, F.lit(fraction.numerator)) + (fraction.denominator - 1)
    return F.greatest(
        F.call_function("div", scaled, F.lit(fraction.denominator)), F.lit(min_count)
    )


def required_count(total: int, min_ratio: float, min_count: int = 1) -> int:
    """Compute :func:`required_count_column` in Python for a known total."""
    return max(math.ceil(total * _to_fraction(min_ratio)), min_count)


def lift(
    joint_count: Column | str,
    left_count: Column | str,
    right_count: Column | str,
    total: Column | str,
) -> Column:
    """Return the ratio of observed to expected co-occurrence, or null if either side never occurs.

    Uses long division of exact products, so the digits depend only on the value of the fraction.
    Equal fractions therefore yield identical doubles at any scale, which preserves ties in a sort.
    """
    remainder = wide_product(joint_count, total)
    divisor = F.nullifzero(wide_product(left_count, right_count))
    quotient = F.lit(0.0)
    for position in range(3):
        quotient += F.call_function("div", remainder, divisor) / float(
            _LONG_DIVISION_BASE**position
        )
        remainder = (
            remainder % divisor * F.lit(_LONG_DIVISION_BASE).cast("decimal(11,0)")
        )
    return quotient


def lift_at_least(
    joint_count: Column | str,
    left_count: Column | str,
    right_count: Column | str,
    total: Column | str,
    threshold: float,
) -> Column:
    """Return whether the exact :func:`lift` is at least the threshold."""
    return ratio_at_least(
        wide_product(joint_count, total),
        wide_product(left_count, right_count),
        threshold,
    )
