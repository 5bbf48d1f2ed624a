"""Monetary sums that do not depend on row order.

The last digits of a floating-point sum vary with partitioning, which is enough to reorder two
customers with equal spend. Each amount is therefore split into whole pounds and an integer number
of 1e-8 pound units. Summing these as doubles is faster than using decimals, and is exact for at
least 180 million amounts. Beyond that, only the last digits can vary.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tillworks.functions.numbers import as_column

MONEY_DECIMAL_TYPE = "decimal(24,4)"
_UNITS_PER_POUND = 1e8


def money_sum(
    amount: Column | str = "total_revenue", over: WindowSpec | None = None
) -> Column:
    """Sum amounts per group or ``over`` a window, ignoring null and NaN. An empty sum is 0.

    An infinite amount makes the sum infinite. Subtotals can be re-aggregated without accumulating
    rounding errors.
    """
    whole_pounds = F.rint(amount)
    fractional_units = F.rint((as_column(amount) - whole_pounds) * _UNITS_PER_POUND)
    pounds, units = (
        F.sum(F.nanvl(part, F.lit(0.0))) for part in (whole_pounds, fractional_units)
    )
    if over is not None:
        pounds = pounds.over(over)
        units = units.over(over)
    return F.coalesce(
        (pounds * _UNITS_PER_POUND + units) / _UNITS_PER_POUND, F.lit(0.0)
    )


def round_money(amount: Column | str) -> Column:
    """Round to four decimal places, the precision used for comparison and ranking."""
    return F.round(amount, 4)


def as_decimal(amount: Column | str) -> Column:
    """Cast to a decimal at the scale of :func:`round_money`, for exact arithmetic."""
    return as_column(amount).try_cast(MONEY_DECIMAL_TYPE)


def format_money(amount: Column | str, symbol: str = "£") -> Column:
    """Format an amount like ``£1,234.50``, rounding half to even, regardless of locale."""
    return F.concat(F.lit(symbol), F.format_number(amount, 2))


def format_count(count: Column | str) -> Column:
    """Format a count with thousands separators, like ``1,234``."""
    return F.format_number(count, 0)
