"""Quantity and price outlier detection for cleaned sales lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.columns import drop_nulls
from tillworks.operators.joins import lookup
from tillworks.operators.quantiles import median_bounds
from tillworks.session import checkpoint

_OUTPUT_COLUMNS = (
    "invoice",
    "stockcode",
    "invoice_date",
    "customer_id",
    "quantity",
    "price",
)
_MEASURES = ("quantity", "price")
_DECIMAL_TYPE = "decimal(31,12)"


def outlier_lines(
    lines: DataFrame, quantity_factor: int = 100, price_factor: int = 10
) -> DataFrame:
    """Return cleaned lines flagged ``odd_quantity`` or ``odd_price``, with stock code medians.

    A quantity is an outlier above ``quantity_factor`` times the median. A price is an outlier if it
    is more than ``price_factor`` times above or below the median. Values exactly on a threshold are
    not flagged. Duplicate lines are counted and kept; lines without a stock code are excluded.
    """
    valid_lines = drop_nulls(lines, "stockcode").select(
        *_OUTPUT_COLUMNS, "total_revenue"
    )
    value_counts = checkpoint(valid_lines.groupBy("stockcode", *_MEASURES).count())
    quantity_bounds, price_bounds = (
        median_bounds(value_counts, m, ["stockcode"]) for m in _MEASURES
    )
    medians = {
        f"usual_{m}": F.col(f"lower_{m}") / 2 + F.col(f"upper_{m}") / 2
        for m in _MEASURES
    }
    flags = {
        "odd_quantity": _is_outlier(
            "quantity", lambda x, median: x > median * quantity_factor
        ),
        "odd_price": _is_outlier(
            "price",
            lambda x, median: (x > median * price_factor) | (x * price_factor < median),
        ),
    }
    return (
        lookup(
            valid_lines, quantity_bounds.join(price_bounds, "stockcode"), "stockcode"
        )
        .withColumns(medians | flags)
        .filter(F.col("odd_quantity") | F.col("odd_price"))
        .select(*valid_lines.columns, *medians, *flags)
    )


def _is_outlier(measure: str, predicate: Callable[[Column, Column], Column]) -> Column:
    """Compare twice the value with twice the median, as decimals if they fit, else as doubles.

    Floating-point error can push a price of exactly ten times the median over the threshold.
    """
    values = [F.col(name) for name in (measure, f"lower_{measure}", f"upper_{measure}")]
    decimals = [F.nullifzero(value.try_cast(_DECIMAL_TYPE)) for value in values]
    doubles = [value.cast("double") for value in values]
    return F.coalesce(
        *(predicate(x + x, low + high) for x, low, high in (decimals, doubles))
    )
