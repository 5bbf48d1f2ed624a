"""Mergeable sketches for rolling up approximate distinct counts without rescanning the lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import month_start
from tillworks.functions.money import money_sum
from tillworks.operators.cleaning import drop_undated
from tillworks.operators.columns import drop_nulls


def kpi_summaries(lines: DataFrame, precision: int = 13) -> DataFrame:
    """Compute exact revenue and HyperLogLog customer and invoice sketches by month and country.

    A sketch has ``2 ** precision`` registers. The default uses 8 KB with about 1% relative error.
    """
    # HLL sketches do not accept doubles, and hashing is much cheaper than casting to string.
    customer_hash = F.xxhash64("customer_id")
    return (
        drop_undated(drop_nulls(lines, "country"))
        .groupBy(month_start("invoice_date").alias("sale_month"), "country")
        .agg(
            money_sum().alias("revenue"),
            F.hll_sketch_agg(customer_hash, precision).alias("customers"),
            F.hll_sketch_agg("invoice", precision).alias("orders"),
        )
    )


def roll_up_kpis(summaries: DataFrame) -> DataFrame:
    """Roll up revenue and approximate customer and order counts over all month/country groupings.

    A null month or country marks a total over that dimension. The grand total row always exists.
    """

    def estimate_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(
            f"approx_{sketch_col}"
        )

    aggregates = [
        money_sum("revenue").alias("total_revenue"),
        estimate_distinct("customers"),
        estimate_distinct("orders"),
    ]
    grouping_sets = [["sale_month", "country"], ["sale_month"], ["country"]]
    subtotals = summaries.groupingSets(grouping_sets, "sale_month", "country").agg(
        *aggregates
    )
    return subtotals.unionByName(summaries.agg(*aggregates), allowMissingColumns=True)
