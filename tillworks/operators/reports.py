"""Sales, product and segment reports over cleaned lines.

In reports that cover every country, the row with a null country is the grand total across all
lines, including those with no country.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import month_index, month_start
from tillworks.functions.money import (
    as_decimal,
    format_count,
    format_money,
    money_sum,
    round_money,
)
from tillworks.functions.numbers import safe_ratio
from tillworks.operators.cleaning import (
    drop_undated,
    with_account_number,
    with_customer_key,
)
from tillworks.operators.columns import drop_nulls
from tillworks.operators.joins import Dimension
from tillworks.operators.ordering import with_rank, top_per_group
from tillworks.operators.segmentation import SEGMENTS, with_segment
from tillworks.session import checkpoint


def filter_country(lines: DataFrame, country: str | None = None) -> DataFrame:
    """Filter lines to an exact country match, or return all lines if ``country`` is ``None``."""
    return lines if country is None else lines.filter(F.col("country") == country)


def list_countries(lines: DataFrame) -> DataFrame:
    """Return the distinct non-null countries, sorted by name."""
    return drop_nulls(lines, "country").select("country").distinct().orderBy("country")


def customers_in_country(lines: DataFrame, country: str | None = None) -> DataFrame:
    """Return the distinct IDs, as strings, of customers with a line in the country."""
    return (
        with_customer_key(filter_country(lines, country))
        .select("customer_id")
        .distinct()
    )


def segments_in_country(
    segments: DataFrame, lines: DataFrame, country: str | None = None
) -> DataFrame:
    """Return the scored customers who bought in the country. Scores still cover all countries."""
    if country is None:
        return segments
    return segments.join(
        customers_in_country(lines, country), "customer_id", "left_semi"
    )


def _with_overall_group(df: DataFrame) -> DataFrame:
    """Emit each row once with a null country, and again with its own country if it has one."""
    countries = F.array_distinct(F.array("country", F.lit(None)))
    return df.withColumn("country", F.explode(countries))


def _orders(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Pre-aggregate revenue per customer and invoice so distinct counts process far fewer rows."""
    return lines.groupBy(*keys, "customer_id", "invoice").agg(
        money_sum().alias("revenue")
    )


def _kpis(orders: DataFrame, revenue: Column, *keys: str) -> DataFrame:
    totals = orders.groupBy(*keys).agg(
        revenue.alias("total_revenue"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct("invoice").alias("orders"),
    )
    return totals.withColumn("avg_order_value", safe_ratio("total_revenue", "orders"))


def _country_and_overall_kpis(orders: DataFrame, revenue: Column) -> DataFrame:
    """Compute :func:`_kpis` per country and overall. An all-null row guarantees the overall row."""
    placeholder = orders.sparkSession.range(1, numPartitions=1).select()
    expanded = _with_overall_group(orders).unionByName(
        placeholder, allowMissingColumns=True
    )
    return _kpis(expanded, revenue, "country")


def sales_kpis(lines: DataFrame, country: str | None = None) -> DataFrame:
    """Return one row of revenue, customers, orders and average order value; zeros if no match.

    Revenue is rounded to four decimals. Lines without an invoice count toward revenue, not orders.
    """
    return _kpis(
        _orders(filter_country(lines, country)), round_money(money_sum("revenue"))
    )


def kpis_by_country(lines: DataFrame) -> DataFrame:
    """Compute :func:`sales_kpis` per country and overall. The overall row is always present."""
    return _country_and_overall_kpis(
        _orders(lines, "country"), round_money(money_sum("revenue"))
    )


def format_kpis(kpis: DataFrame, symbol: str = "£") -> DataFrame:
    """Add the KPIs as display strings, rounded from their exact decimal amounts."""
    revenue = as_decimal("total_revenue")
    order_value = F.zeroifnull(
        F.try_divide(revenue, F.col("orders").cast("decimal(14,0)"))
    )
    return kpis.withColumns(
        {
            "revenue_text": format_money(revenue, symbol),
            "customers_text": format_count("total_customers"),
            "order_value_text": format_money(order_value, symbol),
        }
    )


def monthly_kpis(lines: DataFrame) -> DataFrame:
    """Compute KPIs per month and country, with the revenue from one and twelve months earlier."""
    orders = drop_undated(lines).transform(
        _orders, month_start("invoice_date").alias("sale_month"), "country"
    )
    month_window = Window.partitionBy("country").orderBy(month_index("sale_month"))

    def lag_revenue(months: int) -> Column:
        return F.max("total_revenue").over(month_window.rangeBetween(-months, -months))

    return _kpis(
        _with_overall_group(orders), money_sum("revenue"), "sale_month", "country"
    ).withColumns(
        {
            "previous_month_revenue": lag_revenue(1),
            "previous_year_revenue": lag_revenue(12),
        }
    )


def product_revenue(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum revenue per stock code, labelled with its lexicographically greatest description.

    Lines with a null stock code form one group.
    """
    # A max over strings forces a sort-based aggregation, so pre-aggregate by description first.
    totals = lines.groupBy(*by, "stockcode", "description").agg(
        money_sum().alias("total_revenue")
    )
    return labelled_revenue(totals, by)


def labelled_revenue(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`product_revenue` in one aggregation, as a streaming query allows only one."""
    return lines.groupBy(*by, "stockcode").agg(
        F.max("description").alias("description"),
        round_money(money_sum()).alias("revenue"),
    )


def _best_seller_order() -> list[Column]:
    return [F.desc("revenue"), F.asc_nulls_last("stockcode")]


def best_sellers(
    products: DataFrame, by: Sequence[str] = (), limit: int = 10
) -> DataFrame:
    """Return each group's top :func:`product_revenue` rows, breaking ties by stock code."""
    ranked = top_per_group(products, by, _best_seller_order(), limit)
    return ranked.select(*by, "position", "stockcode", "description", "revenue")


def top_products(
    lines: DataFrame, country: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue in the country."""
    return best_sellers(product_revenue(filter_country(lines, country)), limit=limit)


def ranked_catalogue(lines: DataFrame) -> DataFrame:
    """Rank all products by revenue, adding ``position`` and the cumulative revenue share."""
    products = checkpoint(product_revenue(lines)).withColumn(
        "amount", as_decimal("revenue")
    )
    return with_rank(products, _best_seller_order(), weight="amount").select(
        "stockcode",
        "description",
        "revenue",
        F.col("rank").alias("position"),
        safe_ratio("running_weight", "group_weight").alias("running_share"),
    )


def top_products_by_segment(
    lines: DataFrame, segments: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each segment's best sellers with their buyer count and share of segment revenue.

    Buyers are counted only for the top products, which avoids shuffling all purchases.
    """
    purchases = lines.select("customer_id", "stockcode", "description", "total_revenue")
    segmented = with_segment(purchases, segments)
    products = checkpoint(product_revenue(segmented, ["segment"]))
    # A struct join key is null-safe, so lines with a null stock code still match.
    join_key = F.struct("segment", "stockcode").alias("entry")
    top_sellers = Dimension.of(
        best_sellers(products, ["segment"], limit).select("*", join_key)
    )
    buyer_counts = (
        top_sellers.select("entry")
        .join_onto(segmented.select(join_key, "customer_id"), "entry", "left_semi")
        .groupBy("entry")
        .agg(F.count_distinct("customer_id").alias("buyers"))
    )
    totals = products.groupBy("segment").agg(
        money_sum("revenue").alias("segment_revenue")
    )
    return (
        top_sellers.join_onto(buyer_counts, "entry")
        .join(totals, "segment")
        .select(
            "segment",
            "position",
            "stockcode",
            "description",
            "revenue",
            "buyers",
            safe_ratio("revenue", "segment_revenue").alias("revenue_share"),
        )
    )


def segment_counts(segments: DataFrame) -> DataFrame:
    """Count customers per segment, largest first. Empty segments are omitted."""
    counts = segments.groupBy("segment").agg(F.count("*").alias("customers"))
    return counts.orderBy(F.desc("customers"), "segment")


def segment_share(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each segment's ``share`` of customers. Each group has at most one row per segment."""
    total_customers = F.sum("customers").over(Window.partitionBy(*by))
    return counts.withColumn("share", F.col("customers") / total_customers)


def segment_mix(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Count customers per segment, overall and in every country where they made a purchase."""
    locations = with_account_number(drop_nulls(lines, "country")).select(
        "customer_id", "country"
    )
    customer_countries = with_customer_key(
        locations.distinct()
        .groupBy("customer_id")
        .agg(F.collect_list("country").alias("markets"))
    )
    country_groups = F.array_append(
        F.coalesce("markets", F.array()), F.lit(None).cast("string")
    )
    memberships = segments.join(customer_countries, "customer_id", "left").select(
        F.explode(country_groups).alias("country"), "segment"
    )
    counts = memberships.groupBy("country", "segment").agg(
        F.count("*").alias("customers")
    )
    return segment_share(counts, ["country"])


def country_report(lines: DataFrame, segments: DataFrame, limit: int = 10) -> DataFrame:
    """Report KPIs, customers per segment and best sellers, overall and then per country.

    Scans ``lines`` twice (for orders and for products) and ``segments`` once.
    """
    segment_aliases = {
        segment: segment.lower().replace(" ", "_") for segment in SEGMENTS
    }
    orders = checkpoint(_orders(lines, "country"))
    segment_pivot = (
        segment_mix(orders, segments).groupBy("country").pivot("segment", SEGMENTS)
    )
    products = (
        _with_overall_group(
            lines.groupBy("country", "stockcode").agg(money_sum().alias("revenue"))
        )
        .groupBy("country", "stockcode")
        .agg(round_money(money_sum("revenue")).alias("revenue"))
    )
    ranked = F.sort_array(F.collect_list(F.struct("position", "stockcode")))
    top_sellers = (
        top_per_group(products, ["country"], _best_seller_order(), limit)
        .groupBy("country")
        .agg(ranked["stockcode"].alias("top_stockcodes"))
    )
    report = _country_and_overall_kpis(orders, money_sum("revenue"))
    for section in (segment_pivot.sum("customers"), top_sellers):
        same_country = F.col("country").eqNullSafe(F.col("market"))
        renamed = section.withColumnRenamed("country", "market")
        report = report.join(renamed, same_country, "left").drop("market")
    return report.orderBy("country").select(
        "country",
        "total_revenue",
        "total_customers",
        "avg_order_value",
        *(
            F.zeroifnull(segment).alias(alias)
            for segment, alias in segment_aliases.items()
        ),
        F.coalesce("top_stockcodes", F.array()).alias("top_stockcodes"),
    )
