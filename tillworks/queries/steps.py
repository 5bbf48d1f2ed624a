"""Individual pipeline steps, each run over its full input, for debugging unexpected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions import dates, itemsets, numbers
from tillworks.operators import (
    cleaning,
    columns,
    counts,
    ordering,
    quality,
    quantiles,
    recommend,
    reports,
    rules,
    segmentation,
)
from tillworks.plans import reporting
from tillworks.queries import inputs
from tillworks.session import checkpoint, scratch_folder
from tillworks.sources import exports, schemas, tables, workbooks


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines table."""
    return tables.read_table(spark, inputs.path(data_dir))


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dropped lines partitioned by reason and read them back."""
    quarantine_path = scratch_folder(spark, "quarantine")
    dropped_df = quality.dropped_lines(inputs.table(spark, data_dir))
    tables.write_table(dropped_df, quarantine_path, partition_by=["reason"])
    return tables.read_table(spark, quarantine_path)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the raw lines and reconcile its row count with the source."""
    lines_df = inputs.table(spark, data_dir)
    raw_path = scratch_folder(spark, "raw")
    tables.write_table(lines_df, raw_path)
    return counts.reconcile_counts(lines_df, tables.read_table(spark, raw_path))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines remaining after each cleaning stage."""
    is_clean = cleaning.is_sale()
    return counts.funnel_counts(
        cleaning.with_parsed_date(
            cleaning.conform_lines(inputs.table(spark, data_dir))
        ),
        raw_lines=F.lit(True),
        identified_lines=cleaning.has_customer(),
        uncancelled_lines=cleaning.has_customer() & ~cleaning.is_cancellation(),
        clean_lines=is_clean,
        dated_lines=is_clean & F.col("invoice_date").isNotNull(),
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently loaded raw lines."""
    newest_first = [F.desc("loaded_at"), *schemas.LINE_COLUMNS]
    return ordering.preview(inputs.table(spark, data_dir), 5, newest_first)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the branch workbook lines with the central invoice lines."""
    branch_lines_df = workbooks.workbook_lines(
        inputs.decoded_workbooks(spark, data_dir)
    )
    return columns.union_sources(
        branch_lines_df.drop("extras"), inputs.table(spark, data_dir)
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook header variant with its normalised column name."""
    return workbooks.get_header_variants(inputs.decoded_workbooks(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and rename the raw columns to match the schema required for cleaning."""
    return cleaning.conform_lines(inputs.table(spark, data_dir))


def drop_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw lines that have no customer ID."""
    return cleaning.drop_anonymous(inputs.table(spark, data_dir))


def drop_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop cancellations from the raw lines."""
    return cleaning.drop_cancellations(inputs.table(spark, data_dir))


def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines with a positive quantity and price."""
    return cleaning.keep_positive(inputs.table(spark, data_dir))


def with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add revenue to each raw line. Revenue is negative for most cancellations."""
    return cleaning.with_revenue(inputs.table(spark, data_dir))


def drop_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop clean lines whose date could not be parsed."""
    return cleaning.drop_undated(inputs.sales(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string with its parsed timestamp, accepting all branch formats."""
    parsed = dates.parse_timestamp(
        "invoicedate", list(quality.OTHER_DATE_FORMATS.values())
    )
    lines_df = inputs.table(spark, data_dir)
    return lines_df.select("invoice", "invoicedate", parsed.alias("invoice_date"))


def normalize_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw account number with its normalised customer ID string."""
    accounts_df = (
        inputs.table(spark, data_dir).select("customer_id").distinct().toDF("account")
    )
    return accounts_df.withColumn("customer_id", numbers.normalize_id("account"))


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the latest sale."""
    return segmentation.snapshot_date(inputs.sales(spark, data_dir))


def with_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add recency to each clean line, in whole days before the latest sale."""
    return segmentation.with_recency(inputs.sales(spark, data_dir))


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean lines by ingestion delay, in whole days from sale to load."""
    delay = dates.elapsed_days("invoice_date", "loaded_at").alias("delay_days")
    return (
        inputs.sales(spark, data_dir)
        .groupBy(delay)
        .count()
        .withColumnRenamed("count", "lines")
    )


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value for each customer."""
    return inputs.metrics(spark, data_dir)


def rank_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by order count, breaking ties by ID."""
    return ordering.rank_first(
        inputs.metrics(spark, data_dir), "frequency", out="frequency_rank"
    )


def quintile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer by monetary value quintile."""
    return quantiles.quintile_score(
        inputs.metrics(spark, data_dir), "monetary", "m_score"
    )


def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer by recency quintile, where 5 is the most recent."""
    return segmentation.recency_score(inputs.metrics(spark, data_dir))


def segment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment at the default high-score threshold and at threshold 5."""
    strict = segmentation.segment_label("r_score", "f_score", threshold=5).alias(
        "strict_segment"
    )
    return inputs.segments(spark, data_dir).select("customer_id", "segment", strict)


def order_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the segments in export order."""
    return segmentation.order_segments(checkpoint(inputs.segments(spark, data_dir)))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each segment."""
    return reports.segment_counts(inputs.segments(spark, data_dir))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's share of all customers."""
    return reports.segment_share(segment_counts(spark, data_dir))


def list_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries that have sales."""
    return reports.list_countries(inputs.sales(spark, data_dir))


def filter_country(
    spark: SparkSession, data_dir: str, country: str = inputs.COUNTRY
) -> DataFrame:
    """Filter the clean lines to one country."""
    return reports.filter_country(inputs.sales(spark, data_dir), country)


def customers_in_country(
    spark: SparkSession, data_dir: str, country: str = inputs.COUNTRY
) -> DataFrame:
    """Return the customers with a purchase in the given country."""
    return reports.customers_in_country(inputs.sales(spark, data_dir), country)


def format_kpis(
    spark: SparkSession, data_dir: str, country: str = inputs.COUNTRY
) -> DataFrame:
    """Return one country's KPIs with their formatted display values."""
    return reporting.sales_kpis(spark, inputs.sales(spark, data_dir), country)


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and orders per customer, by country and overall."""
    return reports.kpis_by_country(inputs.sales(spark, data_dir)).select(
        "country",
        numbers.safe_ratio("total_revenue", "total_customers").alias(
            "revenue_per_customer"
        ),
        numbers.safe_ratio("orders", "total_customers").alias("orders_per_customer"),
    )


def basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice and item of each clean line that has both."""
    return inputs.basket_items(spark, data_dir)


def format_itemset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets as formatted strings, with their support."""
    itemset_text = itemsets.format_itemset("items").alias("itemset")
    return inputs.frequent_sets(spark, data_dir).select(itemset_text, "support")


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the rule file through CSV, preserving spaces, commas and quotes."""
    rule_columns = schemas.column_names(schemas.RULE_TEXT)
    return exports.read_csv(
        spark, inputs.write_rule_file(spark, data_dir), rule_columns
    )


def parse_itemset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's raw antecedents string with its parsed items."""
    items = itemsets.parse_itemset("antecedents").alias("antecedent_items")
    return inputs.table(spark, data_dir, "imported_rules").select("antecedents", items)


def to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw metric string in the rule file with its parsed numeric value."""
    raw_rules_df = inputs.table(spark, data_dir, "imported_rules")
    metrics_df = raw_rules_df.unpivot([], list(rules.RULE_METRICS), "figure", "written")
    return metrics_df.withColumn("number", numbers.to_number("written"))


def filter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imported rules whose metrics pass the default thresholds."""
    return rules.filter_rules(inputs.imported_rules(spark, data_dir)).select(
        *rules.RULE_COLUMNS
    )


def explode_consequents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rule and recommended product."""
    exploded_df = recommend.explode_consequents(inputs.imported_rules(spark, data_dir))
    return exploded_df.select("recommended", *rules.RULE_METRICS)


def best_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's best metrics across the rules that recommend it."""
    return recommend.best_rule_metrics(explode_consequents(spark, data_dir))


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products recommended by the imported rules."""
    return recommend.top_recommendations(best_rule_metrics(spark, data_dir))
