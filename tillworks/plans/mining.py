"""Jobs that write baskets, association rules and recommendations."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import MIN_CONFIDENCE, MIN_LIFT, MIN_SUPPORT
from tillworks.operators import baskets, recommend, rules
from tillworks.operators.itemsets import frequent_itemsets
from tillworks.plans.job import JobReport, Source, load, report
from tillworks.sources.exports import with_rule_text, write_rules
from tillworks.sources.tables import read_table, write_table


def export_rules(
    spark: SparkSession,
    clean: Source,
    export: str,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
    min_confidence: float = MIN_CONFIDENCE,
    item: str = "description",
    table: str | None = None,
    allow_empty: bool = False,
) -> JobReport:
    """Mine rules between products on the same invoice and overwrite the rules CSV export.

    Item names containing commas are ambiguous in the export. Pass ``table`` to also write the rules
    with their item arrays. Input with no items raises an error unless ``allow_empty`` is set.
    """
    lines = load(spark, clean)
    basket_items = baskets.basket_lines(lines, item=item)
    if not allow_empty and lines.filter(F.col(item).isNotNull()).isEmpty():
        raise ValueError(f"No clean line has a {item}, so there is nothing to mine")
    itemsets = frequent_itemsets(basket_items, min_support)
    rules_df = rules.strong_rules(itemsets, min_lift, min_confidence)
    if table:
        write_table(rules_df, table)
    path = write_rules(rules_df, export)
    return report(
        path,
        with_rule_text(rules_df),
        itemsets=itemsets.count(),
        rules=rules_df.count(),
    )


def store_baskets(spark: SparkSession, clean: Source, table: str) -> JobReport:
    """Overwrite the basket table, which has one set of products per invoice."""
    write_table(baskets.build_baskets(load(spark, clean)), table)
    baskets_df = read_table(spark, table)
    return report(table, baskets_df, baskets=baskets_df.count())


def store_matrix(
    spark: SparkSession, clean: Source, matrix: str, vocabulary: str
) -> JobReport:
    """Overwrite the sparse invoice-by-product matrix and the vocabulary used to decode it."""
    basket_items = baskets.basket_lines(load(spark, clean))
    write_table(baskets.vocabulary(basket_items), vocabulary)
    write_table(
        baskets.encode_baskets(basket_items, read_table(spark, vocabulary)), matrix
    )
    return report(matrix, read_table(spark, matrix))


def store_recommendations(
    spark: SparkSession, clean: Source, table: str, limit: int = 10
) -> JobReport:
    """Mine rules and overwrite the table of "frequently bought together" recommendations."""
    write_table(
        recommend.recommend(rules.basket_rules(load(spark, clean)), limit=limit), table
    )
    return report(table, read_table(spark, table))
