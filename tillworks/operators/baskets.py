"""Build market baskets: the distinct items per invoice, ignoring quantities and duplicate lines.

Items are matched exactly: case and trailing spaces matter, and the empty string is a valid item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.itemsets import contains_all, sorted_set
from tillworks.operators.columns import conform_schema, drop_nulls
from tillworks.operators.joins import Dimension, lookup
from tillworks.operators.ordering import with_rank
from tillworks.session import checkpoint


def basket_lines(
    lines: DataFrame,
    basket: str = "invoice",
    item: str = "description",
    by: Sequence[str] = (),
) -> DataFrame:
    """Select the non-null ``invoice`` and ``item`` pairs used as input for all itemset mining."""
    conformed = conform_schema(lines, [*by, basket, item], table="The clean table")
    pairs = conformed.select(
        *by, F.col(basket).alias("invoice"), F.col(item).alias("item")
    )
    return drop_nulls(pairs, *pairs.columns)


def line_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``lines`` per ``invoice`` and per ``item`` in one scan; the unused key is null."""
    grouped = lines.groupingSets(
        [[*by, "invoice"], [*by, "item"]], *by, "invoice", "item"
    )
    return grouped.agg(F.count("*").alias("lines"))


def build_baskets(
    lines: DataFrame,
    basket: str = "invoice",
    item: str = "description",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per invoice, with its sorted, distinct ``items`` and ``item_count``."""
    invoices = basket_lines(lines, basket, item, by).groupBy(*by, "invoice")
    return invoices.agg(sorted_set("item").alias("items")).withColumn(
        "item_count", F.size("items")
    )


def explode_baskets(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode baskets into one row per item, matching the schema of :func:`basket_lines`."""
    return baskets.select(*by, "invoice", F.explode("items").alias("item"))


def vocabulary(lines: DataFrame) -> DataFrame:
    """Assign each distinct ``item`` a zero-based ``item_index`` in code point order."""
    ranked = with_rank(checkpoint(lines.select("item").distinct()), ["item"])
    return ranked.select("item", (F.col("rank") - 1).cast("int").alias("item_index"))


def encode_baskets(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Encode invoices as sparse multi-hot vectors over the ``items`` from :func:`vocabulary`.

    Each row contains the indices of its non-zero entries and the vocabulary size.
    """
    item_dimension = Dimension.of(items)
    return (
        item_dimension.join_onto(lines, "item")
        .groupBy("invoice")
        .agg(sorted_set("item_index").alias("item_indexes"))
        .withColumn("vocabulary_size", F.lit(item_dimension.count).cast("int"))
    )


def filter_to_itemset_items(
    lines: DataFrame, itemsets: DataFrame, *columns: str
) -> DataFrame:
    """Keep the rows whose ``item`` occurs in the given array columns of ``itemsets``.

    This bounds downstream aggregations by the mined itemsets rather than the full catalogue.
    """
    return lookup(lines, _distinct_items(itemsets, columns), "item", "left_semi")


def nullify_other_items(
    lines: DataFrame, itemsets: DataFrame, *columns: str
) -> DataFrame:
    """Like :func:`filter_to_itemset_items`, but keep unmatched rows with ``item`` set to null."""
    known_items = _distinct_items(itemsets, columns).withColumn("known", F.col("item"))
    return (
        lookup(lines, known_items, "item", "left")
        .drop("item")
        .withColumnRenamed("known", "item")
    )


def _distinct_items(itemsets: DataFrame, columns: Sequence[str]) -> DataFrame:
    return itemsets.select(F.explode(F.concat(*columns)).alias("item")).distinct()


def join_on_containment(
    df: DataFrame, itemsets: DataFrame, superset_col: str, subset_col: str
) -> DataFrame:
    """Join each row to every itemset whose ``subset_col`` is contained in its ``superset_col``.

    Any superset must contain the itemset's first item, so using that item as the join key turns the
    subset test into an equi-join that yields each pair once. The arrays in ``superset_col`` must
    not contain duplicates.
    """
    keyed_itemsets = itemsets.withColumn("_anchor", F.get(subset_col, 0))
    candidates = lookup(
        df.withColumn("_anchor", F.explode(superset_col)), keyed_itemsets, "_anchor"
    )
    return candidates.filter(contains_all(superset_col, subset_col)).drop("_anchor")
