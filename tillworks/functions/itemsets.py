"""Itemsets, stored as sorted arrays so that array equality is set equality."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.numbers import as_column

# Matches one comma-separated item, excluding leading and trailing Unicode whitespace.
_ITEM_PATTERN = r"(?U)[^,\s](?:[^,]*[^,\s])?"


def sorted_set(item: Column | str) -> Column:
    """Aggregate the distinct non-null items, in code point order."""
    return F.sort_array(F.collect_set(item))


def format_itemset(items: Column | str) -> Column:
    """Sort the items and join them with ``", "``. Null yields an empty string."""
    return F.concat_ws(", ", F.sort_array(items))


def parse_itemset(text: Column | str) -> Column:
    """Split on commas, trim each item and drop empty ones. Null yields an empty array.

    Order and duplicates are preserved. The format is lossy: a name containing a comma is parsed as
    two items.
    """
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_ITEM_PATTERN), 0)


def contains_all(items: Column | str, required_items: Column | str) -> Column:
    """Return whether ``items`` contains every element of ``required_items``."""
    return F.forall(required_items, lambda item: F.array_contains(items, item))


def items_after(items: Column | str, index: Column | str) -> Column:
    """Return the items after the zero-based ``index``."""
    return F.slice(items, as_column(index) + 2, F.size(items))


def subset_masks(items: Column | str) -> Column:
    """Return a bitmask per non-empty subset of a small itemset, for :func:`select_by_mask`."""
    return F.sequence(F.lit(1), F.pow(F.lit(2), F.size(items)).cast("int") - 1)


def select_by_mask(items: Column | str, mask: Column | str) -> Column:
    """Return the items at the positions whose bits are set in the mask."""
    return F.filter(items, lambda _, position: F.getbit(as_column(mask), position) == 1)
