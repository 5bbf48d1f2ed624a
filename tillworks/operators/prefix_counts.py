"""Itemset support counting within a single task, using a prefix tree."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

_STEPS_AT_ONCE = 200_000
# Larger than any item ID, and odd with well-mixed bits so that keys hash evenly.
_STRIDE = 2_654_435_761

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_sets(sets: pa.Table, baskets: pa.Table) -> pa.Table:
    """Count the ``baskets`` containing each ``set``, omitting itemsets with no matches.

    The ``ids`` and ``held`` lists must be sorted ascending. Each matched prefix is extended with
    the basket's later items, so the cost does not depend on how many itemsets share that prefix.
    """
    prefixes, set_levels, set_indices = _build_prefix_index(sets["ids"])
    counts = [np.zeros(len(level), np.int64) for level in prefixes]
    has_children = [np.zeros(len(level), bool) for level in prefixes]
    for flags, child_keys in zip(has_children, prefixes[1:]):
        flags[child_keys.to_numpy() // _STRIDE] = True

    items, starts, sizes = _flatten_lists(baskets["held"])
    stack = [(0, np.zeros_like(starts), starts, sizes)] if prefixes else []
    while stack:
        level, prefix, starts, sizes = stack.pop()
        if sizes.sum() > _STEPS_AT_ONCE and len(sizes) > 1:
            halves = slice(len(sizes) // 2), slice(len(sizes) // 2, None)
            stack += [
                (level, prefix[half], starts[half], sizes[half]) for half in halves
            ]
            continue
        row_indices = np.arange(len(sizes)).repeat(sizes)
        item_indices = (
            np.arange(len(row_indices)) + (starts + sizes - sizes.cumsum())[row_indices]
        )
        nodes = prefixes[level].get_indexer(
            prefix[row_indices] * _STRIDE + items[item_indices]
        )
        matches = np.flatnonzero(nodes >= 0)
        np.add.at(counts[level], nodes[matches], 1)
        if len(matches := matches[has_children[level][nodes[matches]]]):
            next_starts = item_indices[matches] + 1
            ends = (starts + sizes)[row_indices[matches]]
            stack.append((level + 1, nodes[matches], next_starts, ends - next_starts))

    support_counts = np.zeros(sets.num_rows, np.int64)
    for level, level_counts in enumerate(counts):
        support_counts[set_levels == level] = level_counts[
            set_indices[set_levels == level]
        ]
    return pa.table({"set": sets["set"], "baskets": support_counts}).filter(
        support_counts > 0
    )


def _build_prefix_index(
    sets: pa.ChunkedArray,
) -> tuple[list[pd.Index], np.ndarray, np.ndarray]:
    """Return the distinct prefixes of each length, and each full itemset's level and index.

    A prefix is keyed by the index of its parent prefix and by its last item.
    """
    items, starts, sizes = _flatten_lists(sets)
    prefixes, set_indices = [], np.zeros_like(starts)
    for level in range(sizes.max(initial=0)):
        has_item = sizes > level
        keys = set_indices[has_item] * _STRIDE + items[starts[has_item] + level]
        set_indices[has_item], unique_keys = pd.factorize(keys)
        prefixes.append(pd.Index(unique_keys))
    return prefixes, sizes - 1, set_indices


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened values, and the start offset and length of each list."""
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(), sizes.cumsum() - sizes, sizes
