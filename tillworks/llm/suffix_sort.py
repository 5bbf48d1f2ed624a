"""Sort suffixes within a single task, comparing them by polynomial hashes of their prefixes.

Each comparison finds the longest common prefix (LCP) by binary search on the hashes and then
compares one symbol, so it costs O(log length) regardless of how similar the suffixes are. All
comparisons in a merge sort step are vectorised.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from tillworks.llm.batches import find_run_starts

_PRIME = 2**31 - 1


class _HashedSuffixes:
    """A matrix of suffixes, one per row, with precomputed hashes of all their prefixes."""

    def __init__(self, symbols: np.ndarray, base: int):
        self.symbols = symbols
        self.width = symbols.shape[1]
        hashes = np.zeros((self.width + 1, len(symbols)), np.int32)
        for length, column in enumerate(symbols.T):
            hashes[length + 1] = (hashes[length] * np.int64(base) + column) % _PRIME
        self.hashes = np.ascontiguousarray(hashes.T)

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self.width.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), self.width)
            hashes_match = self.hashes[left, candidate] == self.hashes[right, candidate]
            lcp = np.where(hashes_match, candidate, lcp)
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts before the right, breaking ties by row index."""
        position = np.minimum(self.common_length(left, right), self.width - 1)
        left_symbols = self.symbols[left, position]
        right_symbols = self.symbols[right, position]
        return np.where(
            left_symbols == right_symbols, left < right, left_symbols < right_symbols
        )


def suffix_array(
    symbols: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices sorted by bucket and symbols, and the corresponding LCP array.

    The result is verified against the actual symbols. If a hash collision corrupted the sort, it is
    retried with a different base, so the result is always exact.
    """
    for attempt in count():
        suffixes = _HashedSuffixes(symbols, _hash_base(attempt))
        order = _merge_sort(suffixes, buckets)
        positions = np.flatnonzero(buckets[order[1:]] == buckets[order[:-1]]) + 1
        previous = order[positions - 1]
        current = order[positions]
        lcp = np.zeros(len(order), np.int64)
        lcp[positions] = suffixes.common_length(previous, current)

        is_equal = symbols[previous] == symbols[current]
        exact_lcp = np.where(
            is_equal.all(axis=1), suffixes.width, is_equal.argmin(axis=1)
        )
        if (
            np.array_equal(np.sort(order), np.arange(len(order)))
            and np.array_equal(lcp[positions], exact_lcp)
            and suffixes.precedes(previous, current).all()
        ):
            return order, lcp


def _hash_base(attempt: int) -> int:
    return int(np.random.default_rng(attempt).integers(2**16, _PRIME))


def _merge_sort(suffixes: _HashedSuffixes, buckets: np.ndarray) -> np.ndarray:
    """Sort the suffixes within each bucket using bottom-up merge sort.

    A suffix's index in a merged run is its index in its own run plus its rank in the sibling run.
    """
    order = np.argsort(buckets, kind="stable")
    bounds = np.append(find_run_starts(buckets[order]), len(order))
    sizes = np.diff(bounds)
    bucket_starts = np.repeat(bounds[:-1], sizes)
    bucket_ends = np.repeat(bounds[1:], sizes)
    index_in_bucket = np.arange(len(order)) - bucket_starts

    width = 1
    while width < sizes.max(initial=0):
        sibling_starts = bucket_starts + ((index_in_bucket // width) ^ 1) * width
        positions = np.flatnonzero(sibling_starts < bucket_ends)
        rows = order[positions]
        starts = sibling_starts[positions]
        low = starts.copy()
        high = np.minimum(starts + width, bucket_ends[positions])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_before = suffixes.precedes(order[middle], rows[active])
            low[active[is_before]] = middle[is_before] + 1
            high[active[~is_before]] = middle[~is_before]
        order[positions - width * (starts < positions) + (low - starts)] = rows
        width *= 2
    return order
