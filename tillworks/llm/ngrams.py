"""Hash word n-grams to 64-bit keys and compute their exact counts over a corpus.

Each text is tokenised into its words followed by an end token, which also serves as the context for
the first word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillworks.llm.batches import (
    find_run_starts,
    to_list_array,
    mix64,
    concat_ranges,
    slice_batches,
    hash_words,
)
from tillworks.llm.bloom import assign_shards

_END_TOKEN_HASH = np.uint64(1)
_KEYS_PER_BLOCK = 3_000_000


class TokenLayout:
    """The layout of a flat token array, with text boundaries given by ``offsets``."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets
        self.position = concat_ranges(
            np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
        )
        self.previous = np.arange(offsets[-1]) - 1
        self.previous[offsets[:-1]] = offsets[1:] - 1

    def have_ngram(self, order: int) -> np.ndarray:
        """Return a mask of tokens with enough preceding context to end an n-gram of this order."""
        return self.position >= order - 2

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        return np.add.reduceat(values, self.offsets[:-1])


def ngram_keys(texts: pa.Array, order: int) -> tuple[TokenLayout, np.ndarray]:
    """Return the token layout and the keys of all n-grams up to ``order`` ending at each token."""
    word_hashes, offsets = hash_words(texts)
    tokens = TokenLayout(offsets + np.arange(len(offsets)))
    keys = np.empty((order, tokens.offsets[-1]), np.uint64)
    keys[0] = np.insert(word_hashes, offsets[1:], _END_TOKEN_HASH) | np.uint64(1)
    for i in range(order - 1):
        keys[i + 1] = (mix64(keys[i][tokens.previous]) + keys[0]) & ~np.uint64(1)
    return tokens, keys


def is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a mask of unigram keys. Unigram keys are odd and higher-order keys are even."""
    return keys & np.uint64(1) == 1


def partial_counts(texts: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Return partial n-gram counts as rows of ``shard``, ``keys`` and ``counts``.

    Each task pre-aggregates blocks of a few million n-grams, so a frequent n-gram is shuffled only
    once per block.
    """

    def aggregate_block(block: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(block)
        keys.sort()
        run_starts = find_run_starts(keys)
        keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys)).astype(
            np.int32
        )
        shard_ids = assign_shards(keys, num_shards)
        offsets = np.append(find_run_starts(shard_ids), len(keys))
        return pa.record_batch(
            {
                "shard": shard_ids[offsets[:-1]],
                "keys": to_list_array(keys.view(np.int64), offsets),
                "counts": to_list_array(counts, offsets),
            }
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[np.ndarray] = []
        for batch in slice_batches(batches):
            tokens, keys = ngram_keys(batch["text"], order)
            block += [
                order_keys[tokens.have_ngram(n)]
                for n, order_keys in enumerate(keys, start=1)
            ]
            if sum(map(len, block)) >= _KEYS_PER_BLOCK:
                yield aggregate_block(block)
                block = []
        if block:
            yield aggregate_block(block)

    return texts.select("text").mapInArrow(
        count_ngrams, "shard long, keys array<long>, counts array<int>"
    )


def merge_partial_counts(partials: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge rows from :func:`partial_counts` into distinct keys and their total counts."""
    keys, counts = (
        pc.list_flatten(partials[name]).to_numpy() for name in ("keys", "counts")
    )
    sort_indices = keys.argsort(kind="stable")
    run_starts = find_run_starts(keys[sort_indices])
    totals = np.add.reduceat(counts[sort_indices], run_starts, dtype=np.int64)
    return keys[sort_indices[run_starts]].view(np.uint64), totals
