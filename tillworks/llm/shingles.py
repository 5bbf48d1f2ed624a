"""Build word shingle sets and their prefixes under global orderings, for prefix filtering.

Each shingle and each set is identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    find_run_starts,
    rows_to_list_array,
    mix64,
    slice_batches,
    hash_words,
)

# The prefilter prefix is extended by one token for every this many tokens in the set.
_PREFILTER_EXTENSION = 25


@dataclass(frozen=True)
class Similarity:
    """Two sets of ``words``-word shingles match at a Jaccard similarity of ``percent`` or more."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and the percentage must be 1 to 100"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of tokens a set of this size shares with any matching set."""
        return -(-size * self.percent // 100)

    def prefix_length(self, size: int) -> int:
        """Return the prefix length at which matching sets share a token under any global order."""
        return size - self.least_overlap(size) + 1

    def prefix_size(self, size: Column) -> Column:
        """Return :meth:`prefix_length` as a column expression."""
        return F.floor(size.cast("long") * (100 - self.percent) / 100).cast("int") + 1

    def is_reached(self, overlap: Column, size_sum: Column) -> Column:
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return (100 + self.percent) * overlap.cast(
            "long"
        ) >= self.percent * size_sum.cast("long")


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    hashes, offsets = hash_words(texts)
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.insert(hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    count = len(padded) - shingle_size + 1
    shingles = np.zeros(count, np.uint64)
    for position, weight in enumerate(
        mix64(np.arange(1, shingle_size + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        shingles += padded[position : position + count] * weight

    word_counts = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(word_counts)) * (shingle_size - 1)
    ends = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    sorted_shingles = (np.sort(shingles[start:end]) for start, end in zip(starts, ends))
    return [tokens[find_run_starts(tokens)] for tokens in sorted_shingles]


def summarise_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's ``set_id`` (null for an empty set), ``size`` and prefilter columns.

    ``screen`` is an extended prefix in hash order. The first tokens shared by two matching sets
    appear in both prefixes, so a set can only have a match if at most ``spare`` of its prefix
    tokens are absent from every other prefix.
    """

    def get_prefilter_prefix(tokens: np.ndarray) -> np.ndarray:
        return tokens[
            : similarity.prefix_length(len(tokens))
            + len(tokens) // _PREFILTER_EXTENSION
        ]

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], similarity.words)
            sizes = np.array([len(tokens) for tokens in sets])
            prefixes = rows_to_list_array(
                [get_prefilter_prefix(tokens) for tokens in sets], np.int64
            )
            min_shared = 1 + similarity.least_overlap(sizes) // _PREFILTER_EXTENSION
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "set_id": pa.array(_set_ids(sets), mask=sizes == 0),
                    "size": sizes,
                    "screen": prefixes,
                    "spare": prefixes.value_lengths().to_numpy() - min_shared,
                }
            )

    schema = "doc_id long, row_key long, set_id long, size long, screen array<long>, spare long"
    return texts.mapInArrow(summarise_batches, schema)


def build_sets_with_prefixes(
    texts: DataFrame, similarity: Similarity, n_orderings: int
) -> DataFrame:
    """Compute each text's ``set_id``, ``tokens`` in hash order, and ``prefixes``.

    There is one prefix for each of ``n_orderings`` independent random orderings. Prefix hashes are
    truncated to 32 bits, which can cause false positives but never false negatives.
    """

    def compute_prefixes(tokens: np.ndarray) -> np.ndarray:
        seeds = np.arange(n_orderings, dtype=np.uint64)[:, None]
        return np.sort(mix64(tokens + seeds))[
            :, : similarity.prefix_length(len(tokens))
        ]

    def build_set_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], similarity.words)
            prefixes = rows_to_list_array(
                [prefix for tokens in sets for prefix in compute_prefixes(tokens)],
                np.int32,
            )
            yield pa.record_batch(
                {
                    "set_id": _set_ids(sets),
                    "tokens": rows_to_list_array(sets, np.int64),
                    "prefixes": pa.ListArray.from_arrays(
                        np.arange(len(sets) + 1) * n_orderings, prefixes
                    ),
                }
            )

    schema = "set_id long, tokens array<long>, prefixes array<array<int>>"
    return texts.select("text").mapInArrow(build_set_batches, schema)


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64, len(sets)).view(
        np.int64
    )
