"""Split texts into segments so that identical windows always share the same anchor.

A window is a substring of ``length`` bytes. Its anchor is its minimizer (Schleimer et al., 2003):
the fixed-size substring with the lowest hash, which depends only on the window's bytes.
A segment is a sequence of consecutive windows with the same anchor.

A run of windows is packed into one 64-bit integer: the start offset of its first window in the high
32 bits, and one past the start offset of its last window in the low 32 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tillworks.llm.batches import (
    find_run_starts,
    mix64,
    to_padded_matrix,
    to_byte_buffers,
    runs,
)
from tillworks.llm.suffix_sort import suffix_array

RUN_SHIFT = 32

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Long texts are processed in blocks. Positions within a block must fit in _POSITION_MASK.
_WINDOWS_PER_BLOCK = 2**16
_POSITION_MASK = np.uint64(2**20 - 1)


class Segments(NamedTuple):
    """Parallel arrays of each segment's anchor hash, anchor offset and half-open window range."""

    anchors: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def runs(self) -> np.ndarray:
        return self.starts << RUN_SHIFT | self.ends


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` bytes. ``anchor_bytes`` affects performance, not results."""

    length: int = 100
    anchor_bytes: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.anchor_bytes < self.length <= _WINDOWS_PER_BLOCK:
            raise ValueError(
                f"Expected 0 < anchor_bytes < length <= {_WINDOWS_PER_BLOCK}"
            )

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.length - self.anchor_bytes

    def segments(self, text: np.ndarray) -> Iterator[Segments]:
        """Yield segments that cover each window of the text exactly once."""
        for block_start in range(0, len(text) - self.length + 1, _WINDOWS_PER_BLOCK):
            block = text[
                block_start : block_start + _WINDOWS_PER_BLOCK + self.length - 1
            ]
            hashes = _sliding_reduce(
                _BYTE_HASHES.take(block), self.anchor_bytes, _combine_hashes
            )
            packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
            minimizers = _sliding_reduce(
                packed, self.reach + 1, lambda left, right, _: np.minimum(left, right)
            )
            starts = find_run_starts(minimizers)
            positions = (minimizers[starts] & _POSITION_MASK).view(np.int64)
            ends = np.append(starts[1:], len(minimizers))
            anchors = hashes[positions].view(np.int64)
            yield Segments(
                anchors, positions - starts, block_start + starts, block_start + ends
            )

    def first_runs(self, segments: pa.Table) -> pa.Table:
        """Return ``row_key`` and ``run`` for each run of first-occurrence windows.

        The input must include all segments for each of its anchors. Suffix arrays are built over
        the bytes starting at each anchor and over the reversed bytes before it. Two windows are
        equal if they have the same anchor at the same offset, and their longest common extensions
        cover the window in both directions.
        """
        segments = segments.sort_by(
            [(name, "ascending") for name in ("order", "row_key", "start")]
        )
        anchors = segments["anchor"].to_numpy()
        offsets = segments["offset"].to_numpy()
        data, bounds = to_byte_buffers(segments["bytes"].combine_chunks())
        positions = bounds[:-1] + offsets
        suffix_lengths = np.diff(bounds) - offsets
        reversed_prefixes = to_padded_matrix(
            data[::-1], len(data) - positions, offsets, self.reach
        )
        forward = suffix_array(
            to_padded_matrix(data, positions, suffix_lengths, self.length), anchors
        )
        backward = suffix_array(reversed_prefixes, anchors)

        # One column per distance before the anchor, descending, plus a sentinel to terminate runs.
        is_first = np.zeros((len(anchors), self.reach + 2), bool)
        for distance in range(self.reach + 1):
            valid_rows = np.flatnonzero(
                (distance <= offsets) & (self.length - distance <= suffix_lengths)
            )
            forward_ids = _prefix_class_ids(*forward, self.length - distance)[
                valid_rows
            ]
            backward_ids = _prefix_class_ids(*backward, distance)[valid_rows]
            is_duplicate = pd.Index(
                backward_ids * (len(anchors) + 1) + forward_ids
            ).duplicated()
            is_first[valid_rows[~is_duplicate], self.reach - distance] = True

        run_starts, run_ends = runs(is_first.ravel())
        rows, columns = np.divmod(run_starts, self.reach + 2)
        starts = (segments["start"].to_numpy() + offsets)[rows] - self.reach + columns
        packed_runs = starts << RUN_SHIFT | (starts + run_ends - run_starts)
        return pa.table({"row_key": segments["row_key"].take(rows), "run": packed_runs})

    def repeated_spans(
        self, size: int, first_runs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and ends of the byte spans covered by windows outside ``first_runs``."""
        run_starts, run_ends = np.divmod(np.sort(first_runs), 1 << RUN_SHIFT)
        starts = np.append(0, run_ends)
        ends = np.append(run_starts, size - self.length + 1)
        starts, ends = starts[starts < ends], ends[starts < ends] + self.length - 1
        merge_indices = np.flatnonzero(ends[:-1] >= starts[1:])
        return np.delete(starts, merge_indices + 1), np.delete(ends, merge_indices)


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span on each pass."""
    span = 1
    while step := min(span, width - span):
        values = combine(values[:-step], values[step:], step)
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    return left * np.uint64(pow(_HASH_MULTIPLIER, step, 2**64)) + right


def _prefix_class_ids(order: np.ndarray, lcp: np.ndarray, length: int) -> np.ndarray:
    """Return a class ID per suffix, shared by suffixes whose first ``length`` symbols match."""
    class_ids = np.empty(len(order), np.int64)
    class_ids[order] = np.cumsum(lcp < length)
    return class_ids
