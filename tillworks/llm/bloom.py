"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts without storing keys.

A count is quantised to a ``level``, its bit length, and its key is inserted once for each level up
to that. A lookup probes successive levels until one is missing. A false positive can only
overestimate a level, which happens for about 1% of keys.

The filter is sharded by key range so that tasks can build shards independently. All bits of an
entry lie in one machine word, so each probe takes a single memory access.
"""

from __future__ import annotations

import numpy as np

from tillworks.llm.batches import mix64

_BITS_PER_ENTRY = 12
_NUM_HASHES = 5
_WORD_BITS = 64
_MAX_LEVEL = 62
_HALF_WORD_BITS = np.uint64(32)

# Each level is represented by the geometric mean of its minimum and maximum counts.
_LEVEL_MIN_COUNTS = 2.0 ** np.arange(_MAX_LEVEL)
LEVEL_COUNTS = np.append(0.0, np.sqrt(_LEVEL_MIN_COUNTS * (2 * _LEVEL_MIN_COUNTS - 1)))


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition unsigned 64-bit keys, returning shard IDs that preserve key order."""
    return _scale_to_range(keys, np.uint64(num_shards))


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard from distinct keys, as an array of 64-bit words sized to fit them."""
    levels = np.frexp(counts)[1]
    words = np.zeros(1 + int(levels.sum()) * _BITS_PER_ENTRY // _WORD_BITS, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        word_indices, masks = _word_indices_and_masks(
            keys, level, np.uint64(len(words))
        )
        np.bitwise_or.at(words, word_indices, masks)
        keys = keys[levels > level]
        levels = levels[levels > level]
    return words


def lookup_levels(
    words: np.ndarray, shard_offsets: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return each key's level, or 0 if absent. ``shard_offsets`` delimits shards in ``words``."""
    shard_ids = assign_shards(keys, len(shard_offsets) - 1)
    shard_sizes = np.diff(shard_offsets).astype(np.uint64)
    levels = np.zeros(len(keys), np.int8)
    active_indices = np.arange(len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        word_indices, masks = _word_indices_and_masks(
            keys, level, shard_sizes[shard_ids]
        )
        hits = np.flatnonzero(
            words[shard_offsets[shard_ids] + word_indices] & masks == masks
        )
        if not len(hits):
            break
        active_indices = active_indices[hits]
        keys = keys[hits]
        shard_ids = shard_ids[hits]
        levels[active_indices] = level
    return levels


def _word_indices_and_masks(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its shard and its bitmask at the given level."""
    hashes = mix64(keys + np.uint64(level))
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_NUM_HASHES):
        masks |= np.uint64(1) << (
            hashes >> np.uint64(6 * i) & np.uint64(_WORD_BITS - 1)
        )
    return _scale_to_range(hashes, shard_sizes), masks


def _scale_to_range(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return ((hashes >> _HALF_WORD_BITS) * sizes >> _HALF_WORD_BITS).view(np.int64)
