"""Pack documents into fixed-size training sequences using sum-of-squares bin packing.

The heuristic (Csirik et al., 2006) balances the number of open sequences at each remaining
capacity, so that a piece of any length is likely to find an exact fit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    from_byte_buffers,
    sizes_to_offsets,
    concat_ranges,
    to_byte_buffers,
    slice_batches,
)
from tillworks.llm.corpus import to_keyed_texts
from tillworks.llm.staging import store
from tillworks.llm.tokenizing import ID_TYPE, Vocabulary

SEQUENCE_CAPACITY = 2048


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, the piece's token ids as
    little-endian uint32. Only a document's first piece can be shorter than ``capacity``. Null or
    empty text yields just the EOS token. Rows with a null or duplicate id are processed as usual.
    """
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        suffix, separator = pa.array([eos_bytes, b""], pa.large_binary())
        for batch in slice_batches(batches):
            encode = encode or vocabulary.encoder()
            encoded = pc.binary_join_element_wise(
                encode(batch["text"]), suffix, separator
            )
            yield _build_pieces_batch(batch["doc_id"], encoded, capacity)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return (
        to_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(tokenize_batches, schema)
    )


def _build_pieces_batch(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int
) -> pa.RecordBatch:
    ids, offsets = to_byte_buffers(encoded)
    token_counts = np.diff(offsets) // ID_TYPE.itemsize
    piece_counts = -(-token_counts // capacity)
    row_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        token_counts[row_indices]
        - (piece_counts[row_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": from_byte_buffers(
                ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize
            ).cast(pa.binary()),
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, pieces_per_shard: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, replacing columns of those names.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard``, each packed by one task
    using only their ``length``. Duplicate pieces cause no skew, and every shard follows the
    corpus's length distribution, so sharding costs about one extra sequence per shard. Pieces of
    equal length are interchangeable. Empty input returns no rows.
    """
    numbered = store(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")
        )
    )
    num_shards = max(math.ceil(numbered.count() / pieces_per_shard), 1)

    def pack_shard(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "number"], ascending=False)
        bins, offsets = pack_by_sum_of_squares(shard["length"].to_numpy(), capacity)
        return shard[["number"]].assign(
            sequence_id=bins * num_shards + key[0], offset=offsets
        )

    assignments = (
        numbered.select(
            "number",
            "row.length",
            F.pmod(F.xxhash64("number"), num_shards).alias("shard"),
        )
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInPandas(pack_shard, "number long, sequence_id long, offset long")
    )
    return numbered.join(assignments, "number").select("row.*", "sequence_id", "offset")


def pack_by_sum_of_squares(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin index and offset in that bin.

    Each placement minimizes the sum of squared counts of open bins per remaining capacity, with
    ties going to the tightest fit. A new bin is opened only when the item fits in no open bin: with
    items sorted by descending size, opening a bin just to create a gap never pays off.
    """
    if len(sizes) and not 0 < sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"Lengths must be between 1 and {capacity}")
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    gap_counts = np.zeros(capacity, np.int64)
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    num_bins = 0
    for i, size in enumerate(sizes.tolist()):
        new_gaps = np.flatnonzero(gap_counts[size:])
        if len(new_gaps):
            cost_deltas = (1 - 2 * gap_counts[new_gaps + size]) + (
                2 * gap_counts[new_gaps] + 1
            ) * (new_gaps > 0)
            new_gap = int(new_gaps[cost_deltas.argmin()])
            bin_id = bins_by_gap[new_gap + size].pop()
            gap_counts[new_gap + size] -= 1
        else:
            bin_id = num_bins
            new_gap = capacity - size
            num_bins = num_bins + 1
        if new_gap:
            bins_by_gap[new_gap].append(bin_id)
            gap_counts[new_gap] += 1
        bins[i], offsets[i] = bin_id, capacity - new_gap - size
    return bins, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect its pieces' ``doc_ids`` and ``lengths``."""
    members = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(members.alias("members"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
        )
    )
