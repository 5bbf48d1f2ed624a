"""Deduplicate long substrings using a sparse, distributed suffix array.

Only suffixes that start at an anchor are sorted (see :mod:`tillworks.llm.segments`), and they are
partitioned by that anchor. The job finds the first occurrence of each window; all others are
duplicates. Cheap aggregations resolve most windows before any suffix is shuffled:

1. A later copy of an entire text contains no first occurrences.
2. If an anchor occurs only once in the corpus, all of its windows are first occurrences.
3. Among identical segments, only the earliest can contain first occurrences. A passage shared by a
   third of the corpus is therefore reduced to one copy before the shuffle.

The remaining suffixes are sorted by :mod:`tillworks.llm.suffix_sort`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    from_byte_buffers,
    sizes_to_offsets,
    concat_ranges,
    to_byte_buffers,
    slice_batches,
)
from tillworks.llm.corpus import doc_id_sort_key, to_keyed_texts
from tillworks.llm.segments import RUN_SHIFT, Segments, Windows
from tillworks.llm.staging import stage_with_stats, skew_join, store, stores_result

_SEGMENTS_PER_BATCH = 20_000


def remove_repeats(
    docs: DataFrame, windows: Windows = Windows(), segments_per_sort: int = 40_000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Windows are compared on the
    original input and never span texts. For every row, returns ``doc_id``, ``n_bytes``, the maximal
    ``removed`` spans as ``start`` and ``end`` byte offsets, and the remaining content in ``kept``.
    ``kept`` is binary because a span boundary can fall inside a multi-byte character.

    Null text is treated as empty, and texts shorter than a window are unchanged. Rows with the same
    ID and text count as one document, but each gets an output row. Null IDs sort last, and ties
    between different texts with the same ID are broken by ``row_key``.
    """
    texts = to_keyed_texts(docs)
    distinct_keys = stage_with_stats(_deduplicate_texts(texts, windows))
    distinct_texts = distinct_keys.join_onto(texts, "row_key", "left_semi", stored=True)
    unique_runs = store(_unique_anchor_runs(distinct_texts, windows))

    unresolved_texts = texts.join(
        distinct_keys.rows.join(unique_runs, "row_key", "left"), "row_key"
    ).filter(F.zeroifnull("settled") < F.col("n_windows"))
    shared_runs = _shared_anchor_runs(unresolved_texts, windows, segments_per_sort)

    joined = texts.join(unique_runs, "row_key", "left").join(
        shared_runs, "row_key", "left"
    )
    runs = F.flatten(F.array_compact(F.array("runs", "found")))
    return _remove_duplicate_spans(
        joined.select("doc_id", "text", runs.alias("runs")), windows
    )


def _deduplicate_texts(texts: DataFrame, windows: Windows) -> DataFrame:
    """Return ``row_key`` and ``n_windows`` for the earliest copy of each text that has a window."""
    n_windows = (F.octet_length("text") - windows.length + 1).alias("n_windows")
    return (
        texts.groupBy(F.unhex(F.sha2("text", 256)), n_windows)
        .agg(F.min(F.struct(doc_id_sort_key(), "row_key")).row_key.alias("row_key"))
        .filter(F.col("n_windows") > 0)
        .select("row_key", "n_windows")
    )


def _iter_segment_batches(
    batch: pa.RecordBatch, windows: Windows
) -> Iterator[tuple[np.ndarray, Segments]]:
    """Yield ``(row indices, segments)`` for a batch of texts, in chunks of bounded size."""
    data, bounds = to_byte_buffers(batch["text"])
    pending, count = [], 0
    for row in range(batch.num_rows):
        for segments in windows.segments(data[bounds[row] : bounds[row + 1]]):
            if count > _SEGMENTS_PER_BATCH:
                yield _concat_segments(pending)
                pending, count = [], 0
            pending.append((np.full(len(segments.starts), row), *segments))
            count += len(segments.starts)
    if pending:
        yield _concat_segments(pending)


def _concat_segments(chunks: list[tuple]) -> tuple[np.ndarray, Segments]:
    rows, *fields = map(np.concatenate, zip(*chunks))
    return rows, Segments(*fields)


def _unique_anchor_runs(texts: DataFrame, windows: Windows) -> DataFrame:
    """Return each text's ``runs`` with a unique anchor, and their window count as ``settled``."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, segments in _iter_segment_batches(batch, windows):
                keys = batch["row_key"].take(rows)
                yield pa.record_batch(
                    {"anchor": segments.anchors, "row_key": keys, "run": segments.runs}
                )

    run_length = F.col("run") % (1 << RUN_SHIFT) - F.shiftright("run", RUN_SHIFT)
    return (
        texts.select("row_key", "text")
        .mapInArrow(extract_anchors, "anchor long, row_key long, run long")
        .groupBy("anchor")
        .agg(F.count("*"), F.min("row_key"), F.min("run"))
        .toDF("anchor", "count", "row_key", "run")
        .filter(F.col("count") == 1)
        .groupBy("row_key")
        .agg(F.collect_list("run").alias("runs"), F.sum(run_length).alias("settled"))
    )


@stores_result
def _shared_anchor_runs(
    texts: DataFrame, windows: Windows, segments_per_sort: int
) -> DataFrame:
    """Return each text's first-occurrence runs for non-unique anchors, as ``found``."""
    segments = store(_deduplicate_segments(_shared_segments(texts, windows)))
    first_runs = _first_occurrence_runs(segments, windows, segments_per_sort)
    return first_runs.groupBy("row_key").agg(F.collect_list("run").alias("found"))


def _shared_segments(texts: DataFrame, windows: Windows) -> DataFrame:
    """Return the segments not already listed in their text's ``runs``, with their bytes."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, bounds = to_byte_buffers(batch["text"])
            text_starts = np.repeat(
                bounds[:-1], batch["runs"].value_lengths().to_numpy()
            )
            is_resolved = np.zeros(len(data), bool)
            is_resolved[
                text_starts + (batch["runs"].flatten().to_numpy() >> RUN_SHIFT)
            ] = True
            for rows, segments in _iter_segment_batches(batch, windows):
                is_shared = ~is_resolved[bounds[rows] + segments.starts]
                rows, segments = rows[is_shared], Segments(
                    *(field[is_shared] for field in segments)
                )
                sizes = segments.ends - segments.starts + windows.length - 1
                content = data[concat_ranges(bounds[rows] + segments.starts, sizes)]
                yield pa.record_batch(
                    {
                        "anchor": segments.anchors,
                        "offset": segments.offsets,
                        "bytes": from_byte_buffers(
                            content, sizes_to_offsets(sizes)
                        ).cast(pa.binary()),
                        "order": batch["order"].take(rows),
                        "row_key": batch["row_key"].take(rows),
                        "start": segments.starts,
                    }
                )

    runs = F.coalesce("runs", F.array()).alias("runs")
    schema = (
        "anchor long, offset long, bytes binary, order long, row_key long, start long"
    )
    with_sort_key = texts.select(
        doc_id_sort_key().alias("order"), "row_key", "text", runs
    )
    return with_sort_key.mapInArrow(extract_segments, schema)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first_position = F.min(F.struct("order", "row_key", "start")).alias("place")
    key_columns = [
        name for name in segments.columns if name not in ("order", "row_key", "start")
    ]
    return (
        segments.groupBy(*key_columns)
        .agg(first_position)
        .select(*key_columns, "place.*")
    )


def _first_occurrence_runs(
    segments: DataFrame, windows: Windows, segments_per_sort: int
) -> DataFrame:
    """Return ``row_key`` and ``run`` for the first-occurrence windows in deduplicated segments.

    A short phrase that appears in many contexts creates a skewed anchor with too many segments for
    one task. Those segments are exploded into individual windows, which partition evenly and can be
    deduplicated with a group-by.
    """
    counts = segments.groupBy("anchor").agg(F.count("*").alias("crowd"))
    skew_flagged = skew_join(
        segments, counts.filter(F.col("crowd") > segments_per_sort), "anchor", "left"
    )

    def find_first_runs(bucket: pa.Table) -> pa.Table:
        return windows.first_runs(bucket)

    n_buckets = max(math.ceil(segments.count() / segments_per_sort), 1)
    non_skewed_runs = (
        skew_flagged.filter(F.col("crowd").isNull())
        .withColumn("sort", F.pmod(F.xxhash64("anchor"), n_buckets))
        .groupBy("sort")
        .applyInArrow(find_first_runs, "row_key long, run long")
    )

    shift = F.explode(F.sequence(F.lit(0), F.length("bytes") - windows.length))
    exploded = skew_flagged.filter(F.col("crowd").isNotNull()).withColumn(
        "shift", shift
    )
    skewed_windows = exploded.select(
        F.substring("bytes", F.col("shift") + 1, windows.length).alias("bytes"),
        "order",
        "row_key",
        (F.col("start") + F.col("shift")).alias("start"),
    )
    run = F.shiftleft("start", RUN_SHIFT) + F.col("start") + 1
    return non_skewed_runs.unionByName(
        _deduplicate_segments(skewed_windows).select("row_key", run.alias("run"))
    )


def _remove_duplicate_spans(texts: DataFrame, windows: Windows) -> DataFrame:
    """Remove the byte spans covered by windows outside each text's first-occurrence ``runs``."""

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            runs = batch["runs"].to_numpy(zero_copy_only=False)
            spans = [
                windows.repeated_spans(len(text), text_runs)
                for text, text_runs in zip(texts, runs)
            ]
            deduplicated = [
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *ends], [*starts, len(text)])
                )
                for text, (starts, ends) in zip(texts, spans)
            ]
            removed = pa.StructArray.from_arrays(
                map(np.concatenate, zip(*spans)), ["start", "end"]
            )
            span_counts = [len(starts) for starts, _ in spans]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "removed": pa.ListArray.from_arrays(
                        sizes_to_offsets(span_counts), removed
                    ),
                    "kept": pa.array(deduplicated, pa.binary()),
                }
            )

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return texts.mapInArrow(remove_spans, schema)
