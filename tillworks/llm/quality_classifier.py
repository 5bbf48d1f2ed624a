"""Score document quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Its weights (about 70 kB) are
shipped in the task closure, so every byte of every document is scored without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import byte_network
from tillworks.llm.batches import to_byte_buffers, slice_batches
from tillworks.llm.byte_network import CHUNK_BYTES, ByteNetwork
from tillworks.llm.corpus import to_keyed_texts, deduplicate_labels


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    chunks_per_example: int = 4,
) -> ByteNetwork:
    """Train the network to predict ``quality`` in ``labels`` from the text alone.

    Uses at most ``max_examples`` labelled documents, sampled by hash, and ``chunks_per_example``
    evenly spaced chunks from each: about 16 MB by default. Null ids and labels are skipped, and a
    document with conflicting labels is treated as low quality.
    """
    sampled_labels = (
        deduplicate_labels(labels, "quality")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    relative_positions = (np.arange(chunks_per_example) + 0.5) / chunks_per_example

    def sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks, bounds = byte_network.split_into_chunks(batch["text"])
            indices = bounds[:-1, None] + (
                np.diff(bounds)[:, None] * relative_positions
            ).astype(np.int64)
            serialized = pa.array(
                [doc_chunks.tobytes() for doc_chunks in chunks[indices]]
            )
            yield batch.select(["row_key", "label"]).append_column("chunks", serialized)

    examples = (
        to_keyed_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .mapInArrow(sample_chunks, "row_key long, label int, chunks binary")
        .distinct()
        .orderBy("row_key")
        .limit(max_examples)
        .toArrow()
    )
    chunks = to_byte_buffers(examples["chunks"].combine_chunks())[0].view(np.int16)
    return byte_network.fit(
        chunks.reshape(-1, chunks_per_example, CHUNK_BYTES),
        examples["label"].to_numpy(),
    )


def score_documents(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` from 0 to 1 for every row; higher is better.

    Null text is scored as empty, and identical texts get the same score. Null and duplicate ids
    pass through.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            scores = network.probabilities(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return (
        to_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(score_batches, "doc_id long, score double")
    )
