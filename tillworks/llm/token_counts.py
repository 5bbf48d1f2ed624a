"""Count tokens, caching the counts by content digest to avoid re-encoding the same text.

The cache is an append-only Parquet table of ``digest`` and ``n_tokens``, partitioned by
``tokenizer``, the tokenizer's version digest. Concurrent runs may append duplicate entries, which
is harmless because their counts are identical.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.batches import slice_batches
from tillworks.llm.corpus import to_keyed_texts
from tillworks.llm.staging import broadcast_if_small, store, stores_result
from tillworks.llm.tokenizing import ID_TYPE, Vocabulary
from tillworks.sources import files

_COUNTS_SCHEMA = "digest binary, n_tokens long"


@stores_result
def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, appending misses to ``cache``.

    Digests and counts are computed on the normalised text. By default, normalisation only replaces
    null with empty text (zero tokens), because any other change could affect the count. Pass any
    preprocessing used for training, such as standardising line endings, as ``normalise``.

    Null and duplicate IDs are preserved. Empty input returns no rows and does not change the cache.
    """
    partition_path = f"{cache}/tokenizer={vocabulary.version}"
    text = normalise(F.col("text")) if normalise else F.col("text")
    hashed_texts = to_keyed_texts(docs).select(
        "doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    doc_digests = store(
        hashed_texts.select("doc_id", "digest", F.octet_length("text").alias("n_bytes"))
    )

    cached = _read_cached_counts(docs.sparkSession, partition_path)
    misses = broadcast_if_small(
        doc_digests.select("digest").distinct().join(cached, "digest", "anti")
    )
    if not misses.isEmpty():
        distinct_texts = hashed_texts.groupBy("digest").agg(
            F.first("text").alias("text")
        )
        uncached_texts = distinct_texts.join(misses, "digest", "left_semi")
        store(_compute_token_counts(uncached_texts, vocabulary)).write.mode(
            "append"
        ).parquet(partition_path)

    counts = _read_cached_counts(docs.sparkSession, partition_path).distinct()
    return doc_digests.join(counts, "digest").select(
        "doc_id", F.col("n_bytes").cast("long"), "n_tokens"
    )


def _read_cached_counts(spark: SparkSession, path: str) -> DataFrame:
    if files.exists(spark, path):
        return spark.read.schema(_COUNTS_SCHEMA).parquet(path)
    return spark.createDataFrame([], _COUNTS_SCHEMA).limit(0)


def _compute_token_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in slice_batches(batches):
            encode = encode or vocabulary.encoder()
            n_tokens = pc.divide(
                pc.binary_length(encode(batch["text"])), ID_TYPE.itemsize
            )
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": n_tokens})

    return texts.mapInArrow(count_batch_tokens, _COUNTS_SCHEMA)
