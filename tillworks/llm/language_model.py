"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

Training n-grams are never pruned, so the filter grows with the corpus. It is broadcast if its
measured size is within the broadcast threshold. Otherwise, each block of texts sends each shard one
array of distinct n-grams and receives their quantised counts (levels). Both strategies produce
identical scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import bloom, ngrams
from tillworks.llm.batches import (
    find_run_starts,
    to_list_array,
    rows_to_list_array,
    sizes_to_offsets,
    slice_batches,
)
from tillworks.llm.corpus import to_keyed_texts
from tillworks.llm.staging import skew_join, store, stores_result

FILTER_BROADCAST_BYTES = 256 * 2**20

# Additive smoothing, applied to every word and to one extra entry for out-of-vocabulary words.
_PSEUDO_COUNT = 0.1
_TEXT_BYTES_PER_SHARD = 24 * 2**20
_TEXT_BYTES_PER_BLOCK = 6 * 2**20
# A word is common if it makes up at least 1 in N tokens, so there are at most N common words.
_COMMON_ONE_IN = 4_000_000


@dataclass(frozen=True)
class Smoothing:
    """Interpolation of each n-gram order with the next lower order (Jelinek and Mercer, 1980).

    The weight of the higher order approaches ``trust``, and is half of that when its context has
    been seen ``half_trust_count`` times.
    """

    trust: float = 0.7
    half_trust_count: float = 100.0

    def log_probabilities(
        self, tokens: ngrams.TokenLayout, levels: np.ndarray, unigram_mass: float
    ) -> np.ndarray:
        """Compute the log10 probability of each text from the count levels of its n-grams."""
        counts = bloom.LEVEL_COUNTS[levels[0]]
        probability = (counts + _PSEUDO_COUNT) / unigram_mass
        for order, level in enumerate(levels[1:], start=2):
            context_counts = counts[tokens.previous] * tokens.have_ngram(order)
            # An n-gram cannot outnumber its prefix or suffix; capping corrects many false positives.
            counts = np.minimum(
                bloom.LEVEL_COUNTS[level], np.minimum(context_counts, counts)
            )
            weight_per_count = self.trust / (context_counts + self.half_trust_count)
            probability += weight_per_count * (counts - context_counts * probability)
        return tokens.per_text(np.log10(probability))


@dataclass(frozen=True)
class LanguageModel:
    """A sharded Bloom filter (``shard``, ``bits``) and its vocabulary (``key``, ``count``)."""

    order: int
    shards: int
    filter: DataFrame
    filter_bytes: int
    vocabulary: DataFrame
    n_tokens: int
    n_words: int

    @property
    def unigram_mass(self) -> float:
        return self.n_tokens + _PSEUDO_COUNT * (self.n_words + 1)


def train(docs: DataFrame, order: int = 2) -> LanguageModel:
    """Train a model by counting all n-grams up to ``order``. Empty input gives an empty vocabulary."""
    texts = to_keyed_texts(docs)
    text_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    num_shards = max(math.ceil(text_bytes * order / _TEXT_BYTES_PER_SHARD), 1)

    def build_model_shard(partials: pa.Table) -> pa.Table:
        keys, counts = ngrams.merge_partial_counts(partials)
        is_unigram = ngrams.is_unigram(keys)
        return pa.table(
            {
                "shard": partials["shard"][:1],
                "bits": [bloom.build_shard(keys, counts).tobytes()],
                "key": rows_to_list_array([keys[is_unigram]], np.int64),
                "count": rows_to_list_array([counts[is_unigram]], np.int64),
            }
        )

    model_shards = store(
        ngrams.partial_counts(texts, order, num_shards)
        .groupBy("shard")
        .applyInArrow(
            build_model_shard,
            "shard long, bits binary, key array<long>, count array<long>",
        )
    )
    vocabulary = model_shards.select(F.inline(F.arrays_zip("key", "count")))
    filter_bytes = model_shards.agg(F.zeroifnull(F.sum(F.length("bits")))).first()[0]
    n_tokens, n_words = vocabulary.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    bloom_filter = model_shards.select("shard", "bits")
    return LanguageModel(
        order, num_shards, bloom_filter, filter_bytes, vocabulary, n_tokens, n_words
    )


@stores_result
def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    smoothing: Smoothing = Smoothing(),
    broadcast_bytes: int = FILTER_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the text. ``base_score`` is the same measure under
    a baseline unigram model with exact counts, and ``n_known`` counts the tokens seen in training.
    Null or empty text is scored as a single end token. Null and duplicate ids are preserved.
    """
    texts = to_keyed_texts(docs)
    score_fn = (
        _score_by_broadcast
        if model.filter_bytes <= broadcast_bytes
        else _score_by_shuffle
    )
    scores = score_fn(texts.select("row_key", "text"), model, smoothing)
    deduplicated_scores = scores.groupBy("row_key").agg(F.min("score").alias("score"))
    return (
        _score_unigrams(texts, model)
        .join(deduplicated_scores, "row_key")
        .drop("row_key")
    )


def _score_by_broadcast(
    texts: DataFrame, model: LanguageModel, smoothing: Smoothing
) -> DataFrame:
    order = model.order
    unigram_mass = model.unigram_mass
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        _collect_bloom_filter(model)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens, keys = ngrams.ngram_keys(batch["text"], order)
            indices, unique_keys = pd.factorize(keys.ravel())
            levels = bloom.lookup_levels(*broadcast_filter.value, unique_keys)[
                indices
            ].reshape(keys.shape)
            scores = smoothing.log_probabilities(tokens, levels, unigram_mass)
            yield pa.record_batch({"row_key": batch["row_key"], "score": scores})

    return texts.mapInArrow(score_batches, "row_key long, score double")


def _collect_bloom_filter(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Collect the filter as 64-bit words and shard offsets. An empty shard takes one zero word."""
    sizes = np.ones(model.shards, np.int64)
    for shard, num_bytes in model.filter.select("shard", F.length("bits")).collect():
        sizes[shard] = num_bytes // np.uint64().itemsize
    offsets = sizes_to_offsets(sizes)
    words = np.zeros(offsets[-1], np.uint64)
    for shard, bits in model.filter.toLocalIterator(prefetchPartitions=True):
        words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(bits, np.uint64)
    return words, offsets


def _score_by_shuffle(
    texts: DataFrame, model: LanguageModel, smoothing: Smoothing
) -> DataFrame:
    order = model.order
    num_shards = model.shards
    unigram_mass = model.unigram_mass

    def build_requests(block: pa.Table) -> pa.Table:
        keys = np.sort(
            ngrams.ngram_keys(block["text"].combine_chunks(), order)[1], axis=None
        )
        keys = keys[find_run_starts(keys)]
        shard_ids = bloom.assign_shards(keys, num_shards)
        shard_starts = find_run_starts(shard_ids)
        return pa.table(
            {
                "asker": np.full(len(shard_starts), block["block"][0].as_py()),
                "shard": shard_ids[shard_starts],
                "keys": to_list_array(
                    keys.view(np.int64), np.append(shard_starts, len(keys))
                ),
            }
        )

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        bits = shard["bits"][0].as_py() if shard.num_rows else np.uint64(0).tobytes()
        words = np.frombuffer(bits, np.uint64)
        keys = requests["keys"].combine_chunks()
        indices, unique_keys = pd.factorize(keys.flatten().to_numpy().view(np.uint64))
        levels = bloom.lookup_levels(words, np.array([0, len(words)]), unique_keys)[
            indices
        ]
        level_lists = to_list_array(
            levels, sizes_to_offsets(keys.value_lengths().to_numpy())
        )
        return requests.select(["asker", "shard"]).append_column("levels", level_lists)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        tokens, keys = ngrams.ngram_keys(block["text"].combine_chunks(), order)
        # Shards are range-partitioned, so responses align with the block's sorted distinct keys.
        levels = pc.list_flatten(responses.sort_by("shard")["levels"]).to_numpy()
        indices = np.unique(keys, return_inverse=True)[1].reshape(keys.shape)
        scores = smoothing.log_probabilities(tokens, levels[indices], unigram_mass)
        return pa.table({"row_key": block["row_key"], "score": scores})

    text_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    blocks = (
        texts.withColumn(
            "block",
            F.pmod("row_key", F.lit(math.ceil(text_bytes / _TEXT_BYTES_PER_BLOCK))),
        )
        .repartition("block")
        .dropDuplicates(["block", "row_key"])
        .groupBy("block")
    )
    # Replicate shards to spread the lookups when the input is much larger than the training corpus.
    num_replicas = max(text_bytes * order // (num_shards * _TEXT_BYTES_PER_SHARD), 1)
    replicas = model.filter.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    responses = store(
        blocks.applyInArrow(build_requests, "asker long, shard long, keys array<long>")
        .withColumn("copy", (F.col("asker") % num_replicas).cast("int"))
        .groupBy("shard", "copy")
        .cogroup(replicas.groupBy("shard", "copy"))
        .applyInArrow(probe_shard, "asker long, shard long, levels array<byte>")
    )
    cogrouped = blocks.cogroup(responses.groupBy("asker"))
    return cogrouped.applyInArrow(score_block, "row_key long, score double")


def _score_unigrams(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute exact unigram metrics per row, broadcasting common words and joining the rest."""
    is_common = F.col("count") >= math.ceil(model.n_tokens / _COMMON_ONE_IN)
    common_counts = (
        model.vocabulary.where(is_common).toPandas().set_index("key")["count"]
    )
    broadcast_log_counts = texts.sparkSession.sparkContext.broadcast(
        np.log10(common_counts + _PSEUDO_COUNT)
    )

    def score_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens, keys = ngrams.ngram_keys(batch["text"], 1)
            word_keys = keys[0].view(np.int64)
            log_counts = broadcast_log_counts.value.reindex(word_keys).to_numpy()
            is_rare = np.isnan(log_counts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_tokens": np.diff(tokens.offsets),
                    "common_logs": tokens.per_text(np.where(is_rare, 0.0, log_counts)),
                    "rare": to_list_array(
                        word_keys[is_rare], sizes_to_offsets(is_rare)[tokens.offsets]
                    ),
                }
            )

    schema = (
        "doc_id long, row_key long, n_tokens long, common_logs double, rare array<long>"
    )
    partial_scores = texts.mapInArrow(score_common_words, schema)
    rows = store(partial_scores.withColumn("row", F.monotonically_increasing_id()))
    # A word that is rare in training can still be frequent in the scored texts and skew the join.
    rare_tokens = rows.select("row", F.explode("rare").alias("key"))
    rare_scores = (
        skew_join(rare_tokens, model.vocabulary.where(~is_common), "key", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.zeroifnull("count") + _PSEUDO_COUNT)).alias("rare_logs"),
            F.count_if(F.col("count").isNull()).alias("unknown"),
        )
    )
    log_count_sum = F.col("common_logs") + F.zeroifnull("rare_logs")
    return rows.join(rare_scores, "row", "left").select(
        "doc_id",
        "row_key",
        "n_tokens",
        (F.col("n_tokens") - F.zeroifnull("unknown")).alias("n_known"),
        (log_count_sum - F.col("n_tokens") * math.log10(model.unigram_mass)).alias(
            "base_score"
        ),
    )
