"""Tests for Bloom filter error bounds, and for language model scores against exact counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    sort_rows,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)
from tillworks.llm import bloom, language_model


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def extract_ngrams(text, order):
    """Return the n-grams ending at each token, shortest first."""
    tokens = [None, *tokenize(text)]
    ends = range(2, len(tokens) + 1)
    return [
        [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]
        for end in ends
    ]


def brute_force_scores(train_texts, rows, order):
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in extract_ngrams(text, order)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
    smoothing = language_model.Smoothing()

    def get_quantized_count(ngram):
        return bloom.LEVEL_COUNTS[counts[ngram].bit_length()]

    def estimate_probability(ngrams):
        estimate = (get_quantized_count(ngrams[0]) + 0.1) / smoothed_total
        for ngram in ngrams[1:]:
            if context_count := get_quantized_count(ngram[:-1]):
                weight = (
                    smoothing.trust
                    * context_count
                    / (context_count + smoothing.half_trust_count)
                )
                estimate = (
                    weight * get_quantized_count(ngram) / context_count
                    + (1 - weight) * estimate
                )
        return estimate

    for doc_id, text in rows:
        token_counts = [counts[(token,)] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        score = sum(
            math.log10(estimate_probability(ngrams))
            for ngrams in extract_ngrams(text, order)
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), base_score, score


def test_bloom_levels_never_underestimate_and_rarely_overestimate():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=200_000, dtype=np.uint64)
    counts = np.append(rng.zipf(1.5, 100_000).clip(max=2**50), np.zeros(100_000, int))
    shard_masks = [
        (bloom.assign_shards(keys, 3) == shard) & (counts > 0) for shard in range(3)
    ]
    shards = [bloom.build_shard(keys[mask], counts[mask]) for mask in shard_masks]
    levels = bloom.lookup_levels(
        np.concatenate(shards), np.cumsum([0, *map(len, shards)]), keys
    )
    exact_levels = np.array([count.bit_length() for count in counts.tolist()])
    assert (levels >= exact_levels).all() and (levels > exact_levels).mean() < 0.015


@pytest.mark.parametrize("order", [2, 3])
def test_broadcast_and_shuffle_scores_approximate_exact_scores(
    spark, monkeypatch, order
):
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_SHARD", 50_000)
    monkeypatch.setattr(language_model, "_COMMON_ONE_IN", 300)
    rows = with_edge_case_rows(
        [
            *(random_text(n, 300, 20 + n * 10) for n in range(40)),
            random_text(50, 20_000),
        ]
    )
    train_rows = rows[::2]
    model = language_model.train(make_documents_df(spark, train_rows), order)
    assert model.shards > 1 and model.n_tokens == sum(
        len(tokenize(t)) for _, t in train_rows
    )

    docs = make_documents_df(spark, rows)
    broadcast_scores = sort_rows(language_model.score_documents(docs, model))
    shuffle_scores = sort_rows(
        language_model.score_documents(docs, model, broadcast_bytes=0)
    )
    expected = sort_rows(
        brute_force_scores([text for _, text in train_rows], rows, order)
    )
    for broadcast_row, shuffle_row, expected_row in zip(
        broadcast_scores, shuffle_scores, expected, strict=True
    ):
        assert broadcast_row[:3] == shuffle_row[:3] == expected_row[
            :3
        ] and broadcast_row[3] == pytest.approx(expected_row[3])
        assert broadcast_row[3:] == pytest.approx(shuffle_row[3:], rel=1e-12)
        assert broadcast_row[4] == pytest.approx(expected_row[4], rel=0.02, abs=1.5)


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(5)
    phrases = [random_text(seed, 4) for seed in range(40)]
    texts = [" ".join(rng.choices(phrases, k=50)) for _ in range(101)]
    words = texts[0].split()
    rng.shuffle(words)
    model = language_model.train(make_documents_df(spark, enumerate(texts[1:])))
    eval_docs = make_documents_df(spark, [(1, texts[0]), (2, " ".join(words))])
    original, shuffled = sorted(
        language_model.score_documents(eval_docs, model).collect()
    )
    assert original.score > original.base_score > shuffled.score


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = language_model.train(make_documents_df(spark, []))
    scores = language_model.score_documents(
        make_documents_df(spark, [(1, "a b")]), model
    )
    assert sort_rows(scores) == [pytest.approx((1, 3, 0, 0.0, 0.0))]


def test_lookups_are_batched_when_filter_is_too_large_to_broadcast(spark, monkeypatch):
    rows = with_edge_case_rows([random_text(n, 500) for n in range(20)])
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_SHARD", 10_000)
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_BLOCK", 20_000, raising=False)
    model = language_model.train(make_documents_df(spark, rows[:4]))
    docs = make_documents_df(spark, rows)
    expected = sort_rows(language_model.score_documents(docs, model))
    row_counts = []
    original_store = language_model.store

    def store_spy(df):
        stored_df = original_store(df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(language_model, "store", store_spy)
    scores = sort_rows(language_model.score_documents(docs, model, broadcast_bytes=0))
    for actual_row, expected_row in zip(scores, expected, strict=True):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=1e-12
        )
    assert max(row_counts) < 100
