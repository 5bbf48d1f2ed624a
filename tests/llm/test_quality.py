"""Tests for text statistics against a Python reference, and both quality models on unseen data."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    sort_rows,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)
from tests.support import make_df
from tillworks.llm import (
    byte_network,
    decision_lists,
    quality_classifier,
    quality_rules,
)
from tillworks.llm.text_statistics import text_statistics

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        sum(map(str.isupper, text)),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def spoilt(seed):
    """Generate low-quality text: uppercase for odd seeds, symbol-heavy for even seeds."""
    return (
        random_text(seed, 80).upper()
        if seed % 2
        else random_text(seed, 80).replace(" ", " ## ")
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Make every third document low quality, label the first 150, and add edge-case labels."""
    rows = with_edge_case_rows(
        spoilt(n) if n % 3 == 0 else random_text(n, 60 + n) for n in range(1, 201)
    )
    labels = [(n, int(n % 3 > 0)) for n in range(1, 151)] + [
        (None, 0),
        (4, None),
        (5, 1),
        (999, 0),
    ]
    return rows, make_documents_df(spark, rows), make_df(spark, labels, LABELS_SCHEMA)


def test_text_statistics_match_python_reference(spark):
    texts = [random_text(seed, seed, vocabulary=3) for seed in range(25)]
    texts += [
        "a a a a",
        "ab c d a bc d",
        "<a> | #b\n\n<a> | #b",
        random_text(1, 60_000, vocabulary=60),
    ]
    rows = with_edge_case_rows(texts)
    stats_df = text_statistics(make_documents_df(spark, rows)).drop("row_key")
    assert sort_rows(stats_df) == sort_rows(
        (doc_id, *reference_statistics(text or "")) for doc_id, text in rows
    )


def test_sequential_covering_recovers_both_rules_despite_label_noise(spark):
    rng = random.Random(0)
    features = [[rng.randrange(10) for _ in range(3)] for _ in range(3000)]
    true_labels = [(a > 6 and b <= 2) or c > 8 for a, b, c in features]
    noisy_rows = [
        (*features[n], t, t != (rng.random() < 0.02), n)
        for n, t in enumerate(true_labels)
    ]
    examples = make_df(
        spark, noisy_rows, "a int, b int, c int, truth boolean, label boolean, n int"
    )
    rules = decision_lists.learn_rules(
        examples, list("abc"), F.col("label"), F.col("n") % 3 == 0
    )
    assert [len(rule.conditions) for rule in rules] == [1, 2]
    sql_predicate = F.expr(" OR ".join(f"({rule})" for rule in rules))
    for prediction in (decision_lists.first_match(rules).isNotNull(), sql_predicate):
        assert examples.filter(prediction != F.col("truth")).isEmpty()


def test_learned_rules_drop_only_low_quality_documents_including_unlabeled(corpus):
    rows, docs, labels = corpus
    filtered_df = quality_rules.drop_low_quality(docs, labels)
    assert filtered_df.columns == docs.columns
    expected = [
        (n, text)
        for n, text in rows
        if text and len(text.split()) >= 50 and (n or 1) % 3
    ]
    assert sort_rows(filtered_df.select("doc_id", "text")) == sort_rows(expected)


def test_only_fixed_rules_apply_without_labels(spark):
    words = [f"w{n}" for n in range(100)]
    texts = [words[:49], words[:50], words[:75] + words[:25], words[:74] + words[:26]]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    classified_df = quality_rules.classify_documents(
        docs, make_df(spark, [], LABELS_SCHEMA)
    ).orderBy("doc_id")
    assert [row.kept for row in classified_df.collect()] == [False, True, True, False]


def test_classifier_scores_unlabeled_and_edge_case_documents(corpus):
    rows, docs, labels = corpus
    network = quality_classifier.train(docs, labels)
    scores = sort_rows(quality_classifier.score_documents(docs, network))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score >= 0.3) == bool(n % 3) for n, score in scores if n and 150 < n <= 200
    )

    low_quality_text = " ".join(map(spoilt, range(400)))
    assert (
        network.probabilities(pa.array([f"{random_text(0, 2000)} {low_quality_text}"]))[
            0
        ]
        < 0.3
    )


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 509, 510, 3000])
def test_chunks_cover_every_convolution_window(size):
    data = random.Random(size).randbytes(size)
    chunks, offsets = byte_network.split_into_chunks(
        pa.array([b"before", data, b"after"])
    )
    data_chunks = [
        bytes(row[row < 256].tolist()) for row in chunks[offsets[1] : offsets[2]]
    ]
    assert data_chunks and all(chunk in data for chunk in data_chunks)
    assert all(
        any(data[i : i + 4] in chunk for chunk in data_chunks) for i in range(size)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    texts = pa.array([rng.bytes(256) for _ in range(4)])
    labels = np.array([0, 1, 1, 0])
    chunks = byte_network.split_into_chunks(texts)[0][:, None]
    shapes = [weights.shape for weights in byte_network.fit(chunks[:0], labels[:0])]
    network = byte_network.ByteNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for weights, gradient in zip(network, network.gradient(chunks, labels)):
        initial_loss = compute_loss()
        step = rng.normal(0, 1e-7, weights.shape)
        weights += step
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weights -= step
