"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tests.llm.support import (
    sort_rows,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)
from tillworks.llm import jaccard
from tillworks.llm.shingles import Similarity


def brute_force_groups(rows, shingle_size=5, threshold_percent=75):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            old_label, new_label = labels[j], labels[i]
            labels = [new_label if label == old_label else label for label in labels]

    def get_min_doc_id(label):
        ids = [
            doc_id for (doc_id, _), row_label in zip(rows, labels) if row_label == label
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [
        (row[0], len(shingles), get_min_doc_id(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def collect_duplicate_groups(spark, rows, similarity=Similarity()):
    groups_df = jaccard.similar_groups(make_documents_df(spark, rows), similarity)
    return sort_rows(groups_df.select("doc_id", "n_shingles", "component_id"))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_handles_duplicates_transitive_chains_boilerplate_and_edge_cases(spark):
    chain_words = random_text(1, 400).split()
    long_text = random_text(2, 30_000)
    texts = [
        *(
            apply_random_edits(random_text(3, 120), seed, seed % 6)
            for seed in range(40)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)),
        *(
            f"{random_text(4, 60)} {random_text(100 + seed, 5 + seed)}"
            for seed in range(20)
        ),
        random_text(3, 120).upper(),
        "two\twords",
        long_text,
        apply_random_edits(long_text, 0, 300),
    ]
    random.Random(0).shuffle(texts)
    rows = [*with_edge_case_rows(texts), (None, random_text(3, 120))]
    assert collect_duplicate_groups(spark, rows) == sort_rows(brute_force_groups(rows))


@pytest.mark.parametrize("words, percent", [(1, 75), (2, 50)])
def test_small_dense_sets_match_brute_force_on_large_data_path(
    spark, as_if_large, words, percent
):
    rows = [
        (seed, random_text(seed, 2 + seed % 9, vocabulary=20 // words**2))
        for seed in range(200)
    ]
    expected = brute_force_groups(rows, words, percent)
    assert 20 < len({component for *_, component in expected}) < 198
    assert collect_duplicate_groups(
        spark, rows, Similarity(words, percent)
    ) == sort_rows(expected)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:79])), (3, " ".join(words[26:]))]
    assert collect_duplicate_groups(spark, rows) == [
        (1, 100, 1),
        (2, 75, 1),
        (3, 74, 3),
    ]


def test_comparison_count_is_linear_in_group_size(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    rows = [
        (seed, apply_random_edits(random_text(5, 200), seed, 1)) for seed in range(1000)
    ]
    assert {component for *_, component in collect_duplicate_groups(spark, rows)} == {0}
    assert sum(pair_counts) < 3 * len(rows)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(6, 200)
    docs = make_documents_df(
        spark,
        [(5, text), (3, apply_random_edits(text, 1, 1)), (8, "other"), (8, "other")],
    )
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_rows(deduped_df.select("doc_id")) == [(3,), (8,)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, rows):
    assert collect_duplicate_groups(spark, rows) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]
