"""Tests that substring deduplication matches a brute-force scan of every window in the corpus."""

import os
import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    sort_rows,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)
from tillworks.llm import suffix_sort
from tillworks.llm.segments import Windows
from tillworks.llm.substring_dedup import remove_repeats


def brute_force_dedup(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (doc_id, len(data), spans, deduped)
    return sort_rows(results[row] for row in rows)


def run_substring_dedup(spark, rows, *args):
    result = remove_repeats(make_documents_df(spark, rows), *args).collect()
    return sort_rows(
        (doc_id, n_bytes, list(map(tuple, spans)), deduped)
        for doc_id, n_bytes, spans, deduped in result
    )


def test_handles_shared_passages_duplicates_periodic_text_and_edge_cases(spark):
    passage = random_text(1, 60)
    long_text = random_text(2, 25_000)
    texts = [
        *(
            f"{random_text(10 + n, n)} {passage[n:]} {random_text(50 + n, 20)}"
            for n in range(20)
        ),
        passage,
        passage,
        "a" * 70_000,
        "ab" * 300 + "é" * 200,
        long_text,
        f"{long_text[60_000:90_000]}|{long_text[90_001:140_000]}",
        *["short copy"] * 2,
    ]
    rows = [*with_edge_case_rows(texts), (None, passage)]
    assert run_substring_dedup(spark, rows) == brute_force_dedup(rows, 100)


def test_duplicate_must_reach_min_length_within_one_document(spark):
    text = "".join(f"{i:03d}," for i in range(50))
    rows = [
        (1, text[:100]),
        (2, text[100:]),
        (3, f"[{text[:99]}]"),
        (4, f"<{text[:100]}>"),
    ]
    rows.append((5, text[50:150]))
    assert [spans for _, _, spans, _ in run_substring_dedup(spark, rows)] == [
        [],
        [],
        [],
        [(1, 101)],
        [],
    ]


@pytest.mark.parametrize(
    "segments_per_sort", [40_000, 60], ids=["sorted", "crowded anchors"]
)
def test_two_letter_alphabet_matches_brute_force(spark, as_if_large, segments_per_sort):
    rng = random.Random(3)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(-20, 60)
    ]
    assert run_substring_dedup(
        spark, rows, Windows(14, 5), segments_per_sort
    ) == brute_force_dedup(rows, 14)


@pytest.mark.parametrize("first_base", [40_503, 1], ids=["good hash", "colliding hash"])
def test_suffix_array_is_exact_despite_hash_collisions(monkeypatch, first_base):
    attempts = []
    monkeypatch.setattr(
        suffix_sort,
        "_hash_base",
        lambda n: attempts.append(n) or (first_base, 1_000_003)[n],
    )
    rng = np.random.default_rng(0)
    symbols = rng.integers(0, 2, (500, 9))
    buckets = rng.integers(0, 4, 500)
    order, lcp = suffix_sort.suffix_array(symbols, buckets)

    rows = [(bucket, *row) for bucket, row in zip(buckets, symbols)]
    assert order.tolist() == sorted(range(500), key=rows.__getitem__)
    prefix_lengths = [
        len(os.path.commonprefix([rows[a], rows[b]])) for a, b in zip(order, order[1:])
    ]
    assert lcp.tolist() == [0, *(max(length - 1, 0) for length in prefix_lengths)]
    assert len(attempts) == (2 if first_base == 1 else 1)
