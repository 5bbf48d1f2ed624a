"""Tests that index-based decontamination exactly matches a brute-force sliding-window search."""

import re

import pytest

from tests.llm.support import (
    sort_rows,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)
from tests.support import make_df
from tillworks.llm import decontamination

BENCHMARK_SCHEMA = "item_id long, text string"


def extract_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, window_size=10):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = extract_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    results = []
    for doc_id, text in rows:
        words = extract_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return sort_rows(results)


def test_handles_quotes_short_items_and_edge_cases(spark):
    quote = random_text(1, 30).split()
    items = [
        (10, " ".join(quote)),
        (9, "-".join(quote[5:20])),
        (3, "two, words"),
        (4, "ÉCOLE"),
    ]
    items += [(5, None), (6, "?!"), items[0], (None, random_text(2, 12))]
    texts = [
        f"{random_text(3, 20_000)} {' '.join(quote)}",
        "; ".join(quote[:10]).replace("k", "K"),
        " ".join(quote[:9] + ["other"] + quote[10:19]),
        " ".join(quote[20:] * 3),
        "école",
        random_text(2, 11),
    ]
    rows = with_edge_case_rows(texts)
    benchmark = make_df(spark, items, BENCHMARK_SCHEMA)
    docs = make_documents_df(spark, rows)
    expected = brute_force_contamination(rows, items)
    assert sort_rows(decontamination.contamination(docs, benchmark)) == expected
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id")) == sort_rows(
        (row[0],) for row in expected if not row[2]
    )


def test_small_vocabulary_matches_brute_force_on_large_data_path(spark, as_if_large):
    rows = [(seed, random_text(seed, seed, vocabulary=4)) for seed in range(60)]
    items = [
        (seed, random_text(seed, 3 + seed % 5, vocabulary=4))
        for seed in range(100, 106)
    ]
    result_df = decontamination.contamination(
        make_documents_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA), 4
    )
    assert sort_rows(result_df) == brute_force_contamination(rows, items, 4)


@pytest.mark.parametrize(
    "items", [[(1, "a b c d e")], []], ids=["one item", "no items"]
)
def test_proximity_match_allows_inserted_or_swapped_word(spark, items):
    texts = ["a b c d e", "a b x c d e", "a c b d e", "a b x x x c d e", "a b x d e"]
    docs = make_documents_df(spark, enumerate(texts))
    index = decontamination.build_index(docs)
    matches = decontamination.find_matches(
        index, make_df(spark, items, BENCHMARK_SCHEMA), slop=1
    )
    result_df = matches.join(decontamination.to_keyed_texts(docs), "row_key")
    expected = (
        [(0, 0, True), (1, 0, False), (1, 1, False), (2, 0, False)] if items else []
    )
    assert sort_rows(result_df.select("doc_id", "start", "exact")) == expected
