"""Tests for token IDs, cached token counts and packing, using the tokenizer libraries as reference."""

import cProfile
import json
import pstats
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)
from tillworks.llm import packing, token_counts
from tillworks.llm.tokenizing import ID_TYPE, Vocabulary

FRAGMENTS = [
    *" \n\t\r.,'a7Zé×ß😀\x00\x1c \u0085 　",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def ids_of(packed):
    return np.frombuffer(packed, ID_TYPE).tolist()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return vocabulary.encoder()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert list(map(ids_of, encoder(pa.array(texts)).to_pylist())) == list(
        map(encode, texts)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("\n\r !?;'\"-(<|>sZÿ7", max_size=12), min_size=1))
def test_splitting_on_punctuation_and_newlines_preserves_token_ids(
    encoder, encode, texts
):
    assert list(map(ids_of, encoder(pa.array(texts)).to_pylist())) == list(
        map(encode, texts)
    )


def test_encoder_avoids_per_word_calls_with_cold_and_warm_cache(vocabulary, encode):
    texts = [
        f"{random_text(seed, 50, 10**6)}!\n{random_text(-seed, 50, 10**6)}?"
        for seed in range(1, 200)
    ]
    distinct_word_count = len({word for text in texts for word in text.split()})
    encoder = vocabulary.encoder()
    encoder(pa.array(["first"]))
    for batch in (texts, texts[::-1]):
        with cProfile.Profile() as profile:
            encoded = encoder(pa.array(batch))
        assert list(map(ids_of, encoded.to_pylist())) == list(map(encode, batch))
        assert pstats.Stats(profile).total_calls < distinct_word_count / 4


def test_words_evicted_from_cache_are_reencoded(vocabulary, encode, monkeypatch):
    monkeypatch.setattr("tillworks.llm.tokenizing._REMEMBERED_WORDS", 50)
    encoder = vocabulary.encoder()
    for text in (random_text(seed, 40, 100) for seed in range(8)):
        assert ids_of(encoder(pa.array([text]))[0].as_py()) == encode(text)


@pytest.mark.parametrize(
    "model",
    [
        {
            "merges": [["b", "ÿ"], ["a", "b"]],
            "vocab": {"a": 0, "b": 1, "ÿ": 2, "ab": 3, "bÿ": 4},
        },
        {"merges": [], "vocab": {"a": 0, "b": 1}},
        {
            "merges": [],
            "vocab": {"a": 0, "b": 1, "ÿ": 2, "ab": 3},
            "ignore_merges": True,
        },
        {
            "merges": [],
            "vocab": {"a": 0, "b": 1, "ÿ": 2, "b_": 3},
            "end_of_word_suffix": "_",
        },
    ],
)
def test_models_requiring_per_word_encoding_match_reference(vocabulary, model):
    config = json.loads(vocabulary.content)
    content = json.dumps(
        {**config, "added_tokens": [], "model": config["model"] | model}
    )
    encoded = Vocabulary("tokenizers", content.encode()).encoder()(
        pa.array(["ab\nba ab"])
    )
    assert (
        ids_of(encoded[0].as_py())
        == Tokenizer.from_str(content).encode("ab\nba ab").ids
    )


def test_supports_sentencepiece_and_word_bpe_but_rejects_tiktoken():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    piece_vocab = Vocabulary.load("piece_bpe_32k.model")
    word_vocab = Vocabulary.load("word_bpe_49k.json")
    encodings = Tokenizer.from_buffer(word_vocab.content).encode_batch(
        texts, add_special_tokens=False
    )
    expected = {
        piece_vocab: sentencepiece.SentencePieceProcessor(
            model_proto=piece_vocab.content
        ).encode(texts),
        word_vocab: [encoding.ids for encoding in encodings],
    }
    for vocab, ids in expected.items():
        assert list(map(ids_of, vocab.encoder()(pa.array(texts)).to_pylist())) == ids
    with pytest.raises(ValueError, match="tiktoken"):
        Vocabulary.load("byte_bpe_50k.tiktoken")


def test_only_distinct_cache_misses_are_encoded(spark, vocabulary, encode, tmp_path):
    initial_rows = with_edge_case_rows([random_text(1, 40_000), *["copy"] * 5])
    for rows in (initial_rows, [*initial_rows, (90, "new"), (91, "new")], initial_rows):
        counts_df = token_counts.count_tokens(
            make_documents_df(spark, rows), vocabulary, str(tmp_path)
        )
        expected = [
            (doc_id, len((text or "").encode()), len(encode(text)))
            for doc_id, text in rows
        ]
        assert sort_rows(counts_df) == sort_rows(expected)
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == len({text or "" for _, text in initial_rows}) + 1
    )


def test_cache_is_keyed_by_tokenizer_and_normalized_text(spark, vocabulary, tmp_path):
    docs_df = make_documents_df(spark, [(1, "12345678"), (2, " 12345678  ")])
    for vocab, token_count in [
        (vocabulary, 3),
        (Vocabulary.load("piece_bpe_32k.model"), 9),
    ]:
        counts_df = token_counts.count_tokens(
            docs_df, vocab, str(tmp_path), normalise=F.trim
        )
        assert sort_rows(counts_df) == [(1, 8, token_count), (2, 8, token_count)]
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_packed_sequences_contain_every_token_exactly_once(spark, vocabulary, encode):
    texts = [random_text(seed, 3 + seed % 17) for seed in range(150)] + [
        random_text(1, 4000),
        " a" * 127,
    ]
    rows = with_edge_case_rows(texts)
    pieces_df = packing.tokenize_and_split(
        make_documents_df(spark, rows), vocabulary, capacity=128
    )
    packed_df = packing.pack_pieces(
        pieces_df.withColumn("number", F.lit(0)), 128, pieces_per_shard=200
    )

    expected = []
    for doc_id, text in rows:
        ids = [*encode(text), 0]
        ends = range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)
        starts = [0, *ends]
        expected += [
            (doc_id, i, starts[i], ids[starts[i] : end]) for i, end in enumerate(ends)
        ]
    packed_rows = packed_df.orderBy("offset").collect()
    assert sort_rows(
        (p.doc_id, p.piece, p.start, ids_of(p.ids)) for p in packed_rows
    ) == sort_rows(expected)

    sequences = defaultdict(list)
    for piece in packed_rows:
        assert (piece.offset, piece.length) == (
            len(sequences[piece.sequence_id]),
            len(piece.ids) / 4,
        )
        sequences[piece.sequence_id] += ids_of(piece.ids)
    lengths = list(map(len, sequences.values()))
    assert max(lengths) == 128 and len(lengths) <= 1.02 * sum(lengths) / 128 + 2
    assert {
        s.sequence_id: ids_of(s.ids)
        for s in packing.assemble_sequences(packed_df).collect()
    } == sequences


def test_each_bin_assignment_minimizes_sum_of_squares():
    rng = random.Random(4)
    sizes = np.array([rng.randint(1, 20) for _ in range(400)])
    gaps = {}

    def sum_of_squares_after(chosen_bin, size):
        gap_counts = Counter(
            gap - size * (bin_id == chosen_bin) for bin_id, gap in gaps.items()
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    for size, chosen_bin in zip(sizes, packing.pack_by_sum_of_squares(sizes, 20)[0]):
        costs = [
            sum_of_squares_after(bin_id, size)
            for bin_id, gap in gaps.items()
            if gap >= size
        ]
        assert (
            sum_of_squares_after(chosen_bin, size) == min(costs)
            if costs
            else chosen_bin not in gaps
        )
        gaps[chosen_bin] = gaps.get(chosen_bin, 20) - size
    with pytest.raises(ValueError, match="between 1 and 20"):
        packing.pack_by_sum_of_squares(np.array([21]), 20)
