"""Integration tests for the queries and pipeline: sample data, empty tables and task retries."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import (
    test_decontamination,
    test_jaccard,
    test_language_model,
    test_substring_dedup,
)
from tests.llm.support import (
    sort_rows,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)
from tests.llm.test_pii import PATTERNS, reference_spans
from tests.llm.test_quality import reference_statistics
from tests.llm.test_tokens import ids_of
from tests.support import make_arrow_table
from tests.test_failures import fail_first_attempt
from tillworks.llm import queries


def conversation_digests(spark, data_dir):
    return queries.conversation_digests(queries.table(spark, data_dir, "conversations"))


QUERIES = [
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    conversation_digests,
    queries.repeated_substrings,
    queries.language_model_scores,
    queries.cached_token_counts,
    queries.quality_verdicts,
    queries.packed_pieces,
    queries.personal_data,
    queries.quality_scores,
]


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_jobs_concurrently(spark, data_dir, jobs):
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(
            zip(jobs, pool.map(lambda job: job(spark, data_dir).collect(), jobs))
        )


@pytest.fixture(scope="module")
def texts(small_data):
    return read_table_rows(small_data, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def results(spark, small_data):
    """Collect all query results, forcing each input task to fail on its first attempt."""
    read_table = queries.table
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            queries, "table", lambda *args: fail_first_attempt(read_table(*args))
        )
        return run_jobs_concurrently(spark, small_data, QUERIES)


def test_near_duplicate_groups(results, texts):
    assert sort_rows(results[queries.near_duplicate_groups]) == sort_rows(
        test_jaccard.brute_force_groups(texts)
    )


def test_cached_token_counts(results, texts, encode):
    sizes = [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts]
    assert sort_rows(results[queries.cached_token_counts]) == sort_rows(
        (*row, row[2] > 512) for row in sizes
    )


def test_benchmark_overlap(results, texts, small_data):
    items = read_table_rows(small_data, "benchmark", "item_id", "text")
    assert sort_rows(results[queries.benchmark_overlap]) == sort_rows(
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, item_ids in test_decontamination.brute_force_contamination(
            texts, items
        )
    )


def test_quality_verdicts(results, texts, small_data):
    rows_by_id = {row.doc_id: row for row in results[queries.quality_verdicts]}
    for doc_id, text in texts:
        n_words, n_chars, n_symbols, _, _, n_duplicate_lines, n_repeated_words = (
            reference_statistics(text)
        )
        base_failed = n_words < 50 or 2 * n_repeated_words > n_words
        assert rows_by_id[doc_id][1:7] == (
            n_words,
            n_chars,
            n_symbols,
            n_duplicate_lines,
            n_repeated_words,
            base_failed,
        )
    for doc_id, quality in read_table_rows(small_data, "labels", "doc_id", "quality"):
        assert rows_by_id[doc_id].kept == (
            quality and not rows_by_id[doc_id].base_failed
        )


def test_packed_pieces(results, texts, encode):
    token_ids = {n: [*encode(text), 0] for n, text in texts}
    pieces = results[queries.packed_pieces]
    for piece in pieces:
        expected_ids = token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(n.to_bytes(4, "little") for n in expected_ids)
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= total_tokens / 2048 + 2


def test_conversation_digests(results, small_data):
    turns = sorted(
        read_table_rows(small_data, "conversations", "conv_id", "turn", "role", "text")
    )
    expected = []
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = [turn[2:] for turn in turns if turn[0] == conv_id]
        trained_text = "".join(text for role, text in conv_turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(trained_text),
                sha256(trained_text),
            )
        )
    assert sort_rows(row[:5] for row in results[conversation_digests]) == sort_rows(
        expected
    )


def test_language_model_scores(results, texts):
    train_texts = {n: text for n, text in texts if zlib.crc32(str(n).encode()) % 10}
    expected = {
        n: metrics
        for n, *metrics in test_language_model.brute_force_scores(
            train_texts.values(), texts, 2
        )
    }
    scores = results[queries.language_model_scores]
    assert {row.doc_id for row in scores if not row.held_out} == train_texts.keys()
    assert {row.train_tokens for row in scores} == {
        sum(expected[n][0] for n in train_texts)
    }
    for row in scores:
        assert [row.n_tokens, row.n_known, row.base_score] == pytest.approx(
            expected[row.doc_id][:3]
        )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_personal_data(results, texts):
    rows_by_id = {row.doc_id: row for row in results[queries.personal_data]}
    for doc_id, text in texts:
        spans = sorted(reference_spans(text), key=lambda span: span[1])
        span_strings = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert rows_by_id[doc_id][1:6] == (*counts, sha256(",".join(span_strings)))
        assert set(span_strings) <= set(rows_by_id[doc_id].spans.split(","))
        assert (
            any(map(str.isdigit, text))
            or "AKIA" in text
            or not rows_by_id[doc_id].spans
        )


def test_quality_scores_on_held_out_labels(spark, results, texts, medium_data):
    assert len(results[queries.quality_scores]) == len(texts)
    labels = queries.table(spark, medium_data, "labels")
    held_out_df = (
        queries.quality_scores(spark, medium_data)
        .join(labels, "doc_id")
        .filter("held_out")
    )
    accuracy = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    recalls = dict(held_out_df.groupBy("quality").agg(accuracy).collect())
    assert recalls[0] > 0.8 and recalls[1] > 0.95


def test_repeated_substrings(results, texts):
    assert sort_rows(results[queries.repeated_substrings]) == sort_rows(
        (doc_id, n_bytes, n_bytes - len(deduped), len(spans), sha256(deduped))
        for doc_id, n_bytes, spans, deduped in test_substring_dedup.brute_force_dedup(
            texts, 100
        )
    )


def test_empty_tables_give_empty_results(spark, small_data, tmp_path):
    for name in ("documents", "labels", "benchmark", "conversations"):
        empty_table = pq.read_schema(f"{small_data}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert not any(
        run_jobs_concurrently(
            spark, str(tmp_path), [corpus_pipeline.run, *QUERIES]
        ).values()
    )


def test_pipeline_applies_every_stage(spark, tmp_path, encode):
    quote = random_text(50, 15)
    long_text = random_text(70, 9000)
    clean_texts = [random_text(seed, 100) for seed in range(20)]
    low_quality_texts = [
        random_text(seed, 100).replace(" ", " ### ") for seed in range(30, 42)
    ]
    # The email address is synthetic.
    pii_text = f"{random_text(60, 80)} ann@example.org"
    duplicate_or_contaminated = [
        clean_texts[3],
        f"{clean_texts[4]} and more",
        f"{random_text(51, 90)} {quote}",
    ]
    rows = with_edge_case_rows(
        [
            *clean_texts,
            *low_quality_texts,
            pii_text,
            long_text,
            *duplicate_or_contaminated,
        ]
    )
    docs = make_documents_df(spark, rows).withColumn("n_chars", F.length("text"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = make_arrow_table(
        [(n, int(n <= 20)) for n in range(1, 31)], "doc_id long, quality int"
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    items = make_arrow_table([(1, quote)], "item_id long, text string")
    pq.write_table(items, tmp_path / "benchmark.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect()
    expected_docs = [
        *enumerate(clean_texts, start=1),
        (33, f"{random_text(60, 80)} [EMAIL]"),
        rows[-3],
        rows[-1],
    ]
    assert sort_rows(
        (p.doc_id, ids_of(p.ids)) for p in pieces if p.doc_id != 34
    ) == sort_rows((doc_id, [*encode(text), 0]) for doc_id, text in expected_docs)
    assert [n for p in pieces if p.doc_id == 34 for n in ids_of(p.ids)] == [
        *encode(long_text),
        0,
    ]
