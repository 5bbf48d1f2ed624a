"""Benchmark contamination detection using a positional inverted index.

The index is a table of postings: ``term``, ``row_key`` and ``position``. It is independent of the
benchmark, so it can be reused across benchmarks. Like a search engine index, it is partitioned by
document, so building it needs no shuffle and no task holds the entire posting list of a frequent
term.

A phrase lookup starts from its rarest term. Subtracting the term's offset in the phrase from its
positions gives the candidate start positions. The posting list of the second-rarest term prunes
nearly all candidates, and the other lists are read only for the remaining documents.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import (
    ascii_lower,
    with_columns_no_inline,
    to_keyed_texts,
    exclude_rows,
)
from tillworks.llm.staging import broadcast_if_small, store, stores_result
from tillworks.operators.joins import lookup

WINDOW_WORDS = 10

# Terms are delimited by ASCII punctuation, whitespace and control characters.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MATCH_KEY_COLUMNS = ["phrase", "size", "row_key", "start"]


def build_index(docs: DataFrame) -> DataFrame:
    """Build one posting per word occurrence. Materialise the result before querying it."""
    return to_keyed_texts(docs).select(
        "row_key", F.posexplode(_extract_terms("text")).alias("position", "term")
    )


@stores_result
def find_matches(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Find occurrences of ``window``-word phrases from ``benchmark`` (``item_id``, ``text``).

    Returns ``row_key``, the ``start`` and ``size`` in words, the ``item_ids`` containing the phrase,
    and whether the match is ``exact``. With ``slop``, one word must be at its expected position and
    the others within ``slop`` positions of theirs. This matches phrases with inserted or transposed
    words, possibly at several start positions. An item shorter than ``window`` is a single phrase.
    An item with no words matches nothing.
    """
    phrases = store(_extract_phrases(benchmark, window))
    terms = store(_rank_terms_by_rarity(index, phrases))
    rank = F.col("rank")

    rarest = terms.filter(rank == 0)
    start = (F.col("position") - F.col("offset") - F.col("shift")).alias("start")
    candidates = (
        lookup(_filter_postings(index, rarest, "term"), rarest, "term")
        .withColumn("shift", _explode_shifts(slop))
        .select("phrase", "size", "row_key", start)
    )
    second_rarest = terms.filter(rank == F.least(F.col("size") - 1, F.lit(1)))
    candidates = store(
        _match_terms(candidates, second_rarest, index, slop)
        .select(*_MATCH_KEY_COLUMNS)
        .distinct()
    )

    term_matches = _match_terms(
        candidates, terms, _filter_postings(index, candidates, "row_key"), slop
    )
    matches = (
        term_matches.groupBy(*_MATCH_KEY_COLUMNS, "offset")
        .agg(F.bool_or(F.col("shift") == 0).alias("is_in_place"))
        .groupBy(*_MATCH_KEY_COLUMNS)
        .agg(F.count("*").alias("found"), F.count_if("is_in_place").alias("in_place"))
        .filter((F.col("found") == F.col("size")) & (F.col("in_place") > 0))
        .withColumn("exact", F.col("in_place") == F.col("size"))
    )
    with_items = lookup(matches, phrases.select("phrase", "item_ids"), "phrase")
    return with_items.select("row_key", "start", "size", "item_ids", "exact")


@stores_result
def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (words within a match) and ``item_ids`` per row.

    Null or empty text has zero words. Rows with null or duplicate ids are each evaluated on their
    own text. Duplicate benchmark items count once. An item with a null id contributes to ``n_hit``
    but is omitted from ``item_ids``.
    """
    index = store(build_index(docs))
    matches = find_matches(index, benchmark, window, slop)
    doc_lengths = index.groupBy("row_key").agg((F.max("position") + 1).alias("n_words"))
    matched_position = F.explode(
        F.sequence("start", F.col("start") + F.col("size") - 1)
    ).alias("position")
    hit_counts = (
        matches.select("row_key", matched_position)
        .distinct()
        .join(doc_lengths, "row_key")
        .filter((F.col("position") >= 0) & (F.col("position") < F.col("n_words")))
        .groupBy("row_key")
        .agg(F.count("*").alias("n_hit"))
    )
    matched_items = (
        matches.select("row_key", F.explode("item_ids").alias("item_id"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    metrics = doc_lengths.join(hit_counts, "row_key", "left").join(
        matched_items, "row_key", "left"
    )
    return (
        to_keyed_texts(docs)
        .join(metrics, "row_key", "left")
        .select(
            "doc_id",
            F.zeroifnull("n_words").cast("long").alias("n_words"),
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows that match any benchmark phrase, keeping all columns."""

    @stores_result
    def compute_matches() -> DataFrame:
        return find_matches(store(build_index(docs)), benchmark, window, slop)

    return exclude_rows(docs, compute_matches())


def _extract_terms(text_column: str) -> Column:
    return F.regexp_extract_all(
        ascii_lower(F.col(text_column)), F.lit(_TERM_PATTERN), 0
    )


def _extract_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct n-gram as ``words``, with a ``phrase`` id and its ``item_ids``."""
    items = with_columns_no_inline(
        benchmark.select("item_id", "text"), words=_extract_terms("text")
    )
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    ngrams = F.transform(
        F.sequence(F.lit(1), last_start), lambda start: F.slice("words", start, window)
    )
    return (
        items.filter(F.size("words") > 0)
        .select("item_id", F.explode(ngrams).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("phrase", F.monotonically_increasing_id())
    )


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase ``term`` with its ``offset`` and ``rank`` by ascending corpus frequency."""
    terms = phrases.select(
        "phrase",
        F.size("words").alias("size"),
        F.posexplode("words").alias("offset", "term"),
    )
    frequencies = _filter_postings(index, terms, "term").groupBy("term").count()
    return (
        lookup(terms, frequencies, "term", "left")
        .groupBy("phrase", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias(
                "terms"
            )
        )
        .select("phrase", "size", F.posexplode("terms").alias("rank", "ranked"))
        .select("phrase", "size", "rank", "ranked.offset", "ranked.term")
    )


def _filter_postings(
    index: DataFrame, filter_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the postings whose ``join_key`` value appears in ``filter_df``."""
    keys = broadcast_if_small(filter_df.select(join_key).distinct())
    return index.join(keys, join_key, "left_semi")


def _explode_shifts(slop: int) -> Column:
    return F.explode(F.sequence(F.lit(-slop), F.lit(slop)))


def _match_terms(
    candidates: DataFrame, terms: DataFrame, index: DataFrame, slop: int
) -> DataFrame:
    """Return a row per candidate and term match, with its ``shift`` from the expected position."""
    expected = (
        lookup(candidates, terms.select("phrase", "offset", "term"), "phrase")
        .withColumn("shift", _explode_shifts(slop))
        .withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
    )
    postings = _filter_postings(index, terms, "term")
    return expected.join(postings, ["row_key", "position", "term"], "left_semi")
