"""Queries that run each operator on a data directory's tables, called as ``(spark, data_dir)``.

``documents``      ``doc_id`` and ``text``, among other columns
``labels``         ``doc_id`` and ``quality``, 0 or 1, for some documents
``benchmark``      ``item_id`` and ``text`` of the test items that must not be trained on
``conversations``  ``conv_id``, ``turn``, ``role`` and ``text``

Large outputs are replaced by their hashes, so that two runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import (
    chat,
    decontamination,
    jaccard,
    language_model,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    reply_trees,
    substring_dedup,
    token_counts,
)
from tillworks.llm.corpus import is_held_out
from tillworks.llm.tokenizing import Vocabulary
from tillworks.session import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
QUALITY_SCORE_THRESHOLD = 0.3
# Number of folds to split the documents into; one fold is held out from training.
LANGUAGE_MODEL_FOLDS = 10
CLASSIFIER_FOLDS = 5


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate group."""
    groups = jaccard.similar_groups(table(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def cached_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, starting from an empty cache."""
    cache_dir = scratch_folder(spark, "token-counts")
    vocabulary = Vocabulary.load(TOKENIZER_FILE)
    counts = token_counts.count_tokens(table(spark, data_dir), vocabulary, cache_dir)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    benchmark = table(spark, data_dir, "benchmark")
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return decontamination.contamination(table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and any learnt rule rejecting it."""
    labels = table(spark, data_dir, "labels")
    return quality_rules.classify_documents(table(spark, data_dir), labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = packing.tokenize_and_split(
        table(spark, data_dir), Vocabulary.load(TOKENIZER_FILE)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed from the result."""
    template = chat.ChatTemplate()
    formatted = chat.format_reply_trees(
        reply_trees.turns_to_reply_trees(conversations), template
    )
    parsed = formatted.withColumns(
        {
            "turns": template.turns(F.col("formatted")),
            "trained": template.trained_text(F.col("formatted"), F.col("loss_spans")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    docs = table(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = language_model.train(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's strict PII matches, plus all detected spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = table(spark, data_dir)
    strict_spans = F.filter("spans", lambda span: span.certain)
    return pii.detect_pii(docs, pii.train(docs)).select(
        "doc_id",
        *(
            count_strict_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a network trained without the held-out labels."""
    docs = table(spark, data_dir)
    held_out = is_held_out(CLASSIFIER_FOLDS)
    network = quality_classifier.train(
        docs, table(spark, data_dir, "labels").filter(~held_out)
    )
    return quality_classifier.score_documents(docs, network).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a hash of the remaining text."""
    return substring_dedup.remove_repeats(table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
