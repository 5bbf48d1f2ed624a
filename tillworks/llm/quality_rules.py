"""Quality filtering with two fixed base rules and a decision list learnt from labelled documents.

Uses only built-in Spark functions and never shuffles document text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import deduplicate_labels, exclude_rows
from tillworks.llm.decision_lists import Rule, first_match, learn_rules
from tillworks.llm.staging import store
from tillworks.llm.text_statistics import text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features available to learnt rules besides the word count, as (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn rules from ``labels`` (``doc_id``, ``quality``) and apply them to every row.

    Returns the columns of :func:`apply_rules`. Null or empty text fails the base rules. Rows with a
    null id are classified but excluded from training, and duplicate rows are each classified.
    Without usable labels only the base rules apply.
    """
    statistics = store(text_statistics(docs))
    return apply_rules(statistics, learn_quality_rules(statistics, labels))


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rejection rules from all labelled documents that pass the base rules."""
    passed = _with_ratios(statistics).filter(~_fails_base_rules())
    examples = store(passed.join(deduplicate_labels(labels, "quality"), "doc_id"))
    in_pruning_set = F.pmod("row_key", F.lit(3)) == 0
    return learn_rules(
        examples, ["n_words", *RATIOS], F.col("label") == 0, in_pruning_set
    )


def apply_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rule`` (the first learnt rule that rejects the row)."""
    rule = F.when(~_fails_base_rules(), first_match(rules))
    result_columns = {
        "base_failed": _fails_base_rules(),
        "kept": ~_fails_base_rules() & rule.isNull(),
        "rule": rule,
    }
    return _with_ratios(statistics).withColumns(result_columns).drop(*RATIOS)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the rows that :func:`classify_documents` rejects, preserving all columns."""
    return exclude_rows(docs, classify_documents(docs, labels).filter(~F.col("kept")))


def _fails_base_rules() -> Column:
    word_count = F.col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )


def _with_ratios(statistics: DataFrame) -> DataFrame:
    ratios = {
        name: F.zeroifnull(F.try_divide(*operands)) for name, operands in RATIOS.items()
    }
    return statistics.withColumns(ratios)
