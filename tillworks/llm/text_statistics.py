"""Counts that describe a text, computed within its row by built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import with_columns_no_inline, to_keyed_texts

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key`` and these counts for every row, all 0 for a null or empty text:

    ``n_words``         runs of anything but ASCII white space
    ``word_chars``      code points in words
    ``n_symbols``       characters out of ``#*$%&|<>``
    ``n_capitals``      upper-case letters
    ``n_lines``         lines with a word
    ``n_dup_lines``     those of them that equal an earlier line
    ``n_repeat_words``  words in any occurrence of a three-word window that occurs more than once
    """
    parts = with_columns_no_inline(
        to_keyed_texts(docs),
        words=F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    )
    parts = with_columns_no_inline(parts, windows=_sorted_windows(F.col("words")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    named = [count.cast("long").alias(name) for name, count in counts.items()]
    return parts.select("doc_id", "row_key", *named)


def _sorted_windows(words: Column) -> Column:
    """Each window's words and ``start``, sorted so that equal windows are neighbours."""
    count = F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    shifted = [
        F.slice(words, shift + 1, count).alias(f"word{shift}")
        for shift in range(_WINDOW_WORDS)
    ]
    starts = F.slice(F.sequence(F.lit(0), count), 1, count).alias("start")
    return F.sort_array(F.arrays_zip(*shifted, starts))


def _count_repeated_words(windows: Column) -> Column:
    def equals_previous(place: Column) -> Column:
        same = F.lit(True)
        for shift in reversed(range(_WINDOW_WORDS)):
            same &= windows[place][f"word{shift}"] == windows[place - 1][f"word{shift}"]
        return same

    def covered(place: Column) -> Column:
        starts = windows[place]["start"], windows[place - 1]["start"]
        return F.array(
            *(start + shift for start in starts for shift in range(_WINDOW_WORDS))
        )

    repeats = F.filter(F.sequence(F.lit(1), F.size(windows) - 1), equals_previous)
    words = F.size(F.array_distinct(F.flatten(F.transform(repeats, covered))))
    return F.when(F.size(windows) > 1, words).otherwise(0)
