"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row_key set_id size token component count first order start end run runs anchor bytes offset
    digest n_tokens n_bytes n_words words lines windows kept label rule term position phrase score
    held_out spans ids length piece sequence_id number row key left right
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    "ÉCOLE école   İstanbul  x 𝒳😀 \x00\x1c end\u0085",
    "line\r\nline\nline\r\n\n \nline",
    "<|endoftext|> it's 12,5.  Don't\n\n stop ",
]


def random_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate random words, so that texts with different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def _make_word(word_id: int) -> str:
    syllables = ["ka", "lo", "mi", "ner", "su", "té", "vo", "rin", "da", "pel"]
    return "".join(syllables[int(digit)] for digit in str(word_id))


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign ids and append edge-case texts, null ids, a duplicate row and a duplicate id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=1))
    return [
        *rows,
        rows[0],
        (None, random_text(-1001, 70)),
        (None, None),
        (2, random_text(-1002, 70)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame with columns to test name collisions."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        make_df(spark, rows, "doc_id long, text string")
        .repartition(3)
        .withColumns(extra_columns)
    )


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
