"""Column expressions and DataFrame helpers shared by all document operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.staging import broadcast_if_small

MAX_DOC_ID = 2**63 - 1


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(docs["text"], F.lit(""))


def row_key(docs: DataFrame) -> Column:
    """Return a non-null 64-bit document key that is deterministic across scans and retries."""
    return F.xxhash64(docs["doc_id"].cast("long"), text_or_empty(docs))


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Project documents to ``doc_id``, ``row_key`` and a non-null ``text``."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        row_key(docs).alias("row_key"),
        text_or_empty(docs).alias("text"),
    )


def sample_by_hash(docs: DataFrame, sample_size: int, *columns: Column) -> DataFrame:
    """Sample up to ``sample_size`` rows of :func:`to_keyed_texts`, lowest keys first.

    Returns ``row_key`` and ``columns``. A limit alone would fetch ``sample_size`` rows from every
    partition. Keys are uniformly distributed, so a prefilter keeps about twice that many in total.
    """
    max_key = min(
        2**64 * (2 * sample_size + 100) // max(docs.count(), 1) - 2**63, MAX_DOC_ID
    )
    candidates = to_keyed_texts(docs).filter(F.col("row_key") <= max_key)
    return candidates.select("row_key", *columns).orderBy("row_key").limit(sample_size)


def doc_id_sort_key() -> Column:
    """Return a sort key that orders by ``doc_id`` with nulls last."""
    return F.coalesce("doc_id", F.lit(MAX_DOC_ID))


def exclude_rows(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``row_key``, keeping all columns of ``docs``."""
    keys = broadcast_if_small(excluded.select("row_key").distinct())
    return docs.join(keys, row_key(docs) == keys["row_key"], "left_anti")


def is_held_out(num_folds: int) -> Column:
    """Return whether a row is in the holdout fold. Rows with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )


def deduplicate_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring nulls and resolving conflicts to 0."""
    non_null = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_column).isNotNull()
    )
    return non_null.groupBy("doc_id").agg(
        F.min((F.col(label_column) > 0).cast("int")).alias("label")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that the optimiser cannot inline into downstream filters and lambdas.

    An array expression inlined into a lambda would be re-evaluated for each of its elements.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
