"""Tests for the row selection helpers shared by the operators."""

from pyspark.sql import functions as F

from tillworks.llm.corpus import sample_by_hash, to_keyed_texts


def test_sample_by_hash_returns_lowest_row_keys(spark):
    for n_rows in (0, 10, 5000):
        docs = spark.range(n_rows).select(
            F.col("id").alias("doc_id"), F.lit("same").alias("text")
        )
        expected = (
            to_keyed_texts(docs).select("row_key", "doc_id").orderBy("row_key").take(50)
        )
        assert sample_by_hash(docs, 50, F.col("doc_id")).collect() == expected
