"""Tests that staging tables are sized correctly and cleaned up without affecting other data."""

from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from tests.support import settings
from tillworks.llm import staging
from tillworks.operators.joins import BROADCAST_SETTING


def get_storage_folder(stored_df):
    return Path(urlsplit(stored_df.inputFiles()[0]).path).parent


def test_operator_cleans_up_only_its_own_staging_tables(spark):
    input_df = staging.store(spark.range(5))
    staging_dirs = []
    original_conf = spark.conf.getAll

    @staging.stores_result
    def duplicate_rows(df):
        stored_df = staging.store(df.union(df))
        staging_dirs.append(get_storage_folder(stored_df))
        return stored_df

    assert duplicate_rows(input_df).count() == 10 and input_df.count() == 5
    assert not staging_dirs[0].exists() and spark.conf.getAll == original_conf


def test_text_length_counts_towards_broadcast_threshold(spark):
    with settings(spark, {BROADCAST_SETTING: "1000"}):
        assert staging.stage_with_stats(spark.range(10)).is_small
        assert not staging.stage_with_stats(
            spark.range(10).withColumn("text", F.lit("x" * 100))
        ).is_small
