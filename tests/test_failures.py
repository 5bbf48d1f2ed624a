"""Tests that retrying partially completed tasks does not affect results."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_sql
from tillworks.operators import baskets, cooccurrence, rules, segmentation
from tillworks.plans.loading import clean_table
from tillworks.queries import inputs, statements
from tillworks.session import checkpoint_observed, shared_folder
from tillworks.sources.exports import with_rule_text


def fail_first_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits all its rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(inject_failure, df.schema)


JOBS = {
    "rfm_segments": segmentation.rfm_segments,
    "basket_rules": lambda df: with_rule_text(rules.basket_rules(df)),
    "product_affinity": lambda df: cooccurrence.product_affinity(
        baskets.basket_lines(df)
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_task_retries_do_not_change_results(spark, small_data, name):
    result_df = JOBS[name](fail_first_attempt(inputs.sales(spark, small_data)))
    assert_same_rows(result_df.toArrow(), run_sql(statements.sql(name), small_data))


def test_retried_task_is_counted_once_and_checkpointed_to_shared_folder(spark):
    df, metrics = checkpoint_observed(
        fail_first_attempt(spark.range(100_000)), count=F.count("*")
    )
    assert metrics["count"] == df.count() == 100_000
    assert shared_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_clean_lines_are_counted_once_when_write_is_retried(
    spark, small_data, tmp_path
):
    report = clean_table(
        spark, fail_first_attempt(inputs.table(spark, small_data)), str(tmp_path)
    )
    assert report.figures["clean_lines"] == report.result.count() > 0
