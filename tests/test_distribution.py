"""Skew-aware ranks, lags and joins must match native Spark results while distributing hot keys."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import make_df, rows, settings
from tillworks import session
from tillworks.operators import joins, ordering


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    records = [(i, rng.choice(keys), rng.choice([None, 1, 2, 3])) for i in range(600)]
    return make_df(spark, records, "id bigint, key string, value bigint")


@pytest.mark.parametrize("by", [[], ["key"]])
def test_ranks_and_running_totals_match_window_functions(skewed, as_if_large, by):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*by)
    window_cols = {
        "rank": F.row_number().over(window.orderBy(*order_by)),
        "group_size": F.count("*").over(window),
        "running_weight": F.sum("id").over(window.orderBy(*order_by)),
        "group_weight": F.sum("id").over(window),
    }
    ranked_df = ordering.with_rank(skewed, order_by, by, weight="id")
    assert rows(ranked_df, "id", *window_cols) == rows(
        skewed.withColumns(window_cols), "id", *window_cols
    )


@pytest.mark.parametrize(
    "last_value_at", [20, 600], ids=["carried over slices", "dense"]
)
def test_previous_value_matches_window_function(skewed, as_if_large, last_value_at):
    df = skewed.withColumn("value", F.when(F.col("id") < last_value_at, F.col("value")))
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn("previous", F.last("value", True).over(window))
    assert rows(ordering.with_previous(df, "value", ["key"], ["id"])) == rows(
        expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    labels_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, label int"
    )
    assert rows(joins.lookup(skewed, labels_df, "key", how)) == rows(
        skewed.join(labels_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    labels_df = make_df(spark, [("hot", 1)], "key string, label int")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = joins.lookup(skewed, labels_df, "key").withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = [
            count for _, count in rows(joined_df.groupBy("task").count())
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("key", ["id", "key"], ids=["even keys", "a hot key"])
def test_semi_and_anti_joins_limit_keys_per_partition(
    spark, skewed, as_if_large, monkeypatch, capsys, key, how
):
    monkeypatch.setattr(joins, "_KEYS_PER_TASK", 10)
    fact_df = skewed.withColumn("key", F.col(key).cast("string"))
    keys_df = make_df(spark, [("hot",), *((str(i),) for i in range(69))], "key string")
    filtered_df = joins.Dimension.of(keys_df).sift(fact_df, "key", how)
    filtered_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert filtered_df.rdd.getNumPartitions() == 7
    assert rows(filtered_df) == rows(fact_df.join(keys_df, "key", how))


def test_chained_lookups_evaluate_input_once(spark, skewed, as_if_large):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    joined_df = skewed.mapInArrow(count_rows, skewed.schema)
    for column in ("first", "second", "third"):
        labels_df = make_df(spark, [("hot", 1)], f"key string, {column} int")
        joined_df = joins.lookup(joined_df, labels_df, "key", "left")
    assert len(rows(joined_df)) == rows_evaluated.value == 600


def test_hot_key_sampling_rate_is_based_on_fact_table_size(
    spark, as_if_large, monkeypatch
):
    sample_sizes, find_hot_keys = [], joins._hot_keys
    monkeypatch.setattr(joins, "_ROWS_TO_INSPECT", 1000)
    monkeypatch.setattr(
        joins,
        "_hot_keys",
        lambda keys: sample_sizes.append(keys.count()) or find_hot_keys(keys),
    )
    assert joins.lookup(spark.range(100_000), spark.range(3), "id").count() == 3
    assert sample_sizes == [pytest.approx(1000, rel=0.2)]


def test_dimension_is_broadcast_only_within_size_threshold(spark, skewed):
    assert joins.Dimension.of(skewed).is_small
    with settings(spark, {joins.BROADCAST_SETTING: "1000"}):
        assert not joins.Dimension.of(skewed).is_small
        assert joins.Dimension.of(skewed.limit(3)).is_small


def test_top_per_group_applies_limit_before_shuffle(skewed, capsys):
    ordering.top_per_group(skewed, ["key"], ["id"], 3).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_scratch_folder_respects_session_config(spark, tmp_path):
    session.shared_folder(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {session.SHARED_FOLDER_SETTING: str(tmp_path)}):
            assert session.scratch_folder(spark, "work").startswith(f"{tmp_path}/work-")


def test_cluster_requires_configured_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(cluster_session)
