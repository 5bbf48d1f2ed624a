"""Tests for table storage and CSV exports."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import make_df, rows, settings
from tillworks.sources import csv_records, exports, files, tables

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def list_parquet_files(path):
    return {file.name for file in Path(path).glob("*.parquet")}


def test_overwrite_exposes_only_new_rows_and_archives_old_files(spark, path):
    make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA).write.parquet(path)
    tables.write_table(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA), path)
    assert (
        rows(tables.read_table(spark, path))
        == rows(spark.read.parquet(path))
        == [("b", 2)]
    )
    assert pq.read_table(path).to_pylist() == [{"key": "b", "value": 2}]
    (superseded_dir,) = Path(path, "_superseded").iterdir()
    assert rows(spark.read.parquet(str(superseded_dir))) == [("a", 1)]


@pytest.mark.parametrize("finished_moves", range(6))
def test_read_recovers_from_interrupted_commit(
    spark, path, monkeypatch, finished_moves
):
    tables.write_table(spark.range(0, 4, numPartitions=2), path)
    allowed_moves = iter(range(finished_moves))
    original_move = files.move

    def move_or_fail(*args):
        if next(allowed_moves, None) is None:
            raise OSError("stopped")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", move_or_fail)
        tables.write_table(spark.range(4, 8, numPartitions=2), path)
    expected = [(n,) for n in (range(4, 8) if finished_moves else range(4))]
    assert (
        rows(tables.read_table(spark, path))
        == rows(spark.read.parquet(path))
        == expected
    )


def test_failed_write_preserves_existing_rows(spark, path):
    tables.write_table(spark.range(3), path)
    failing_df = spark.range(100).select(
        F.when(F.col("id") == 99, F.raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        tables.write_table(
            failing_df.toDF("id").select(F.col("id").cast("bigint")), path
        )
    assert tables.read_table(spark, path).count() == 3
    tables.append_table(spark.range(2), path)
    assert tables.read_table(spark, path).count() == 5
    assert pq.read_table(path).num_rows == 5


def test_write_rejects_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        tables.write_table(spark.range(1), str(tmp_path))


def test_missing_table_raises_unless_missing_ok(spark, path):
    with pytest.raises(FileNotFoundError, match="table"):
        tables.read_table(spark, path)
    empty_df = tables.read_table(spark, path, KEY_VALUE_SCHEMA, missing_ok=True)
    assert empty_df.columns == ["key", "value"] and empty_df.isEmpty()


def test_labelled_append_is_idempotent(spark, path):
    for label, row in [
        ("one", ("a", 1)),
        ("two", ("b", 2)),
        ("two", ("b", 2)),
        ("one", ("a", 1)),
    ]:
        tables.append_table(make_df(spark, [row], KEY_VALUE_SCHEMA), path, label)
    assert rows(tables.read_table(spark, path)) == [("a", 1), ("b", 2)]


def test_upsert_replaces_and_deletes_all_rows_per_key(spark, path):
    tables.write_table(
        make_df(spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], KEY_VALUE_SCHEMA),
        path,
    )
    tables.upsert_table(
        make_df(spark, [("a", 5), (None, 6), (None, 6)], KEY_VALUE_SCHEMA),
        path,
        ["key"],
    )
    tables.append_table(make_df(spark, [("a", 7), ("b", 8)], KEY_VALUE_SCHEMA), path)
    deleted_keys_df = make_df(spark, [("b",)], "key string")
    tables.upsert_table(
        make_df(spark, [("c", 9)], KEY_VALUE_SCHEMA),
        path,
        ["key"],
        removed=deleted_keys_df,
    )
    expected = [(None, 6), (None, 6), ("a", 5), ("a", 7), ("c", 9)]
    assert rows(spark.read.parquet(path)) == expected
    tables.compact_table(spark, path)
    assert rows(spark.read.parquet(path)) == expected


def test_small_upsert_does_not_rewrite_or_checkpoint_full_table(
    spark, path, as_if_large, monkeypatch
):
    tables.write_table(
        spark.range(0, 100_000, numPartitions=10).withColumn("n", F.lit(0)), path
    )
    files_before = list_parquet_files(path)
    checkpoint_row_counts = []
    original_checkpoint = type(spark.range(0)).checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        checkpoint_row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    batch_df = make_df(spark, [(5, 1), (7, 1)], "id long, n int")
    assert rows(tables.read_rows_by_keys(path, batch_df.select("id"))) == [
        (5, 0),
        (7, 0),
    ]
    tables.upsert_table(batch_df, path, ["id"])
    assert (
        len(files_before - list_parquet_files(path)) == 1
        and max(checkpoint_row_counts) < 10
    )
    assert rows(spark.read.parquet(path).groupBy("n").count()) == [(0, 99_998), (1, 2)]


def test_upsert_preserves_hive_style_partitions(spark, tmp_path):
    path = str(tmp_path / "50% of a+b")
    existing_rows = [("New York: é", 1), ("New York: é", 2), ("Leeds", 3)]
    make_df(spark, existing_rows, KEY_VALUE_SCHEMA).coalesce(1).write.partitionBy(
        "key"
    ).parquet(path)
    unaffected_files = list_parquet_files(f"{path}/key=Leeds")
    tables.upsert_table(
        make_df(spark, [("Bath", 2)], KEY_VALUE_SCHEMA), path, ["value"]
    )
    assert rows(spark.read.parquet(path)) == [
        (1, "New York: é"),
        (2, "Bath"),
        (3, "Leeds"),
    ]
    assert list_parquet_files(f"{path}/key=Leeds") == unaffected_files


def test_csv_special_characters_round_trip_in_spark_and_python(spark, path):
    texts = [
        "A ",
        " B",
        '7" X, Y',
        '"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "#1",
        "É\t",
    ]
    df = make_df(spark, [(text, text) for text in texts], "a string, b string")
    exports.write_csv(df.limit(3), path)
    exports.write_csv(df, path)
    assert rows(exports.read_csv(spark, path, ["a", "b"])) == rows(df)
    parsed_values = []
    for part_file in Path(path).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            parsed_values += [record["a"] for record in csv.DictReader(file)]
    assert sorted(parsed_values) == sorted(texts)


def test_large_csv_is_split_at_record_boundaries(
    spark, tmp_path, monkeypatch, as_if_large
):
    texts = [
        "plain",
        '"',
        "two\nlines",
        '\n"\n,\n\n',
        "a,b",
        "cr\r\nlf",
        'end"\n',
        "",
        "É ",
    ]
    csv_path = tmp_path / "rules.csv"
    with csv_path.open("w", newline="", encoding="utf-8") as file:
        file.write('a,note,b\r\n7" TRAY,a stray quote,x\r\n\r\n')
        csv.writer(file).writerows((a, "-", b) for a in texts for b in texts)
    unsplit_rows = rows(exports.read_csv(spark, str(csv_path), ["a", "b"]))
    monkeypatch.setattr(csv_records, "LARGE_FILE_BYTES", 0)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        split_df = exports.read_csv(spark, str(csv_path), ["a", "b"])
    values = [text.replace("\r\n", "\n") or None for text in texts]
    expected = [(a, b) for a in values for b in values] + [('7" TRAY', "x")]
    assert (
        rows(split_df)
        == unsplit_rows
        == rows(make_df(spark, expected, "a string, b string"))
    )
    assert split_df.rdd.getNumPartitions() > 1


def test_large_segments_csv_is_read_in_multiple_partitions(spark, tmp_path):
    csv_path = tmp_path / "segments.csv"
    header = (
        "customer_id,recency_days,frequency,monetary,r_score,f_score,m_score,segment\n"
    )
    csv_path.write_text(
        header + "".join(f"{n},4,3,9.5,5,2,1,Loyal\n" for n in range(200))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        segments_df = exports.read_segments(spark, str(csv_path))
        assert (
            segments_df.rdd.getNumPartitions() > 3
            and len(set(rows(segments_df))) == 200
        )


def test_segments_are_read_by_column_name(spark, tmp_path):
    csv_path = tmp_path / "segments.csv"
    csv_path.write_text(
        "segment,note,customer_id,m_score,f_score,r_score,monetary,frequency,recency_days\r\n"
        "Loyal,x,123.0,1,2,5,9.5,3.0,4\r\n"
    )
    assert rows(exports.read_segments(spark, str(csv_path))) == [
        ("123", 4, 3, 9.5, 5, 2, 1, "Loyal")
    ]


def test_read_rules_tolerates_invalid_metrics_but_rejects_missing_column(
    spark, tmp_path
):
    csv_path = tmp_path / "rules.csv"
    csv_path.write_text(
        'lift,confidence,support,consequents,antecedents\noops,0.6,-1,,"TRAY, RED"\n'
    )
    assert rows(exports.read_rules(spark, str(csv_path))) == [
        ("TRAY, RED", None, -1.0, 0.6, None, ["TRAY", "RED"], [])
    ]
    csv_path.write_text("antecedents,consequents,support,confidence\nA,B,0.1,0.6\n")
    with pytest.raises(KeyError, match="lift"):
        exports.read_rules(spark, str(csv_path))


@pytest.mark.parametrize(
    ("read", "width"), [(exports.read_segments, 8), (exports.read_rules, 7)]
)
def test_missing_export_warns_and_returns_empty_df(spark, path, caplog, read, width):
    empty_df = read(spark, path)
    assert len(empty_df.columns) == width and empty_df.isEmpty()
    assert "No CSV file" in caplog.text


def test_upsert_preserves_order_of_unmatched_rows(spark, path):
    tables.write_table(
        make_df(spark, zip("dbca", range(4)), KEY_VALUE_SCHEMA).coalesce(1), path
    )
    tables.upsert_table(make_df(spark, [("c", 9)], KEY_VALUE_SCHEMA), path, ["key"])
    actual = pq.read_table(path).to_pydict()
    assert [key for key in actual["key"] if key != "c"] == ["d", "b", "a"]
    assert dict(zip(*actual.values())) == {"a": 3, "b": 1, "c": 9, "d": 0}


@pytest.mark.parametrize("without_key", [0, 100], ids=["even keys", "a hot key"])
def test_large_upsert_preserves_order_of_unmatched_rows(
    spark, path, as_if_large, without_key
):
    keys = [f"{number:02}" for number in reversed(range(100))] + [None] * without_key
    existing_rows = [(key, position) for position, key in enumerate(keys)]
    tables.write_table(
        make_df(spark, existing_rows, KEY_VALUE_SCHEMA).coalesce(1), path
    )
    tables.upsert_table(make_df(spark, [("99", -1)], KEY_VALUE_SCHEMA), path, ["key"])
    assert rows(spark.read.parquet(path)) == rows(
        make_df(spark, [("99", -1), *existing_rows[1:]], KEY_VALUE_SCHEMA)
    )
    for name in list_parquet_files(path):
        positions = pq.read_table(f"{path}/{name}")["value"].to_pylist()
        assert positions == sorted(positions)
