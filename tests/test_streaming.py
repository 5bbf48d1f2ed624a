"""Streaming tests: restarting after a mid-batch failure must match an uninterrupted run."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_data import write_edge_case_folder
from tests.support import make_arrow_table, assert_same_rows, line, rows, run_sql
from tests.workbook_builder import HEADERS, SALE, build_yearly_workbook
from tillworks.queries import inputs, statements
from tillworks.sources import schemas, tables, workbooks
from tillworks.sources.tables import read_table, write_table
from tillworks.streaming import customers, loading, rules, sales
from tillworks.streaming.runner import Pace


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory):
    return write_edge_case_folder(tmp_path_factory.mktemp("odd"), files=2, seed=11)


@pytest.fixture(scope="module")
def stored(spark, odd_data, tmp_path_factory):
    """Write the rules and segments tables and return their paths."""
    folder = tmp_path_factory.mktemp("models")
    write_table(inputs.mined_rules(spark, odd_data), str(folder / "rules"))
    write_table(inputs.segments(spark, odd_data), str(folder / "segments"))
    return str(folder / "rules"), str(folder / "segments")


@pytest.fixture
def arrivals(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return str(tmp_path / "arrivals")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def run_with_stops(arrivals, monkeypatch):
    """Stream two files in order, failing and restarting after each write for the second file."""
    original_save = tables._save

    def save_then_fail(*args):
        original_save(*args)
        raise OSError("stopped")

    def run(start_query, files):
        first_file, second_file = files
        shutil.copy(first_file, arrivals)
        start_query().awaitTermination()
        shutil.copy(second_file, arrivals)
        with monkeypatch.context() as patch:
            patch.setattr(tables, "_save", save_then_fail)
            for restart_count in range(4):
                try:
                    start_query().awaitTermination()
                    break
                except StreamingQueryException as exc:
                    assert "stopped" in str(exc)
        assert 0 < restart_count < 3

    return run


def parts(data_dir, table="invoice_lines"):
    return sorted(Path(inputs.path(data_dir, table)).iterdir())


@pytest.mark.parametrize(
    ("statement", "stream", "read"),
    [
        ("stream_clean_lines", loading.clean_arrivals, read_table),
        ("stream_daily_kpis", sales.track_daily_kpis, read_table),
        ("stream_top_products", sales.track_top_products, read_table),
        ("stream_rfm_segments", customers.track_measures, customers.current_segments),
        ("stream_lapse_alerts", customers.track_spells, customers.current_spells),
    ],
)
def test_line_streams_resume_after_failure(
    spark, odd_data, arrivals, target, run_with_stops, statement, stream, read
):
    run_with_stops(lambda: stream(spark, arrivals, target), parts(odd_data))
    assert_same_rows(
        read(spark, target).toArrow(), run_sql(statements.sql(statement), odd_data)
    )


def test_rule_monitor_resumes_after_failure(
    spark, odd_data, stored, arrivals, target, run_with_stops
):
    run_with_stops(
        lambda: rules.monitor_rules(spark, arrivals, stored[0], target), parts(odd_data)
    )
    expected = run_sql(statements.sql("stream_rule_monitor"), odd_data)
    assert_same_rows(read_table(spark, f"{target}/confidence").toArrow(), expected)


def test_cart_offers_resume_after_failure(
    spark, odd_data, stored, arrivals, target, run_with_stops
):
    cart_files = parts(odd_data, "open_carts")
    run_with_stops(
        lambda: rules.offer_on_carts(spark, arrivals, *stored, target), cart_files
    )
    expected = run_sql(statements.sql("stream_cart_offers"), odd_data)
    assert_same_rows(read_table(spark, target).toArrow(), expected)


def test_workbooks_are_ingested_exactly_once_per_file_name(
    spark, arrivals, target, tmp_path, run_with_stops
):
    files = [tmp_path / "north.xlsx", tmp_path / "north again.xlsx"]
    for file in files:
        file.write_bytes(build_yearly_workbook([HEADERS, SALE]))
    # A synthetic file that is not a valid workbook.
    Path(arrivals, "notes.xlsx").write_text("call the branch")
    rejected_path = str(tmp_path / "rejected")
    run_with_stops(
        lambda: loading.watch_deliveries(spark, arrivals, target, rejected_path), files
    )
    assert rows(read_table(spark, target), "file_name") == [
        ("north again.xlsx",),
        ("north.xlsx",),
    ]
    statuses = rows(read_table(spark, rejected_path), "file_name", "status")
    assert statuses == [("notes.xlsx", "unreadable")]


def test_backlog_is_listed_once_across_micro_batches(spark, tmp_path, monkeypatch):
    input_dir, raw_path, rejected_path = (
        str(tmp_path / name) for name in ("delivery", "raw", "rejected")
    )
    Path(input_dir).mkdir()
    for name in ("_a.xlsx", "b.xlsx", "c.xlsx"):
        Path(input_dir, name).write_bytes(build_yearly_workbook([HEADERS, SALE]))
    list_calls = []
    original_list = workbooks.overlooked_entries
    monkeypatch.setattr(
        workbooks,
        "overlooked_entries",
        lambda *args: list_calls.append(args) or original_list(*args),
    )
    loading.watch_deliveries(
        spark, input_dir, raw_path, rejected_path, pace=Pace(1)
    ).awaitTermination()
    assert rows(read_table(spark, raw_path), "file_name") == [
        ("_a.xlsx",),
        ("b.xlsx",),
        ("c.xlsx",),
    ]
    assert len(list_calls) == 1


def test_streams_sharing_rejected_table_record_each_file_once(spark, tmp_path):
    rejected_path = str(tmp_path / "rejected")
    for branch in ("north", "south"):
        input_dir = tmp_path / branch
        raw_path = str(tmp_path / f"{branch} raw")
        input_dir.mkdir()
        # Synthetic inputs: an empty file, a non-workbook, and a file that Spark treats as hidden.
        (input_dir / f"{branch} empty").touch()
        (input_dir / f"{branch} note").write_text("call the branch")
        (input_dir / "_sales.xlsx").write_bytes(build_yearly_workbook([HEADERS, SALE]))
        for _ in range(2):
            loading.watch_deliveries(
                spark, str(input_dir), raw_path, rejected_path
            ).awaitTermination()
        assert rows(read_table(spark, raw_path), "file_name") == [("_sales.xlsx",)]
    rejected_names = [
        name for (name,) in rows(read_table(spark, rejected_path), "file_name")
    ]
    assert rejected_names == ["north empty", "north note", "south empty", "south note"]


def test_late_arriving_line_retracts_lapse_in_running_stream(
    spark, arrivals, target, tmp_path
):
    query = customers.track_spells(
        spark, arrivals, target, pace=Pace(interval="200 milliseconds")
    )

    def ingest_and_get_activity_periods(file_name, *days):
        lines = [line(invoice=day, invoicedate=f"{day} 12:00:00") for day in days]
        pq.write_table(make_arrow_table(lines, schemas.RAW_LINES), tmp_path / file_name)
        Path(arrivals, file_name).hardlink_to(tmp_path / file_name)
        query.processAllAvailable()
        return rows(customers.current_spells(spark, target), "orders", "lapsed")

    try:
        assert ingest_and_get_activity_periods("first", "2011-01-01", "2011-06-01") == [
            (1, False),
            (1, True),
        ]
        assert ingest_and_get_activity_periods("late", "2011-03-15") == [(3, False)]
    finally:
        query.stop()


def test_stream_checkpoints_state_and_preserves_session_config(spark, odd_data, target):
    original_conf = spark.conf.getAll
    sales.track_top_products(spark, inputs.path(odd_data), target).awaitTermination()
    assert spark.conf.getAll == original_conf
    changelog_files = list(Path(target, "_checkpoint").rglob("1.changelog"))
    assert len(changelog_files) == int(original_conf["spark.sql.shuffle.partitions"])
