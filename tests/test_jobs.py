"""End-to-end tests for the batch jobs and the CLI."""

import csv
from collections import defaultdict
from datetime import datetime
from fractions import Fraction
from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_clean_df,
    make_df,
    line,
    make_raw_df,
    rows,
    track_rows_read,
)
from tests.test_mining import brute_force_counts
from tests.workbook_builder import HEADERS, SALE, build_yearly_workbook
from tillworks import cli
from tillworks.operators import segmentation
from tillworks.plans import loading, mining, quarterly, refresh, reporting, segments
from tillworks.plans.job import RowCountError
from tillworks.queries import inputs
from tillworks.sources import exports, schemas
from tillworks.sources.tables import compact_table, read_table, write_table


@pytest.fixture
def at(tmp_path):
    return lambda name: str(tmp_path / name)


@pytest.fixture
def delivery(tmp_path):
    sales = [SALE, [*SALE[:2], "TRAY, RED ", *SALE[3:]], ["C9", *SALE[1:]]]
    (tmp_path / "delivery").mkdir()
    (tmp_path / "delivery" / "north.xlsx").write_bytes(
        build_yearly_workbook([HEADERS, *sales])
    )
    return str(tmp_path / "delivery")


def fail(*_, **__):
    raise OSError("stopped")


def test_full_refresh_aborts_on_failure_and_can_be_retried(
    spark, delivery, at, monkeypatch
):
    extra_sources = [make_raw_df(spark, [line(), line()])]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "export_segments", fail)
        refresh.full_refresh(spark, delivery, at("out"), extra_sources)
    assert not Path(at("out/rules")).exists()

    report = refresh.full_refresh(spark, delivery, at("out"), extra_sources)
    expected = dict(zip(refresh.STAGES, (3, 5, 4, 2, 3, 1)))
    assert (
        report.figures
        == dict(rows(read_table(spark, at("out/stage_counts"))))
        == expected
    )
    assert read_table(spark, at("out/clean")).count() == 4
    rules_df = exports.read_rules(spark, at("out/rules"))
    assert rows(rules_df, "antecedents", "consequents") == [("TRAY, RED ", "MUG")]


def test_full_refresh_counts_rows_without_extra_scans(spark, delivery, at, monkeypatch):
    write_table(make_raw_df(spark, [line()]), at("other"))
    other_rows_read, clean_rows_read = (
        track_rows_read(spark, monkeypatch, at(name)) for name in ("other", "out/clean")
    )
    report = refresh.full_refresh(spark, delivery, at("out"), [at("other")])
    assert other_rows_read.value == 1
    # The clean table is scanned once for the sample, once for segments and twice for rules.
    assert clean_rows_read.value == 4 * report.figures["clean_lines"]


def test_row_counts_match_tables_for_empty_duplicate_and_dirty_sources(
    spark, delivery, at
):
    lines = [
        line(),
        line(),
        line(invoice=None, description=None),
        line(customer_id=None),
    ]
    dirty_df = make_raw_df(spark, lines)
    empty_df = make_raw_df(spark, [])
    write_table(empty_df, at("empty"))
    extra_sources = [dirty_df, empty_df, dirty_df, at("empty")]
    ingest_report = loading.ingest(
        spark, delivery, at("raw"), at("rejected"), other_lines=extra_sources
    )
    assert ingest_report.figures["raw_lines"] == ingest_report.result.count() == 11
    guests_df = dirty_df.filter("customer_id is null")
    for source, expected_count in [
        (at("raw"), 8),
        (empty_df, 0),
        (at("empty"), 0),
        (guests_df, 0),
    ]:
        clean_report = loading.clean_table(spark, source, at("clean"))
        assert (
            clean_report.figures["clean_lines"]
            == clean_report.result.count()
            == expected_count
        )


def test_ingest_raises_when_extra_source_rows_are_dropped(
    spark, delivery, at, monkeypatch
):
    def write_with_dropped_rows(df, path):
        write_table(df.filter("invoice != 'LOST'") if path == at("raw") else df, path)

    write_table(make_raw_df(spark, [line(invoice="LOST")] * 2), at("other"))
    monkeypatch.setattr(loading, "write_table", write_with_dropped_rows)
    with pytest.raises(RowCountError, match="Read 5 lines"):
        loading.ingest(
            spark, delivery, at("raw"), at("rejected"), other_lines=[at("other")]
        )


def test_segment_export_is_sorted_across_part_files(spark, small_data, at, as_if_large):
    report = segments.export_segments(
        spark, inputs.sales(spark, small_data), at("segments")
    )
    part_files = sorted(Path(report.output).glob("*.csv"))
    records = [
        record
        for file in part_files
        for record in csv.DictReader(file.read_text().splitlines())
    ]
    sort_keys = [
        (r["segment"], *(-int(r[score]) for score in segmentation.SCORES))
        for r in records
    ]
    assert len(part_files) > 1 and sort_keys == sorted(sort_keys)
    assert len(records) == report.figures["customers"] and len(report.sample) == 5


@pytest.mark.parametrize(
    "job", [loading.clean_table, segments.export_segments, mining.export_rules]
)
def test_job_raises_on_missing_input_or_columns(spark, at, job):
    with pytest.raises(FileNotFoundError, match="missing"):
        job(spark, at("missing"), at("out"))
    with pytest.raises(KeyError, match="lacks the columns"):
        job(spark, spark.range(1), at("out"))


def test_export_rules_raises_when_all_descriptions_are_null(spark, at):
    with pytest.raises(ValueError, match="description"):
        mining.export_rules(
            spark, make_clean_df(spark, [line(description=None)]), at("rules")
        )


def test_reports_are_empty_when_inputs_are_missing(spark, at):
    empty_report_df = reporting.country_report(spark, at("clean"), at("segments"))
    assert rows(empty_report_df) == [(None, 0.0, 0, 0.0, 0, 0, 0, 0, [])]
    unscored_df = reporting.country_report(
        spark, make_clean_df(spark, [line()]), at("segments")
    )
    metrics = (1.0, 1, 1.0, 0, 0, 0, 0, ["A1"])
    assert rows(unscored_df) == [(None, *metrics), ("UK", *metrics)]
    assert reporting.top_products(spark, at("clean")).isEmpty()
    assert reporting.segments_in_country(
        spark, at("clean"), at("segments"), "UK"
    ).isEmpty()
    assert reporting.recommend_products(spark, at("rules")).isEmpty()
    assert reporting.list_countries(spark, at("clean")).isEmpty()
    assert reporting.rule_products(spark, at("rules")).isEmpty()


def test_country_segment_mix_uses_global_scores(spark, at):
    france_lines = [
        line(customer_id=float(customer_id), country="France") for customer_id in (1, 2)
    ]
    sales_df = make_clean_df(
        spark,
        [*france_lines, line(customer_id=2.0, invoice="2"), line(customer_id=3.0)],
    )
    segments.export_segments(spark, sales_df, at("segments"))
    mix_df = reporting.segment_mix(spark, sales_df, at("segments"), "France")
    assert rows(mix_df) == [("At Risk", 1, 0.5), ("Loyal", 1, 0.5)]


def make_revisions_df(spark, *lines):
    defaults = {"revision": 1, "line_no": 1, "voided": False}
    return make_df(
        spark, [line(**defaults | overrides) for overrides in lines], schemas.REVISIONS
    )


@pytest.mark.parametrize("order", list(permutations([1, 2])))
def test_void_supersedes_older_revision_in_any_arrival_order(spark, at, order):
    write_table(make_raw_df(spark, [line(), line(), line(invoice=None)]), at("raw"))
    for revision in order:
        revisions_df = make_revisions_df(
            spark, {"revision": revision, "voided": revision == 2}
        )
        loading.merge_revisions(spark, at("raw"), revisions_df)
        compact_table(spark, at("raw"))
    assert rows(read_table(spark, at("raw")), "invoice", "revision") == [(None, None)]
    report = loading.merge_revisions(
        spark, at("raw"), make_revisions_df(spark, {"revision": 3})
    )
    assert rows(report.result, "invoice", "revision") == [(None, None), ("1", 3)]


def test_merge_reports_change_counts_and_is_idempotent(spark, at):
    write_table(make_raw_df(spark, [line(invoice="1"), line(invoice="2")]), at("raw"))
    upserts = [{"quantity": 5}, {"quantity": 5}, {"invoice": "3"}]
    voids = [{"invoice": invoice, "voided": True} for invoice in ("2", "4")]
    for expected in (1, 0):
        report = loading.merge_revisions(
            spark, at("raw"), make_revisions_df(spark, *upserts, *voids)
        )
        assert report.figures == {
            "added": expected,
            "replaced": expected,
            "removed": expected,
        }
        assert rows(report.result, "invoice", "quantity") == [("1", 5), ("3", 1)]


def test_merge_into_plain_parquet_rewrites_only_affected_files(spark, at, as_if_large):
    for invoice in "12":
        invoice_df = make_raw_df(spark, [line(invoice=invoice)]).coalesce(1)
        invoice_df.write.mode("append").parquet(at("raw"))
    files_before = set(Path(at("raw")).glob("*.parquet"))
    loading.merge_revisions(spark, at("raw"), make_revisions_df(spark, {"quantity": 5}))
    assert len(files_before & set(Path(at("raw")).glob("*.parquet"))) == 1
    assert rows(spark.read.parquet(at("raw")), "invoice", "quantity") == [
        ("1", 5),
        ("2", 1),
    ]


def test_merge_can_be_retried_if_interrupted_after_recording_void(
    spark, at, monkeypatch
):
    write_table(make_raw_df(spark, [line()]), at("raw"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(loading, "upsert_table", fail)
        loading.merge_revisions(
            spark, at("raw"), make_revisions_df(spark, {"voided": True})
        )
    assert read_table(spark, at("raw")).count() == 1
    report = loading.merge_revisions(
        spark, at("raw"), make_revisions_df(spark, {"voided": True})
    )
    assert report.figures["removed"] == 1 and report.result.isEmpty()


def test_upserted_segments_match_full_recompute(spark, at):
    def make_sales_df(*customer_ids):
        return make_clean_df(
            spark,
            [line(customer_id=float(customer_id)) for customer_id in customer_ids],
        )

    segments.upsert_segments(spark, make_sales_df(1, 2, 3), at("segments"))
    report = segments.upsert_segments(spark, make_sales_df(1, 3, 4), at("segments"))
    assert report.figures == {"unchanged": 1, "deleted": 1, "updated": 1, "inserted": 1}
    rerun_report = segments.upsert_segments(
        spark, make_sales_df(1, 3, 4), at("segments")
    )
    assert rerun_report.figures == {"unchanged": 3}
    expected_df = segmentation.rfm_segments(make_sales_df(1, 3, 4))
    assert rows(read_table(spark, at("segments"))) == rows(expected_df)


def test_large_segment_upsert_does_not_sort_unchanged_customers(spark, at, as_if_large):
    lines = [line(customer_id=float(customer_id)) for customer_id in range(10, 60)]
    scored_df = segmentation.rfm_segments(make_clean_df(spark, lines))
    write_table(
        scored_df.coalesce(1).sortWithinPartitions(F.desc("customer_id")),
        at("segments"),
    )
    revised_df = make_clean_df(spark, [*lines, line(customer_id=59.0)])
    report = segments.upsert_segments(spark, revised_df, at("segments"))
    assert report.figures == {"unchanged": 49, "updated": 1}
    for file in Path(at("segments")).glob("*.parquet"):
        customer_ids = pq.read_table(file)["customer_id"].to_pylist()
        assert customer_ids == sorted(customer_ids, reverse=True)
    assert rows(read_table(spark, at("segments"))) == rows(
        segmentation.rfm_segments(revised_df)
    )


def test_update_itemsets_resumes_and_merges_late_lines_into_baskets(
    spark, at, monkeypatch
):
    initial_lines = [line(invoice="1"), line(invoice="2")]
    late_lines = [line(invoice="1", description="TRAY", loaded_at=datetime(2011, 4, 1))]

    def run_update(lines):
        return quarterly.update_itemsets(
            spark, make_raw_df(spark, lines), at("store"), min_baskets=1
        )

    run_update(initial_lines)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(quarterly, "itemsets_over_time", fail)
        run_update(initial_lines + late_lines)
    assert run_update(initial_lines + late_lines).figures == {
        "batches": 1,
        "full_passes": 1,
    }
    report = run_update(initial_lines + late_lines)
    assert report.figures == {"batches": 0, "full_passes": 0}
    assert [(quarter.month, *values) for quarter, *values in rows(report.result)] == [
        (1, ["MUG"], 2, 1.0),
        (4, ["MUG"], 2, 1.0),
        (4, ["MUG", "TRAY"], 1, 0.5),
        (4, ["TRAY"], 1, 0.5),
    ]


def test_update_itemsets_processes_typical_quarter_incrementally(spark, at):
    items_by_invoice, lines = defaultdict(set), []

    def load_and_verify_quarter(month, baskets):
        for invoice, items in baskets:
            items_by_invoice[invoice] |= set(items)
            invoice_fields = {
                "invoice": str(invoice),
                "loaded_at": datetime(2011, month, 1),
            }
            lines.extend(line(description=item, **invoice_fields) for item in items)
        report = quarterly.update_itemsets(
            spark, make_raw_df(spark, lines), at("store"), 0.4, 1
        )
        actual = rows(
            report.result.filter(F.month("load_quarter") == month), "items", "baskets"
        )
        expected = brute_force_counts(list(items_by_invoice.values()), Fraction(2, 5))
        assert actual == sorted(
            (list(items), count) for items, count in expected.items()
        )
        return report.figures["full_passes"], ("a", "b") in expected

    assert load_and_verify_quarter(
        1, enumerate(["ab"] * 8 + ["a"] * 7 + ["c"] * 5)
    ) == (1, True)
    assert load_and_verify_quarter(4, enumerate(["a"] * 4, start=20)) == (0, False)
    assert load_and_verify_quarter(7, [(8, "b"), (9, "b"), (0, "a")]) == (0, True)
    assert load_and_verify_quarter(10, enumerate(["c"] * 9, start=30)) == (1, False)


def test_update_itemsets_reprocesses_open_quarter(spark, at):
    def run_update(*lines):
        raw_df = make_raw_df(spark, lines)
        return quarterly.update_itemsets(spark, raw_df, at("store"), 0.5, 1).result

    assert rows(run_update(line()), "items", "baskets") == [(["MUG"], 1)]
    tray_lines = [line(invoice=invoice, description="TRAY") for invoice in "23"]
    assert rows(run_update(line(), *tray_lines), "items", "baskets") == [(["TRAY"], 2)]


def test_cli_runs_jobs_in_sequence(spark, delivery, at, capsys):
    raw_path, clean_path, segments_path, rules_path = map(
        at, ("raw", "clean", "segments", "rules")
    )
    commands = [
        [
            "ingest",
            "--delivery",
            delivery,
            "--raw",
            raw_path,
            "--rejected",
            at("rejected"),
        ],
        ["clean", "--raw", raw_path, "--clean", clean_path],
        ["segment", "--clean", clean_path, "--export", segments_path],
        ["mine", "--clean", clean_path, "--export", rules_path, "--min-support", "0.5"],
        [
            "report",
            "--clean",
            clean_path,
            "--segments",
            segments_path,
            "--save",
            at("report"),
        ],
        [
            "report",
            "--clean",
            clean_path,
            "--segments",
            segments_path,
            "--csv",
            at("report.csv"),
        ],
        ["recommend", "--rules", rules_path, "--product", "TRAY"],
    ]
    assert [cli.main(command) for command in commands] == [0] * len(commands)
    assert rows(read_table(spark, at("report")), "country", "loyal") == [
        (None, 1),
        ("UK", 1),
    ]
    assert (
        rows(spark.read.csv(at("report.csv"), header=True), "top_stockcodes")
        == [("A1",)] * 2
    )
    assert "|TRAY   |1       |MUG" in capsys.readouterr().out


def test_cli_reports_failure_on_stderr(spark, at, capsys):
    assert cli.main(["clean", "--raw", at("missing"), "--clean", at("clean")]) == 1
    assert "No table at" in capsys.readouterr().err


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"tillworks {command}" in capsys.readouterr().out
