"""Tests for outputs that external tools also read and write, using synthetic sales data."""

import csv
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    LARGE_DATA_CONF,
    make_clean_df,
    make_df,
    line,
    make_raw_df,
    rows,
    track_rows_read,
    settings,
)
from tillworks import cli
from tillworks.operators.cleaning import with_sale_month
from tillworks.plans.publishing import publish
from tillworks.plans.reporting import product_report
from tillworks.plans.restating import restate_clean_table
from tillworks.sources import files, schemas

OUTPUTS = ("clean", "segments", "rules", "countries")
RULE_HEADER = "antecedents,consequents,support,confidence,lift\n"


def make_sale_line(invoice, month, **overrides):
    return line(
        invoice=invoice, invoicedate=month and f"2011-0{month}-05 10:00:00", **overrides
    )


def write_partitioned_by_month(spark, lines, table_path):
    table = with_sale_month(make_clean_df(spark, lines)).toArrow()
    pq.write_to_dataset(table, table_path, partition_cols=["sale_month"])


def make_revisions_df(spark, *lines):
    defaults = {"revision": 1, "line_no": 1, "voided": False}
    return make_df(
        spark, [defaults | overrides for overrides in lines], schemas.REVISIONS
    )


def read_invoice_partitions(table_path):
    return sorted(
        (invoice, file.parent.name.removeprefix("sale_month="))
        for file in table_path.rglob("*.parquet")
        for invoice in pq.ParquetFile(file).read()["invoice"].to_pylist()
    )


def test_publish_overwrites_externally_written_outputs(spark, tmp_path):
    paths = [
        tmp_path / name for name in ("clean", "segments", "rules", "countries.csv")
    ]
    write_partitioned_by_month(spark, [make_sale_line("9", 1)], paths[0])
    paths[3].write_text("country\nOld\n")
    country = ' Côte, "Sud" '
    raw_df = make_raw_df(
        spark, [line(country=country), line(description="TRAY ", country="")]
    )
    assert rows(publish(spark, raw_df, *map(str, paths)).result) == [
        ("clean", 2, 8, 2.0),
        ("countries", 2, len(country), 0.0),
        ("rules", 2, 16, 2.0),
        ("segments", 1, len("Loyal"), 2.0),
    ]
    assert read_invoice_partitions(paths[0]) == [("1", "clean")] * 2
    readers = [
        csv.DictReader(file.read_text().splitlines())
        for file in paths[3].rglob("*.csv")
    ]
    assert sorted(row["country"] for reader in readers for row in reader) == [
        "",
        country,
    ]
    assert [file.read_text() for file in paths[3].rglob("*.old")] == ["country\nOld\n"]


def test_country_list_and_clean_control_totals_share_one_scan(
    spark, tmp_path, monkeypatch
):
    paths = [str(tmp_path / name) for name in OUTPUTS]
    clean_rows_read = track_rows_read(spark, monkeypatch, paths[0])
    publish(spark, make_raw_df(spark, [line()]), *paths)
    # One shared scan, plus one for the sample, one for segments and two for rules.
    assert clean_rows_read.value == 5


@pytest.mark.parametrize("options", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_clean_control_totals_include_rows_with_null_country(spark, tmp_path, options):
    lines = [
        line(),
        line(),
        line(country=None, price=2.5),
        line(country="FR", description=None),
    ]
    paths = [str(tmp_path / name) for name in OUTPUTS]
    with settings(spark, options):
        control_totals = rows(publish(spark, make_raw_df(spark, lines), *paths).result)
    assert control_totals[:2] == [("clean", 4, 9, 5.5), ("countries", 2, 4, 0.0)]
    part_files = sorted((tmp_path / "countries").glob("*.csv"))
    assert [
        name for file in part_files for name in file.read_text().splitlines()[1:]
    ] == ["FR", "UK"]


def test_publish_without_valid_sales_reports_zero_control_totals(spark, tmp_path):
    paths = [str(tmp_path / name) for name in OUTPUTS]
    control_totals_df = publish(
        spark, make_raw_df(spark, [line(customer_id=None)]), *paths
    ).result
    assert rows(control_totals_df) == [(name, 0, 0, 0.0) for name in sorted(OUTPUTS)]
    assert [file.read_text() for file in (tmp_path / "countries").glob("*.csv")] == [
        "country\n"
    ]


def test_restatement_preserves_unaffected_partitions_and_is_idempotent(spark, tmp_path):
    write_partitioned_by_month(
        spark,
        [
            make_sale_line("1", 1),
            make_sale_line("2", 2),
            make_sale_line("3", 3),
            make_sale_line("4", None),
        ],
        tmp_path,
    )
    january_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("*=2011-01-01/*")
    }
    revisions_df = make_revisions_df(
        spark, make_sale_line("2", 3, price=5.0), make_sale_line("4", None, voided=True)
    )
    assert rows(restate_clean_table(spark, str(tmp_path), revisions_df).result) == [
        (None, 1, 1, 0, 0, 1.0, 0.0),
        (date(2011, 1, 1), 1, 0, 0, 1, 1.0, 1.0),
        (date(2011, 2, 1), 1, 1, 0, 0, 1.0, 0.0),
        (date(2011, 3, 1), 1, 0, 1, 2, 1.0, 6.0),
    ]
    restate_clean_table(spark, str(tmp_path), revisions_df)
    expected = [("1", "2011-01-01"), ("2", "2011-03-01"), ("3", "2011-03-01")]
    assert read_invoice_partitions(tmp_path) == expected
    assert january_mtimes == {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("*=2011-01-01/*")
    }


def test_restatement_of_null_date_partition_recovers_after_failure(
    spark, tmp_path, monkeypatch
):
    write_partitioned_by_month(
        spark, [make_sale_line("1", None), make_sale_line("2", None)], tmp_path
    )
    revisions_df = make_revisions_df(spark, make_sale_line("2", 3))
    original_move = files.move

    def fail_on_parquet_move(session, source, target):
        if target.endswith(".parquet"):
            raise OSError("stopped")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", fail_on_parquet_move)
        restate_clean_table(spark, str(tmp_path), revisions_df)
    restate_clean_table(spark, str(tmp_path), revisions_df)
    expected = [("1", "__HIVE_DEFAULT_PARTITION__"), ("2", "2011-03-01")]
    assert read_invoice_partitions(tmp_path) == expected


def test_full_product_report_is_saved_when_display_is_filtered(spark, tmp_path, capsys):
    rules_path = tmp_path / "rules.csv"
    table_path = str(tmp_path / "report")
    rules_path.write_text(f"{RULE_HEADER}MUG,TRAY,0.1,junk,2\nMUG,,0.1,0.6,2\n")
    command = [
        "product-report",
        "--rules",
        str(rules_path),
        "--table",
        table_path,
        "--product",
        "MUG",
    ]
    assert cli.main(command) == 0
    assert "|2            |[{TRAY, 0.1, NULL, 2.0}]" in capsys.readouterr().out
    assert sorted(pq.read_table(table_path)["product"].to_pylist()) == ["MUG", "TRAY"]
    rules_path.write_text("antecedents,consequents\nMUG,TRAY\n")
    assert cli.main(command) == 1


@pytest.mark.parametrize("content", [None, "", RULE_HEADER])
def test_product_report_without_rules_warns_and_is_empty(
    spark, tmp_path, caplog, content
):
    if content is not None:
        (tmp_path / "rules.csv").write_text(content)
    assert product_report(
        spark, str(tmp_path / "rules.csv"), str(tmp_path / "report")
    ).isEmpty()
    assert "No rules at" in caplog.text
