"""Tests that report query plans push down filters and avoid redundant scans and parsing."""

import re

import pytest

from tillworks.operators import reports, segmentation
from tillworks.plans import loading, reporting, segments
from tillworks.queries import inputs, steps
from tillworks.sources.tables import read_table


@pytest.fixture(scope="module")
def clean(spark, small_data, tmp_path_factory):
    output_path = str(tmp_path_factory.mktemp("plans") / "clean")
    return loading.clean_table(spark, inputs.path(small_data), output_path).output


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def get_scan_formats(plan_text):
    return sorted(re.findall(r"^\(\d+\) Scan (parquet|csv)", plan_text, re.MULTILINE))


def test_date_filter_is_pushed_down_to_table_scan(spark, clean, plan):
    plan_text = plan(segmentation.customer_totals(read_table(spark, clean)))
    assert re.search(r"PushedFilters: .*IsNotNull\(invoice_date\)", plan_text)


def test_string_date_is_parsed_once(spark, small_data, plan):
    plan_text = plan(segmentation.customer_totals(inputs.sales(spark, small_data)))
    assert not re.search(r"Condition : .*invoicedate", plan_text)


def test_stage_counts_use_single_scan(spark, small_data, plan):
    assert get_scan_formats(plan(steps.stage_counts(spark, small_data))) == ["parquet"]


def test_country_report_scans_sales_twice_and_segments_once(
    spark, clean, tmp_path, plan, monkeypatch
):
    segments_path = segments.export_segments(
        spark, clean, str(tmp_path / "segments")
    ).output
    plans = []
    original_checkpoint = reports.checkpoint
    monkeypatch.setattr(
        reports,
        "checkpoint",
        lambda df: plans.append(plan(df)) or original_checkpoint(df),
    )
    plans.append(plan(reporting.country_report(spark, clean, segments_path)))
    assert get_scan_formats("".join(plans)) == ["csv", "parquet", "parquet"]
