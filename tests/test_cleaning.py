"""Tests for data cleaning and schema normalization."""

from datetime import datetime

import pytest

from tests.support import make_df, line, make_raw_df, rows
from tillworks.operators import (
    baskets,
    cleaning,
    columns,
    quality,
    reports,
    segmentation,
)
from tillworks.queries import inputs

NAN = float("nan")

# Synthetic invoice lines, each with one data quality issue or edge case.
DIRTY_LINES = [
    ("1001", "A1", "MUG", 2, "2011-12-09 12:50:00", 2.5, 10.0, "UK"),
    ("1001", "A1", "MUG", 2, "2011-12-09 12:50:00", 2.5, 10.0, "UK"),
    ("1002", "A1", "MUG ", 1, "2011-12-08 13:00:00", 3.0, 2.0, "UK"),
    ("C1003", "A1", "MUG", 1, "2011-12-20 09:00:00", 2.5, 10.0, "UK"),
    ("c1004", "B2", "TRAY, RED", 4, "2011-12-01 12:50:00", 0.001, 10.0, "France"),
    (None, "B2", "TRAY, RED", 1, "2011-11-29 12:51:00", 4.0, 3.0, "France"),
    ("1005", "A1", "MUG", 1, "junk", 2.5, 4.0, "UK"),
    ("1006", "C3", None, 1, "2011-12-05 08:00:00", 1.0, 2.0, None),
    ("1007", "A1", "MUG", 1, "2011-12-05 08:00:00", 2.5, None, "UK"),
    ("1008", "A1", "MUG", 1, "2011-12-05 08:00:00", 2.5, NAN, "UK"),
    ("1009", "A1", "MUG", 0, "2011-12-05 08:00:00", 2.5, 2.0, "UK"),
    ("1010", "A1", "MUG", -1, "2011-12-05 08:00:00", -2.5, 2.0, "UK"),
    ("1011", "A1", "MUG", 1, "2011-12-05 08:00:00", 0.0, 2.0, "UK"),
    ("1012", "A1", "MUG", 1, "2011-12-05 08:00:00", NAN, 2.0, "UK"),
]


@pytest.fixture(scope="module")
def dirty(spark):
    return make_raw_df(spark, DIRTY_LINES)


def test_cleaning_keeps_duplicates_unparseable_dates_and_null_invoices(dirty):
    invoices = [invoice for (invoice,) in rows(cleaning.clean(dirty), "invoice")]
    assert invoices == [None, "1001", "1001", "1002", "1005", "1006", "c1004"]


def test_cleaning_is_idempotent(dirty):
    clean_df = cleaning.clean(dirty)
    assert rows(cleaning.clean(clean_df)) == rows(clean_df)


def test_each_report_applies_its_own_edge_case_handling(dirty):
    clean_df = cleaning.clean(dirty)
    assert rows(reports.sales_kpis(clean_df)) == [(20.504, 4, 5, pytest.approx(4.1008))]
    assert rows(segmentation.rfm_metrics(clean_df)) == [
        ("10", 0, 2, 10.004),
        ("2", 0, 2, 4.0),
        ("3", 9, 0, 4.0),
    ]
    assert baskets.build_baskets(clean_df).count() == 4
    assert rows(reports.top_products(clean_df, limit=1)) == [(1, "A1", "MUG ", 15.5)]


def test_unknown_country_returns_zero_kpis_and_no_products(dirty):
    clean_df = cleaning.clean(dirty)
    assert rows(reports.sales_kpis(clean_df, "uk")) == [(0.0, 0, 0, 0.0)]
    assert reports.top_products(clean_df, "uk").isEmpty()


def test_cleaning_audit_accounts_for_every_line(dirty):
    assert rows(quality.cleaning_audit(dirty)) == [
        ("bad_price", 2, 2, 0.0, 3),
        ("bad_quantity", 2, 2, 2.5, 2),
        ("cancelled", 1, 1, 2.5, 1),
        ("kept", 7, 5, 20.504, 0),
        ("no_customer", 2, 2, 5.0, 2),
    ]


def test_cancellation_matches_sale_at_same_timestamp_but_not_later(spark):
    noon = "2011-01-01 12:00:00"
    next_day = "2011-01-02 12:00:00"
    lines = [
        line(invoice="1", invoicedate=noon),
        line(invoice="W2", invoicedate=noon),
        line(invoice="3", invoicedate=next_day),
        line(invoice="C4", invoicedate=noon, quantity=-2),
        line(invoice="C5", invoicedate=next_day, quantity=-1, stockcode="OTHER"),
    ]
    matched_df = quality.match_cancellations(make_raw_df(spark, lines))
    assert rows(
        matched_df, "invoice", "cancelled_units", "sale_invoice", "sold_at", "days_kept"
    ) == [
        ("C4", 2, "W2", datetime(2011, 1, 1, 12), 0),
        ("C5", 1, None, None, None),
    ]


@pytest.mark.parametrize(
    "column", ["invoice", "quantity", "invoicedate", "price", "customer_id"]
)
def test_missing_column_error_includes_column_name(dirty, column):
    with pytest.raises(KeyError, match=f"lacks the columns ..{column[:7]}"):
        cleaning.clean(dirty.drop(column))


def test_alias_does_not_overwrite_existing_column(spark):
    df = make_df(
        spark, [("alias", "proper")], "invoicedate string, invoice_date string"
    )
    conformed_df = columns.conform_schema(
        df, ["invoice_date"], {"invoicedate": "invoice_date"}
    )
    assert rows(conformed_df, "invoice_date") == [("proper",)]


def test_normalizes_column_names_and_rejects_collisions(spark):
    df = make_df(spark, [(1, 2, 3)], "a int, b int, c int")
    renamed_df = columns.normalize_columns(
        df.toDF(" Customer \n ID ", "InvoiceDate", "Till No.")
    )
    assert renamed_df.columns == ["customer_id", "invoicedate", "till_no."]
    with pytest.raises(ValueError, match="price"):
        columns.normalize_columns(df.toDF("Price", "PRICE ", "c"))


def test_unions_sources_by_name_and_widens_to_string(spark):
    numeric_df = make_df(spark, [(1, 2.0), (1, 2.0)], "invoice bigint, price double")
    string_df = make_df(
        spark, [(3.0, "C1", 9)], "price double, invoice string, till int"
    )
    union_df = columns.union_sources(numeric_df, string_df)
    assert rows(union_df) == [("1", 2.0, None), ("1", 2.0, None), ("C1", 3.0, 9)]


def test_cleaning_plan_has_no_shuffle_or_python_udf(spark, small_data, capsys):
    inputs.sales(spark, small_data).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan


def test_report_uses_predicate_pushdown_and_column_pruning(spark, small_data, capsys):
    reports.top_products(inputs.sales(spark, small_data), "Brevonia").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(country,Brevonia)" in plan and "GreaterThan(quantity,0)" in plan
    assert "invoicedate" not in plan
