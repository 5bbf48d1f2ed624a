"""Tests for workbook parsing and ingestion. The corrupt files are synthetic."""

import pytest

from tests.odd_data import write_folder
from tests.support import make_df, line, rows
from tests.workbook_builder import (
    HEADERS,
    SALE,
    RawCell,
    build_workbook,
    build_yearly_workbook,
)
from tillworks.operators import quality
from tillworks.plans import loading
from tillworks.plans.job import RowCountError
from tillworks.queries import loading as queries
from tillworks.queries import steps, streams
from tillworks.sources import schemas, tables, workbooks

FIRST, SECOND = workbooks.YEARLY_SHEETS
EXPECTED_SALE_ROW = ("1001", "A1", "MUG", 2, "2010-12-01 12:00:00", 2.5, 10.0, "UK")


def decode(spark, **contents):
    return workbooks.decode_workbooks(
        make_df(spark, contents.items(), schemas.WORKBOOK_ARCHIVE)
    )


def read_workbook_rows(spark, content, *columns):
    return rows(workbooks.workbook_lines(decode(spark, file=content)), *columns)


@pytest.mark.parametrize("inline", [False, True], ids=["shared text", "inline text"])
def test_columns_match_by_normalised_header(spark, inline):
    reordered_sheet = [[" Customer\n ID", "Till No", "INVOICE"], [11, 4, "C7"]]
    content = build_workbook(
        {"Notes": [["x"], [1]], SECOND: reordered_sheet, FIRST: [HEADERS, SALE]}, inline
    )
    assert read_workbook_rows(spark, content) == [
        ("file", FIRST, 2, *EXPECTED_SALE_ROW, []),
        (
            "file",
            SECOND,
            2,
            "C7",
            None,
            None,
            None,
            None,
            None,
            11.0,
            None,
            [("till_no", "4")],
        ),
    ]


def test_preserves_row_numbers_and_skips_blank_rows(spark):
    error_cell = RawCell('t="e"><v>#N/A</v>')
    sheet = [["Invoice"], None, [1], [], [""], [error_cell], [None, "no header"], [1]]
    assert read_workbook_rows(
        spark, build_yearly_workbook(sheet), "sheet_row", "invoice"
    ) == [
        (3, "1"),
        (7, None),
        (8, "1"),
    ]


def test_cells_are_cast_to_column_type(spark):
    text_runs = "<r><t>A_x000D_</t></r><r><t>B</t></r><rPh><t>c</t></rPh>"
    rich_text_cell = RawCell(f't="inlineStr"><is>{text_runs}</is>')
    formula_cell = RawCell('t="str"><f>A1</f><v>7</v>')
    sheet = [
        ["Description", "Quantity", "Price"],
        [" MUG ", "12", "2.50"],
        [12.0, 2.5, "free"],
        [1.5, "tbc", -1],
        [rich_text_cell, formula_cell, "NaN"],
    ]
    content = build_yearly_workbook(sheet)
    assert read_workbook_rows(
        spark, content, "sheet_row", "description", "quantity", "price"
    ) == [
        (2, " MUG ", 12, 2.5),
        (3, "12", None, None),
        (4, "1.5", None, -1.0),
        (5, "A\rB", 7, None),
    ]


@pytest.mark.parametrize(("from_1904", "day"), [(False, 40513), (True, 39051)])
def test_serial_dates_round_to_seconds_in_both_date_systems(spark, from_1904, day):
    sheet = [["InvoiceDate"], [day + 0.5], [day + 0.9999999], ["40513"], [1e20]]
    content = build_yearly_workbook(sheet, from_1904=from_1904)
    assert read_workbook_rows(spark, content, "sheet_row", "invoicedate") == [
        (2, "2010-12-01 12:00:00"),
        (3, "2010-12-02 00:00:00"),
        (4, "40513"),
        (5, None),
    ]


def test_workbook_is_accepted_or_rejected_atomically(spark):
    valid_sheet = [HEADERS, SALE]
    decoded_df = decode(
        spark,
        cut=build_yearly_workbook(valid_sheet)[:300],
        broken_sheet=build_yearly_workbook(valid_sheet, [HEADERS, [RawCell("><v>")]]),
        one_sheet=build_workbook({FIRST: valid_sheet}),
        twice=build_yearly_workbook(valid_sheet, [["Price", "PRICE "]]),
        partial=build_yearly_workbook(
            valid_sheet, [[*HEADERS[:-2], "Till", " ", "  "]]
        ),
    )
    assert rows(workbooks.get_workbook_statuses(decoded_df).drop("reason")) == [
        ("broken_sheet", "unreadable", None, None, None),
        ("cut", "unreadable", None, None, None),
        ("one_sheet", "missing_sheet", None, None, None),
        ("partial", "ok", 1, ["country", "customer_id"], ["till"]),
        ("twice", "repeated_header", None, None, None),
    ]
    assert rows(workbooks.workbook_lines(decoded_df), "file_name") == [("partial",)]


def test_detects_duplicates_from_overlapping_sheets_and_copied_files(spark):
    other_sale = [*SALE[:3], 4, *SALE[4:]]
    overlapping = build_yearly_workbook(
        [HEADERS, SALE, SALE, other_sale], [HEADERS, SALE]
    )
    contents = {
        "a": overlapping,
        "b": overlapping,
        "c": build_yearly_workbook([HEADERS, SALE, SALE]),
    }
    files_df = make_df(
        spark, [*contents.items(), ("d", b""), ("e", b"")], schemas.WORKBOOK_ARCHIVE
    )
    lines_df = workbooks.workbook_lines(workbooks.decode_workbooks(files_df))
    assert rows(quality.duplicate_deliveries(lines_df, files_df)) == [
        ("a", None, 4, 1, 5.0),
        ("b", "a", 4, 4, 25.0),
    ]


def test_unpack_archive_round_trips_special_file_names(spark, tmp_path):
    names = [
        "plain.xlsx",
        "_hidden",
        ".dot",
        "../up",
        "a b+c%20.xlsx",
        "é:[1]*.gz",
        "encoded~x",
    ]
    content = build_yearly_workbook([HEADERS, SALE])
    folder = str(tmp_path / "new delivery")
    archive_df = make_df(
        spark, [(name, content) for name in names], schemas.WORKBOOK_ARCHIVE
    )
    workbooks.unpack_archive(archive_df, folder)
    actual = rows(workbooks.read_workbooks(spark, folder), "file_name")
    assert actual == [(name,) for name in sorted(names)]


@pytest.fixture
def delivery(tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    (folder / "north 50%+.xlsx").write_bytes(
        build_yearly_workbook([HEADERS, SALE], [HEADERS, SALE])
    )
    (folder / "south.xlsx").write_bytes(build_workbook({FIRST: [HEADERS, SALE]}))
    return str(folder)


def test_strict_read_raises_on_invalid_workbook(spark, delivery):
    with pytest.raises(Exception, match="south.xlsx: there is no sheet"):
        workbooks.read_workbooks(spark, delivery).count()


def test_ingestion_overwrites_table_and_records_rejected_files(
    spark, delivery, tmp_path
):
    raw_path = str(tmp_path / "raw")
    rejected_path = str(tmp_path / "rejected")
    loading.ingest(spark, delivery, raw_path, rejected_path)
    report = loading.ingest(spark, delivery, raw_path, rejected_path)
    file_counts = {"loaded_files": 1, "rejected_files": 1}
    assert report.figures == {"raw_lines": 2, "workbook_lines": 2, **file_counts}
    assert [row.file_name for row in report.sample] == ["north 50%+.xlsx"] * 2
    assert rows(tables.read_table(spark, rejected_path), "file_name", "status") == [
        ("south.xlsx", "missing_sheet")
    ]


def test_every_input_file_is_loaded_or_rejected(spark, tmp_path):
    valid_workbook = build_yearly_workbook([HEADERS, SALE])
    contents = {"good.xlsx": valid_workbook, "_north é.xlsx": valid_workbook}
    contents |= {".lock": b"x", "empty": b"", "cut": valid_workbook[:99]}
    folder = tmp_path / "new delivery"
    rejected_path = str(tmp_path / "rejected")
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    report = loading.ingest(spark, str(folder), str(tmp_path / "raw"), rejected_path)
    assert rows(report.result, "file_name") == [("_north é.xlsx",), ("good.xlsx",)]
    assert rows(tables.read_table(spark, rejected_path), "file_name", "status") == [
        (name, "unreadable") for name in (".lock", "cut", "empty")
    ]


def test_to_arrow_uri_converts_object_store_scheme():
    assert workbooks.to_arrow_uri("s3a://bucket/a%20b") == "s3://bucket/a%20b"
    assert workbooks.to_arrow_uri("hdfs://host:8020/s3a:") == "hdfs://host:8020/s3a:"


def test_normalize_columns_ingest_and_union_queries(spark, tmp_path):
    variant_headers = [" INVOICE", *HEADERS[1:6], "Customer \t id ", HEADERS[7]]
    content = build_yearly_workbook([HEADERS, SALE, SALE], [variant_headers, SALE])
    data_dir = write_folder(
        tmp_path,
        {"workbooks": [("a.xlsx", content)], "invoice_lines": [line(invoice="C7")]},
    )
    header_mapping_df = steps.normalize_columns(spark, data_dir).filter("sheets = 1")
    assert rows(header_mapping_df, "header", "column_name") == [
        (" INVOICE", "invoice"),
        ("Customer \t id ", "customer_id"),
        ("Customer ID", "customer_id"),
        ("Invoice", "invoice"),
    ]
    assert rows(queries.ingest(spark, data_dir)) == [
        ("a.xlsx", FIRST, 2),
        ("a.xlsx", SECOND, 1),
    ]
    assert rows(
        steps.union_sources(spark, data_dir),
        "sheet",
        "invoice",
        "quantity",
        "loaded_at",
    ) == [
        (None, "C7", 1, line()["loaded_at"]),
        *((sheet, "1001", 2, None) for sheet in (FIRST, FIRST, SECOND)),
    ]


def test_ingestion_raises_on_row_count_mismatch(spark, delivery, tmp_path, monkeypatch):
    monkeypatch.setattr(
        loading, "write_table", lambda df, path: tables.write_table(df.limit(1), path)
    )
    with pytest.raises(RowCountError, match="Read 2 lines"):
        loading.ingest(
            spark, delivery, str(tmp_path / "raw"), str(tmp_path / "rejected")
        )


def test_ingestion_raises_on_missing_input_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        loading.ingest(
            spark, *(str(tmp_path / name) for name in ("nowhere", "raw", "rejected"))
        )


def test_batch_streaming_and_audit_results_are_consistent(spark, medium_data):
    loaded_df = queries.ingest_workbooks(spark, medium_data)
    audit_df = queries.workbook_audit(spark, medium_data).filter("data_rows > 0")
    assert rows(loaded_df.groupBy("file_name").count()) == rows(
        audit_df, "file_name", "data_rows"
    )
    assert rows(streams.stream_ingest_workbooks(spark, medium_data)) == rows(loaded_df)
    assert rows(queries.read_workbooks(spark, medium_data)) == rows(loaded_df)
