"""Read invoice lines from delivered workbooks.

Each file is decoded by a single task and accepted or rejected as a whole. The XLSX limit of about
a million rows per sheet bounds the task size, and work is parallelized across files. Python only
converts cells to strings; Spark handles type casting.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillworks.functions.numbers import to_number
from tillworks.operators import columns
from tillworks.session import shuffle_partitions
from tillworks.sources import files, xlsx
from tillworks.sources.schemas import LINE_COLUMNS
from tillworks.sources.tables import create_literal_df

# The sheets that hold invoice lines, one per trading year.
YEARLY_SHEETS = ("Year 2009-2010", "Year 2010-2011")

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Decoding emits one status row per file, plus one row per invoice line with a null status.
_DECODED_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "status": pa.string(),
        "reason": pa.string(),
        "data_rows": pa.int64(),
        "headers": pa.list_(pa.list_(pa.string())),
        "written_headers": pa.list_(pa.list_(pa.string())),
        "sheet": pa.string(),
        "sheet_row": pa.int32(),
        **dict.fromkeys(LINE_COLUMNS, pa.string()),
        "extras": pa.map_(pa.string(), pa.string()),
    }
)
_ROWS_PER_BATCH = 10_000

# File names that Spark treats as hidden, or a file system could misread, are stored
# percent-encoded with a prefix.
_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*", re.ASCII)
_ENCODED_PREFIX = "encoded~"
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Pickle the decoding modules by value so the package need not be installed on executors.
for _module in (xlsx, columns, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)


class InvalidWorkbookError(Exception):
    """Raised when a workbook's sheets or headers fail validation."""

    def __init__(self, status: str, reason: str):
        super().__init__(reason)
        self.status = status


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``content`` for one workbook or every file in a delivery folder."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No workbook or delivery folder at {path}")
    files_df = select_name_and_content(spark.read.format("binaryFile").load(path))
    skipped = overlooked_entries(spark, path)
    return (
        files_df.union(read_listed_files(spark, path, skipped)) if skipped else files_df
    )


def overlooked_entries(spark: SparkSession, path: str) -> list[files.Entry]:
    """List the files that Spark's readers skip because they are empty or hidden."""
    file_entries = (
        entry for entry in files.list_entries(spark, path) if entry.size is not None
    )
    return [
        entry for entry in file_entries if not entry.size or files.is_hidden(entry.name)
    ]


def read_listed_files(
    spark: SparkSession, path: str, entries: Sequence[files.Entry]
) -> DataFrame:
    """Read ``file_name`` and ``content`` by opening the given files directly on the executors."""
    uri = files.full_uri(spark, path)
    folder_uri = to_arrow_uri(
        uri if files.is_folder(spark, path) else uri.rpartition("/")[0]
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            content = b""
            if entry["size"]:
                fs, root = FileSystem.from_uri(folder_uri)
                with fs.open_input_stream(
                    f"{root}/{entry['name']}", compression=None
                ) as file:
                    content = file.read()
            yield pa.record_batch({"file_name": [entry["name"]], "content": [content]})

    entries_df = create_literal_df(spark, entries, "name string, size long")
    repartitioned_df = entries_df.repartition(
        min(len(entries), shuffle_partitions(spark))
    )
    return repartitioned_df.mapInArrow(read_files, "file_name string, content binary")


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to use the equivalent Arrow file system scheme."""
    scheme, colon, rest = hadoop_uri.partition(":")
    return _ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def select_name_and_content(binary_files_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``content`` from a batch or streaming ``binaryFile`` source."""
    stored_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    decoded_name = F.try_url_decode(
        F.substr(stored_name, F.lit(len(_ENCODED_PREFIX) + 1))
    )
    name = F.coalesce(
        F.when(stored_name.startswith(_ENCODED_PREFIX), decoded_name), stored_name
    )
    return binary_files_df.select(name.alias("file_name"), "content")


def unpack_archive(archive_df: DataFrame, folder: str) -> None:
    """Write each ``file_name`` and ``content`` row as a file in ``folder``, on the executors."""
    files.make_folder(archive_df.sparkSession, folder)
    target_uri = to_arrow_uri(files.full_uri(archive_df.sparkSession, folder))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            for name, content in zip(*batch.columns):
                path = f"{root}/{_encode_file_name(name.as_py())}"
                with fs.open_output_stream(path, compression=None) as file:
                    file.write(content.as_buffer())
            yield batch.select(["file_name"])

    written_df = archive_df.select("file_name", "content").mapInArrow(
        write_files, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def decode_workbooks(
    workbooks: DataFrame, sheets: Sequence[str] = YEARLY_SHEETS
) -> DataFrame:
    """Decode files into the input for :func:`workbook_lines` and :func:`get_workbook_statuses`."""
    sheets = tuple(sheets)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                yield from _decode_file(name.as_py(), content.as_py(), sheets)

    return workbooks.select("file_name", "content").mapInArrow(
        decode, from_arrow_schema(_DECODED_SCHEMA)
    )


def workbook_lines(decoded_df: DataFrame) -> DataFrame:
    """Return raw invoice lines from accepted files, with their source file, sheet and row.

    Columns beyond the standard eight are stored in the ``extras`` map, so the table schema stays
    the same when a branch adds a column.
    """
    typed_columns: dict[str, Column] = {name: F.col(name) for name in LINE_COLUMNS}
    quantity = to_number("quantity")
    typed_columns["quantity"] = F.when(
        quantity == F.rint(quantity), quantity.try_cast("bigint")
    )
    typed_columns["price"] = to_number("price")
    typed_columns["customer_id"] = to_number("customer_id")
    return decoded_df.where(F.col("status").isNull()).select(
        "file_name",
        "sheet",
        "sheet_row",
        *(column.alias(name) for name, column in typed_columns.items()),
        "extras",
    )


def get_workbook_statuses(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``status`` and any rejection ``reason``.

    The status is ``unreadable``, ``missing_sheet``, ``repeated_header`` or ``ok``. Accepted files
    also report their row count and any missing or extra columns.
    """
    expected = F.lit(sorted(LINE_COLUMNS))
    headers = F.col("headers")
    missing = F.flatten(
        F.transform(headers, lambda names: F.array_except(expected, names))
    )
    return decoded_df.where(F.col("status").isNotNull()).select(
        "file_name",
        "status",
        "reason",
        "data_rows",
        F.sort_array(F.array_distinct(missing)).alias("missing_columns"),
        F.sort_array(F.array_except(F.flatten(headers), expected)).alias(
            "extra_columns"
        ),
    )


def get_header_variants(decoded_df: DataFrame) -> DataFrame:
    """Count the ``sheets`` that use each raw ``header``, with its normalized ``column_name``."""
    header_pairs = F.arrays_zip(
        F.flatten("written_headers").alias("header"),
        F.flatten("headers").alias("column_name"),
    )
    headers_df = decoded_df.where(F.col("status") == "ok").select(
        F.inline(header_pairs)
    )
    return headers_df.groupBy("header", "column_name").agg(F.count("*").alias("sheets"))


def get_rejected_workbooks(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected files with their status and rejection reason."""
    return decoded_df.where(F.col("status") != "ok").select(
        "file_name", "status", "reason"
    )


def read_workbooks(
    spark: SparkSession,
    path: str,
    sheets: Sequence[str] = YEARLY_SHEETS,
    strict: bool = True,
) -> DataFrame:
    """Read invoice lines from a workbook or a folder of workbooks.

    A file that cannot be loaded fails the read, or is skipped if ``strict`` is false.
    """
    decoded_df = decode_workbooks(read_workbook_files(spark, path), sheets)
    if strict:
        error = F.raise_error(F.concat_ws(": ", "file_name", "reason"))
        validated_status = F.when(F.col("status") != "ok", error).otherwise(
            F.col("status")
        )
        decoded_df = decoded_df.withColumn("status", validated_status)
    return workbook_lines(decoded_df)


def _encode_file_name(name: str) -> str:
    return (
        name
        if _SAFE_NAME_PATTERN.fullmatch(name)
        else _ENCODED_PREFIX + quote(name, safe="")
    )


def _decode_file(
    name: str, content: bytes, sheets: Sequence[str]
) -> list[pa.RecordBatch]:
    """Return a file's lines and status row, buffered in Arrow batches until it is fully read."""

    def to_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        file_records = ({"file_name": name, **record} for record in records)
        while chunk := list(islice(file_records, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _DECODED_SCHEMA)

    try:
        return list(to_batches(_iter_lines_and_status(xlsx.Workbook(content), sheets)))
    except InvalidWorkbookError as validation_error:
        status_row = {
            "status": validation_error.status,
            "reason": str(validation_error),
        }
    except xlsx.CORRUPT_FILE_ERRORS as error:
        status_row = {
            "status": "unreadable",
            "reason": f"{type(error).__name__}: {error}",
        }
    return list(to_batches([status_row]))


def _iter_lines_and_status(
    workbook: xlsx.Workbook, sheets: Sequence[str]
) -> Iterator[dict]:
    def format_cell(name: str, value: xlsx.Cell) -> str | None:
        is_serial_date = name == "invoicedate" and isinstance(value, float)
        return workbook.time_text(value) if is_serial_date else xlsx.cell_to_text(value)

    if missing_sheets := [sheet for sheet in sheets if sheet not in workbook.sheets]:
        raise InvalidWorkbookError(
            "missing_sheet", f"there is no sheet {missing_sheets[0]!r}"
        )
    headers: dict[str, dict[int, str]] = {sheet: {} for sheet in sheets}
    raw_headers, row_count = [], 0
    for sheet, names in headers.items():
        for row_number, row in workbook.rows(sheet):
            if row_number == 1:
                names.update(_parse_header_names(row))
                raw_headers.append([xlsx.cell_to_text(row[idx]) for idx in names])
                continue
            cells = {
                name: format_cell(name, row[idx])
                for idx, name in names.items()
                if idx in row
            }
            standard_cells = {name: cells.pop(name, None) for name in LINE_COLUMNS}
            row_count += 1
            yield {
                "sheet": sheet,
                "sheet_row": row_number,
                **standard_cells,
                "extras": list(cells.items()),
            }
    for sheet, names in headers.items():
        if duplicates := columns.duplicate_names(names.values()):
            raise InvalidWorkbookError(
                "repeated_header", f"{sheet!r} names {duplicates} twice"
            )
    header_lists = [list(names.values()) for names in headers.values()]
    yield {
        "status": "ok",
        "data_rows": row_count,
        "headers": header_lists,
        "written_headers": raw_headers,
    }


def _parse_header_names(row: dict[int, xlsx.Cell]) -> dict[int, str]:
    names = {
        idx: columns.normalize_name(xlsx.cell_to_text(value))
        for idx, value in row.items()
    }
    return {idx: name for idx, name in names.items() if name}
