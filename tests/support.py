"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.operators.cleaning import clean
from tillworks.operators.joins import BROADCAST_SETTING
from tillworks.queries import inputs
from tillworks.sources import schemas

# Disable broadcast joins and partition coalescing so small inputs take the large-data code paths.
LARGE_DATA_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_DEFAULT_LINE = {
    "invoice": "1",
    "stockcode": "A1",
    "description": "MUG",
    "quantity": 1,
    "invoicedate": "2011-01-01 12:00:00",
    "price": 1.0,
    "customer_id": 1.0,
    "country": "UK",
    "loaded_at": datetime(2011, 1, 1, 13),
}


def line(**values) -> dict:
    """Build a raw invoice line from valid defaults, overridden by the given values."""
    return _DEFAULT_LINE | values


def make_arrow_table(rows: Iterable, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Build a JVM-backed DataFrame from tuples or dicts, so reading it starts no Python workers."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def track_rows_read(spark: SparkSession, monkeypatch, path: str) -> Accumulator:
    """Return an accumulator that counts the rows in subsequent reads of a Parquet path."""
    rows_read = spark.sparkContext.accumulator(0)
    original_parquet = DataFrameReader.parquet
    count_row_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def read_and_count(reader: DataFrameReader, *paths: str, **options) -> DataFrame:
        df = original_parquet(reader, *paths, **options)
        return df.where(count_row_udf()) if paths == (path,) else df

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count)
    return rows_read


def make_raw_df(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    return make_df(spark, lines, schemas.RAW_LINES)


def make_clean_df(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    return clean(make_raw_df(spark, lines))


def make_basket_sales_df(
    spark: SparkSession, baskets: Iterable[Iterable[str]]
) -> DataFrame:
    """Build a DataFrame of cleaned invoice lines with one invoice per basket."""
    lines = [
        line(invoice=str(invoice_no), description=item, stockcode=item)
        for invoice_no, basket in enumerate(baskets)
        for item in basket
    ]
    return make_clean_df(spark, lines)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted for order-independent comparison."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as conn:
        for name in inputs.SCHEMAS:
            path = Path(inputs.path(data_dir, name))
            source = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(source)).create_view(name)
        return pa.table(conn.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    is_float = [pa.types.is_floating(data_type) for data_type in table.schema.types]
    sort_indices = sorted(range(table.num_columns), key=is_float.__getitem__)
    records = zip(*table.to_pydict().values())
    return sorted(
        records, key=lambda row: [_sort_key(row[index]) for index in sort_indices]
    )


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else ("float", value)
    if isinstance(value, list):
        return "list", [_sort_key(element) for element in value]
    return ("",) if value is None else (type(value).__name__, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
