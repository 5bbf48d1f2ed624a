"""Normalise column names and align schemas across sources."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame


def normalize_name(header: str) -> str:
    """Strip and lowercase a header, replacing each run of whitespace with ``_``."""
    return "_".join(header.lower().split())


def duplicate_names(names: Iterable[str]) -> list[str]:
    """Return a sorted list of the names that occur more than once."""
    return sorted(name for name, count in Counter(names).items() if count > 1)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalise every column name. Raise ``ValueError`` if the normalised names collide."""
    names = [normalize_name(header) for header in df.columns]
    if duplicates := duplicate_names(names):
        raise ValueError(f"Columns collide once normalised: {duplicates}")
    return df.toDF(*names)


def conform_schema(
    df: DataFrame,
    required: Iterable[str],
    aliases: Mapping[str, str] | None = None,
    table: str = "The table",
) -> DataFrame:
    """Rename aliased columns and raise ``KeyError`` if a required column is missing.

    An alias is renamed only if its canonical name is not already present.
    """
    for alias, name in (aliases or {}).items():
        if name not in df.columns:
            df = df.withColumnRenamed(alias, name)
    if missing := [name for name in required if name not in df.columns]:
        raise KeyError(f"{table} lacks the columns {missing}; it has {df.columns}")
    return df


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, supports predicate pushdown."""
    return df.filter(reduce(and_, (df[name].isNotNull() for name in columns)))


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union the sources by column name, filling missing columns with nulls.

    A column that is a string in any source is cast to string in all of them. Otherwise Spark would
    implicitly cast invoice numbers such as ``C1001`` to a numeric type and fail.
    """
    string_columns = {
        name for df in sources for name, dtype in df.dtypes if dtype == "string"
    }
    aligned = [
        df.withColumns(
            {
                name: df[f"`{name}`"].cast("string")
                for name in df.columns
                if name in string_columns
            }
        )
        for df in sources
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), aligned
    )
