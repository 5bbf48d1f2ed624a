"""Plain Parquet tables with overwrite, append and upsert support.

Any Parquet reader sees exactly the current rows at a table's path. A write is skipped if its label
has already been committed, which makes replaying a batch idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.operators.joins import Dimension
from tillworks.session import checkpoint
from tillworks.sources import files
from tillworks.sources.commits import committing, has_data, is_committed

# An upsert rewrites every file containing a matched key, so file size drives write amplification.
ROWS_PER_FILE = 1_000_000


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), label: str = ""
) -> None:
    """Overwrite the table. Readers see the old rows until the new ones are fully written."""
    if not is_committed(df.sparkSession, path, label):
        # A partitioned write of an empty DataFrame produces no files, which would lose the schema.
        _save(
            df, path, None, () if partition_by and df.isEmpty() else partition_by, label
        )


def append_table(df: DataFrame, path: str, label: str = "") -> None:
    """Append rows to an unpartitioned table, creating it if needed."""
    if not is_committed(df.sparkSession, path, label):
        _save(df, path, [], (), label)


def upsert_table(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    removed: DataFrame | None = None,
    label: str = "",
) -> None:
    """Upsert ``df``, replacing all existing rows with the same key (null-safe equality).

    Existing rows whose keys appear in ``removed`` are deleted. Only files containing an affected
    key are rewritten, and the table's partitioning is preserved.
    """
    spark = df.sparkSession
    if is_committed(spark, path, label):
        return
    if not has_data(spark, path):
        write_table(df, path, label=label)
        return
    new_df = checkpoint(df)
    target_df = read_table(spark, path)
    keys = _build_key_set(
        new_df.select(*key).union(removed.select(*key))
        if removed
        else new_df.select(*key)
    )
    matched_df = _filter_by_keys(
        target_df.select(*key, "_metadata.file_path"), keys, "left_semi"
    )
    touched_files = [
        uri for (uri,) in matched_df.select("file_path").distinct().collect()
    ]
    # Sort only incoming rows. Sorting retained rows would load many whole files into task memory.
    new_df = new_df.sortWithinPartitions(*key)
    if touched_files:
        reader = spark.read.schema(target_df.schema).option("basePath", path)
        old_df = reader.parquet(*map(unquote, touched_files))
        new_df = _filter_by_keys(old_df, keys, "left_anti").unionByName(
            new_df, allowMissingColumns=True
        )

    root = _uri_to_path(files.full_uri(spark, path))
    all_files = target_df.inputFiles()
    partition_dirs = _uri_to_path(all_files[0]).relative_to(root).parent.parts
    becomes_empty = (
        partition_dirs and len(touched_files) == len(all_files) and new_df.isEmpty()
    )
    partition_by = (
        [] if becomes_empty else [name.partition("=")[0] for name in partition_dirs]
    )
    replaced = [str(_uri_to_path(uri).relative_to(root)) for uri in touched_files]
    _save(new_df, path, replaced, partition_by, label)


def compact_table(spark: SparkSession, path: str) -> None:
    """Rewrite the table to compact the small files left by streaming appends."""
    write_table(read_table(spark, path), path)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Read a Parquet file or directory, merging schemas so columns absent from a file are null.

    A missing table raises ``FileNotFoundError``, unless ``missing_ok`` and ``schema`` are both set,
    in which case an empty DataFrame with that schema is returned.
    """
    if has_data(spark, path):
        return spark.read.parquet(path, mergeSchema=True)
    if missing_ok and schema:
        return empty_table(spark, schema)
    raise FileNotFoundError(f"No table at {path}")


def read_rows_by_keys(
    path: str, keys: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Read rows matching ``keys``. A missing table yields an empty DataFrame with ``schema``."""
    df = read_table(keys.sparkSession, path, schema, missing_ok=True)
    return (
        _filter_by_keys(df, _build_key_set(keys), "left_semi")
        if df.inputFiles()
        else df
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_literal_df(spark, [], schema)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small JVM-backed DataFrame via Arrow, so reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def _save(
    df: DataFrame,
    path: str,
    replaced: list[str] | None,
    partition_by: Sequence[str],
    label: str,
) -> None:
    # Clear column metadata: it describes how a column was computed and is invalid once stored.
    for field in df.schema:
        df = df.withMetadata(field.name, {}) if field.metadata else df
    writer = df.write.partitionBy(*partition_by).option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    with committing(df.sparkSession, path, replaced, label) as staging_dir:
        writer.parquet(staging_dir)


def _build_key_set(keys: DataFrame) -> Dimension:
    """Return the distinct keys as ``_key`` structs, with the first column's min/max as strings."""
    first_col = F.col("_key")[keys.columns[0]]
    bounds = {
        "lowest": F.min(first_col).cast("string"),
        "highest": F.max(first_col).cast("string"),
    }
    return Dimension.of(keys.distinct().select(F.struct("*").alias("_key")), **bounds)


def _filter_by_keys(stored: DataFrame, keys: Dimension, how: str) -> DataFrame:
    """Semi or anti join on the keys. A semi join adds a key range filter for data skipping."""
    key_schema = keys.rows.schema["_key"].dataType
    if how == "left_semi":
        first_col = F.col(key_schema[0].name)
        dtype = key_schema[0].dataType
        bounds = (
            F.lit(keys.figures[bound]).cast(dtype) for bound in ("lowest", "highest")
        )
        stored = stored.where(first_col.isNull() | first_col.between(*bounds))
    keyed_df = stored.withColumn("_key", F.struct(*key_schema.names))
    return keys.sift(keyed_df, "_key", how).drop("_key")


def _uri_to_path(uri: str) -> PurePosixPath:
    return PurePosixPath(unquote(urlsplit(uri).path))
