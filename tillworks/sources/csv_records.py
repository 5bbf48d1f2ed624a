"""Parallel reader for large multiline CSV files, which Spark would read with one task per file.

The files are read as plain text, which is splittable. Two passes over the preceding lines then
determine which lines end inside a quoted field and so belong to the same record as the next line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.ordering import with_rank, with_previous
from tillworks.sources import files

# Below this size, a single-task read is faster than splitting the file and ordering its lines.
LARGE_FILE_BYTES = 256 * 2**20

# A quote is only special at the start of a field; elsewhere, as in 7" TRAY, it is a literal.
_QUOTED = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'


def has_large_file(spark: SparkSession, path: str) -> bool:
    """Return whether the file, or any file in the directory, exceeds ``LARGE_FILE_BYTES``."""
    return any(
        (size or 0) > LARGE_FILE_BYTES for _, size in files.list_entries(spark, path)
    )


def read_split(
    spark: SparkSession, path: str, header: Sequence[str], dialect: Mapping[str, str]
) -> DataFrame:
    """Read all records as string columns. Fails if a file's header differs from ``header``."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("rank", "value")))
    joined_text = F.array_join(sorted_lines["value"], "\n")
    # Match Spark's CSV reader: in a CRLF file, normalise CRLF to LF even inside quoted fields.
    normalized_text = F.regexp_replace(joined_text, r"\r(?=\n|\z)", "")
    record_text = F.when(joined_text.endswith("\r"), normalized_text).otherwise(
        joined_text
    )
    records_df = (
        _lines_by_record(spark, path)
        .groupBy("file", "follows")
        .agg(record_text.alias("text"))
        .filter(F.col("text") != "")
    )
    names = [f"column{i}" for i in range(len(header))]
    fields = F.from_csv(
        "text", ", ".join(f"{name} string" for name in names), dict(dialect)
    )
    values = F.array(
        *(F.coalesce(fields[name], F.lit(f"_c{i}")) for i, name in enumerate(names))
    )
    is_data_row = (
        F.when(F.col("follows").isNotNull(), True)
        .when(values == F.lit(list(header)), False)
        .otherwise(F.raise_error(F.concat(F.lit("Another header in "), "file")))
    )
    return (
        records_df.filter(is_data_row).select(F.inline(F.array(fields))).toDF(*header)
    )


def _lines_by_record(spark: SparkSession, path: str) -> DataFrame:
    """Tag each line with ``follows``, the previous record's last line number (null in the header).

    A line that ends in the same quote state whether or not it starts inside quotes resets the
    state. Any other line preserves or toggles it, so the state depends on the parity of the
    toggles since the last reset.
    """
    opens_quote = F.col("value").rlike(_ENDS_INSIDE_QUOTES)
    stays_in_quotes = F.concat(F.lit('"'), "value").rlike(_ENDS_INSIDE_QUOTES)
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (opens_quote & ~stays_in_quotes).cast("long").alias("flips"),
        F.when(opens_quote == stays_in_quotes, opens_quote.cast("long")).alias(
            "settles"
        ),
    )
    toggle_count = F.col("running_weight")
    ranked_df = with_rank(lines_df, ["block", "line"], ["file"], weight="flips").select(
        "file",
        "rank",
        "value",
        toggle_count,
        (F.col("settles") + toggle_count).alias("settled"),
    )
    state_df = with_previous(ranked_df, "settled", ["file"], ["rank"])
    is_end = (F.coalesce("settled", "previous", F.lit(0)) + toggle_count) % 2 == 0
    tagged_df = state_df.select(
        "file", "rank", "value", F.when(is_end, F.col("rank")).alias("end")
    )
    return with_previous(tagged_df, "end", ["file"], ["rank"], "follows")
