"""Stage intermediate tables in shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillworks.operators.joins import Dimension, broadcast_limit
from tillworks.session import ScratchFolder, lent_settings

Arguments = ParamSpec("Arguments")

_STAGING_CONF = {
    # Free disk space: upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark's default batch of 10,000 documents would use far more memory than processing requires.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_FIELD_BYTES = 8
_working_folders: ContextVar[list[ScratchFolder]] = ContextVar("working_folders")


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new staging folder and read it back."""
    folder = ScratchFolder(df.sparkSession, "stage")
    _working_folders.get([]).append(folder)
    with lent_settings(df.sparkSession, _STAGING_CONF):
        df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def stores_result(
    operator: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate an operator to stage its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        folders: list[ScratchFolder] = []
        context_token = _working_folders.set(folders)
        try:
            result = operator(*args, **kwargs)
        finally:
            _working_folders.reset(context_token)
        result = store(result)
        for folder in folders:
            folder.remove()
        return result

    return wrapper


def stage_with_stats(df: DataFrame) -> Dimension:
    """Stage a table of scalar columns, collecting its row count and estimated size on write."""
    lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(lengths, F.lit(_FIELD_BYTES * (len(df.columns) + 1)))
    observation = Observation()
    metrics = F.count("*").alias("count"), F.zeroifnull(F.sum(row_bytes)).alias("size")
    staged = store(df.observe(observation, *metrics))
    is_small = observation.get["size"] <= broadcast_limit(df.sparkSession)
    return Dimension(staged, observation.get["count"], is_small, {})


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Stage a table of scalar columns and add a broadcast hint if it is within the threshold."""
    staged = stage_with_stats(df)
    return F.broadcast(staged.rows) if staged.is_small else staged.rows


def skew_join(
    facts: DataFrame, dimension: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a dimension of scalar columns to a staged fact table whose join key may be skewed."""
    return stage_with_stats(dimension).join_onto(facts, on, how, stored=True)
