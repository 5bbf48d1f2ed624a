"""Session configuration and shared storage for intermediate results that survive executor loss."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillworks.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Below this row count, task startup overhead outweighs the gain in parallelism.
_MIN_ROWS_PER_TASK = 300_000

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and streams repeat the same plans. These two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    name: str = "tillworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName(name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_if_unset(spark, local_mode_settings(spark))
    return spark


def local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings that target one partition per core, even for small inputs."""
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return {}
    return {
        _PARTITIONS_SETTING: str(sc.defaultParallelism),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already configured and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def lent_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings with :func:`set_if_unset`, reverting them on exit."""
    applied_keys = set_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let Spark delete each action's shuffle files as soon as it finishes."""
    return lent_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_PARTITIONS_SETTING))


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Where the setting is absent, a session on a single machine gets a temporary folder that lasts
    as long as the process. A cluster gets an error, because a folder on one of its machines would
    be invisible to the others.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder shared by all executors"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillworks-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A removable :func:`scratch_folder`. An instance can only delete the path it generated."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._path = scratch_folder(spark, prefix)

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a callable that gives its row count after a write.

    Apply any sort before calling this, since a sort scans its input twice.
    """
    observation = Observation()
    return (
        df.observe(observation, F.count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


def checkpoint_observed(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate aggregates over its rows in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(df.observe(observation, *metric_cols)), observation.get


def checkpoint_for_expansion(df: DataFrame, fanout: Column) -> DataFrame:
    """Checkpoint ``df`` with enough partitions for each row to expand into ``fanout`` rows.

    Spark sizes partitions by input bytes, which would give the expansion too few tasks.
    """
    out_df, stats = checkpoint_observed(
        df, work=F.zeroifnull(F.sum(fanout.cast("double")))
    )
    tasks = min(
        math.ceil(stats["work"] / _MIN_ROWS_PER_TASK),
        shuffle_partitions(df.sparkSession),
    )
    return (
        checkpoint(out_df.repartition(tasks))
        if tasks > out_df.rdd.getNumPartitions()
        else out_df
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for small inputs with a high per-row cost."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def checkpoint_as_table(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so the planner has accurate size statistics.

    A checkpoint inherits its plan's size estimate. In iterative self-joins these estimates
    multiply until planning takes longer than execution; writing a table resets them.
    """
    path = scratch_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in separate threads so their small stages share the cluster."""
    shared_folder(spark)
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
