"""Shared streaming utilities: file sources, checkpointing and idempotent micro-batch writes.

Invoice lines can arrive months late and must still be counted, so no stream uses a watermark. Every
write in a batch has a commit label built from the query ID and batch ID, and a table is written
only after all tables derived from it. A batch replayed after a failure at any point therefore
completes only the missing writes.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators.cleaning import clean
from tillworks.session import lent_settings, local_mode_settings
from tillworks.sources import files, schemas

logger = logging.getLogger(__name__)

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# State is unbounded without a watermark, so store it in RocksDB instead of on the heap.
# With changelog checkpointing, each batch only has to persist its changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a file stream.

    With an ``interval`` such as ``"1 minute"``, the query keeps polling for new files. Without one,
    it processes the available files and stops, resuming from its checkpoint on the next run.
    """

    files_per_batch: int = 1000
    interval: str | None = None


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    pace: Pace,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a folder or a single file as a streaming DataFrame."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Nothing to watch at {path}")
    reader = spark.readStream.format(file_format).schema(schema)
    # By default, Spark ignores new files with timestamps over a week older than the latest file.
    reader = reader.options(
        maxFilesPerTrigger=pace.files_per_batch, maxFileAge="36500d"
    )
    if files.is_folder(spark, path):
        return reader.load(path)
    folder, slash, name = path.rpartition("/")
    return reader.load(f"{folder}{slash}{{{name}}}")


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per file.

    Keep this context open while awaiting the query. The file source re-reads the setting for every
    batch, so applying it only at query start is not enough.
    """
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return lent_settings(spark, {conf_key: str(spark.sparkContext.defaultParallelism)})


def read_sales_stream(spark: SparkSession, path: str, pace: Pace) -> DataFrame:
    """Stream raw invoice lines from Parquet files and clean them."""
    return clean(read_file_stream(spark, path, schemas.RAW_LINES, pace))


def start(
    stream_df: DataFrame,
    target: str,
    apply_batch: Callable[[DataFrame, str], None],
    pace: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``apply_batch(df, label)`` per batch, checkpointing under ``target``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch(
            batch_df, f"{get_stream_id(batch_df.sparkSession, target)}-batch-{batch_id}"
        )
        logger.info("Applied batch %d to %s", batch_id, target)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{target}/_checkpoint")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A streaming query copies the session config when it starts.
    spark = stream_df.sparkSession
    with _QUERY_START_LOCK, lent_settings(
        spark, _STATE_STORE_CONF | local_mode_settings(spark)
    ):
        return writer.start()


def get_stream_id(spark: SparkSession, target: str) -> str:
    """Return the query ID checkpointed under ``target``. It is stable for the checkpoint's lifetime."""
    return json.loads(files.read_text(spark, f"{target}/_checkpoint/metadata"))["id"]
