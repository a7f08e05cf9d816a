"""Base class and helpers for streaming views, which apply changes in restartable micro-batches.

No job sets a watermark, because messages can arrive days late and must still be counted. Results
are therefore independent of micro-batch boundaries, and state is kept on disk.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from vidlake.streaming.batch_log import BatchLog

# Defaults that the session can override. RocksDB keeps state on executor disks instead of the heap,
# changelog checkpointing uploads only each batch's changes, and TIMESTAMP_MICROS enables data skipping.
_STREAM_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = Lock()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add a ``batch_time`` column that is constant within a micro-batch and stable across replays."""
    return stream_df.withColumn("batch_time", current_timestamp())


def is_new_key() -> Column:
    """Return an aggregate over ``batch_time`` that is true for keys first seen in this batch.

    This replaces ``dropDuplicates``, which shuffles every duplicate of a key to one task. Partial
    aggregation combines the duplicates before the shuffle.
    """
    return F.min("batch_time") == F.max("batch_time")


class StreamingView(ABC):
    """An incrementally maintained view, with its data, checkpoints and state stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, *message_streams: DataFrame) -> DataFrame:
        """Transform the message streams into the change stream consumed by :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes. The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the latest batch. Safe to call while the query is running."""

    def start(
        self, *message_streams: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(*message_streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/_progress")
            .trigger(**trigger)
        )
        # A query copies the session config on start, so the config can be restored immediately.
        with _SETTINGS_LOCK, _with_default_settings(self.spark, _STREAM_SETTINGS):
            return writer.start()

    def catch_up(self, *message_streams: DataFrame) -> DataFrame:
        """Process the backlog, stop, and return the result."""
        self.start(*message_streams).awaitTermination()
        return self.read()

    def log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{name}", schema)
