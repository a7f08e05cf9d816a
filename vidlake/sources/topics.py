"""Topics of unkeyed messages, backed by Kafka or a shared folder.

Both backends accept a DataFrame with a binary ``value`` and return rows in ``MESSAGE_SCHEMA``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from vidlake import storage
from vidlake.functions.times import utc_day, utc_midnight
from vidlake.session import get_shuffle_partitions
from vidlake.sources.journal import Journal

MESSAGE_SCHEMA = "msg_offset bigint, received_at timestamp, value binary"

# Kafka offsets are per partition. Interleaving them makes them unique across a topic.
MAX_KAFKA_PARTITIONS = 2**16


class Topic(Protocol):
    spark: SparkSession

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish the messages, unless a delivery with this ID has already completed."""

    def sent(self, delivery_id: str) -> DataFrame | None:
        """Return the message values of the given delivery, or None if it has not completed."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic that needs no broker. Each delivery is atomic.

    ``options`` are passed to Spark's file stream source; ``maxBytesPerTrigger`` splits a backlog
    into micro-batches.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, self.path, MESSAGE_SCHEMA, sequence="msg_offset")

    def create(self) -> None:
        """Create the topic so that consumers can start before the first delivery."""
        self._journal.create()

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        timestamped_df = messages.select(
            current_timestamp().alias("received_at"), "value"
        )
        self._journal.append(timestamped_df, delivery_id)

    def sent(self, delivery_id: str) -> DataFrame | None:
        messages = self._journal.under(delivery_id)
        return None if messages is None else messages.select("value")

    def read(self) -> DataFrame:
        return self._journal.read()

    def stream(self) -> DataFrame:
        return self._journal.stream(**self.options)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    Completed deliveries are copied to the ``receipts`` folder. Spark's Kafka sink is at-least-once,
    so retrying an interrupted delivery produces duplicates, which every report deduplicates.
    ``options`` are passed to the connector and override the defaults. By default, reads start from
    the earliest offset to include messages sent before the first load, fail if unread messages have
    expired, and split even a single Kafka partition across multiple tasks.
    """

    spark: SparkSession
    servers: str
    name: str
    receipts: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    @property
    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
            "minPartitions": str(get_shuffle_partitions(self.spark)),
            **self.options,
        }

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        if self.sent(delivery_id) is None:
            values_df = storage.checkpoint(messages.select("value"))
            values_df.write.format("kafka").options(**self.writer_options).save()
            storage.write_once(values_df, f"{self.receipts}/{delivery_id}")

    def sent(self, delivery_id: str) -> DataFrame | None:
        receipt_path = f"{self.receipts}/{delivery_id}"
        reader = self.spark.read.schema("value binary")
        return (
            reader.parquet(receipt_path)
            if storage.exists(self.spark, receipt_path)
            else None
        )

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.reader_options).load()
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.reader_options)
        return from_kafka(reader.load())


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to ``MESSAGE_SCHEMA``."""
    global_offset = col("offset") * MAX_KAFKA_PARTITIONS + col("partition")
    return records.select(
        global_offset.alias("msg_offset"),
        col("timestamp").alias("received_at"),
        "value",
    )


def get_arrival_days(messages: DataFrame) -> list[dt.date]:
    """Return the distinct UTC dates on which messages were received, oldest first."""
    return sorted(
        day for (day,) in messages.select(utc_day("received_at")).distinct().collect()
    )


def filter_by_received_date(
    messages: DataFrame, start_date: dt.date | None, end_date: dt.date | None = None
) -> DataFrame:
    """Return messages received in an inclusive UTC date range. None leaves that end unbounded."""
    if start_date:
        messages = messages.filter(col("received_at") >= utc_midnight(start_date))
    if end_date:
        messages = messages.filter(
            col("received_at") < utc_midnight(end_date + dt.timedelta(days=1))
        )
    return messages
