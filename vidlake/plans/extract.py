"""Extract: parse archived API responses into records and publish them."""

from __future__ import annotations

import datetime as dt
import itertools
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
)

from vidlake import storage
from vidlake.concurrency import run_concurrently
from vidlake.entities import CHANNEL, COMMENT, VIDEO, Entity
from vidlake.operators import records
from vidlake.operators.frames import BROADCAST_ROWS, union_all
from vidlake.operators.messages import encode, with_fields
from vidlake.operators.responses import failures
from vidlake.operators.uploads import (
    filter_by_channels,
    extract_playlist_items,
    extract_uploads_playlists,
)
from vidlake.sources.endpoints import (
    CHANNELS,
    COMMENTS,
    PLAYLISTS,
    PROFILE_SECTIONS,
    UPLOADS_SECTIONS,
    VIDEOS,
)
from vidlake.sources.responses import ResponseArchive
from vidlake.sources.topics import Topic

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Extraction:
    """Lazily built DataFrames of extracted records and failed requests."""

    records: Callable[[], DataFrame]
    failures: Callable[[], DataFrame]

    def stored(self, spark: SparkSession) -> Extraction:
        """Checkpoint the records and failures for reuse across deliveries."""
        records_df, failures_df = run_concurrently(
            spark,
            lambda: storage.checkpoint(self.records()),
            lambda: storage.checkpoint(self.failures()),
        )
        return Extraction(lambda: records_df, lambda: failures_df)

    def on(self, run_date: dt.date) -> Extraction:
        matches_run_date = col("run_date") == run_date
        return Extraction(
            lambda: self.records().filter(matches_run_date),
            lambda: self.failures().filter(matches_run_date),
        )


def build_extraction(
    entity: Entity, responses: ResponseArchive, channels: DataFrame | None = None
) -> Extraction:
    """Build an extraction, optionally limited to ``channels`` and their uploads playlists' videos.

    A day with an incomplete fetch is rejected.
    """
    responses.require_finished()
    channel_ids = None if channels is None else channels.select("channel_id")
    return _EXTRACTORS[entity](responses, channel_ids)


def extract(
    entity: Entity, found: Extraction, topic: Topic, reports: str, delivery: str
) -> int:
    """Publish one message per record and return the number of failed requests.

    A failed request affects only its own records and is reported in ``<reports>/<delivery>``.
    Rerunning with the same ``delivery`` is idempotent. Records from requests that have succeeded
    since are published as ``<delivery>.2`` and so on. Changed reports are versioned the same way.
    """
    _, (report_path, failure_count) = run_concurrently(
        topic.spark,
        lambda: _publish_missing(found.records(), entity, topic, delivery),
        lambda: _write_failure_report(found.failures(), reports, delivery),
    )
    if failure_count:
        logger.warning(
            "%s extract: %d requests failed, see %s",
            entity.name,
            failure_count,
            report_path,
        )
    return failure_count


def _generate_delivery_names(delivery: str) -> Iterator[str]:
    yield delivery
    yield from (f"{delivery}.{version}" for version in itertools.count(2))


def _publish_missing(
    found: DataFrame, entity: Entity, topic: Topic, delivery: str
) -> None:
    messages = encode(found, entity)
    previous_deliveries = []
    for name in _generate_delivery_names(delivery):
        if (sent := topic.sent(name)) is None:
            break
        previous_deliveries.append(sent)
    if previous_deliveries:
        messages = storage.checkpoint(
            _exclude_sent_messages(messages, union_all(previous_deliveries), entity)
        )
    if not (previous_deliveries and messages.isEmpty()):
        topic.publish(messages, name)


def _exclude_sent_messages(
    messages: DataFrame, sent: DataFrame, entity: Entity
) -> DataFrame:
    """Return messages in excess of the number already sent per key, ignoring counter changes."""
    key_columns = sorted({"channel_id", "video_id", *entity.key} & set(entity.columns))
    deltas = messages.withColumn("due", lit(1)).union(sent.withColumn("due", lit(-1)))
    net_deltas = (
        deltas.groupBy("value")
        .agg(F.sum("due").cast("int").alias("due"))
        .filter("due != 0")
    )
    key_window = Window.partitionBy("fields")
    delta = col("due")
    preceding_count = (
        F.sum(greatest(delta, lit(0))).over(key_window.orderBy("value")) - delta
    )
    copies = least(delta, F.sum(delta).over(key_window) - preceding_count).cast("int")
    copy_counts = with_fields(net_deltas, key_columns).select(
        "value", copies.alias("copies")
    )
    return copy_counts.select(explode(array_repeat("value", "copies")).alias("value"))


def _write_failure_report(
    failures_df: DataFrame, reports: str, delivery: str
) -> tuple[str, int]:
    """Write a failure report unless it matches the latest one. Return its path and row count."""
    spark = failures_df.sparkSession
    latest_path = None
    read_report = spark.read.schema(failures_df.schema).parquet
    for path in (f"{reports}/{name}" for name in _generate_delivery_names(delivery)):
        if not storage.exists(spark, path):
            break
        latest_path = path
    if latest_path:
        occurrences = (
            failures_df.union(read_report(latest_path))
            .groupBy(*failures_df.columns)
            .count()
        )
        path = latest_path if occurrences.filter("count = 1").isEmpty() else path
    storage.write_once(failures_df, path)
    return path, read_report(path).count()


def _build_channel_extraction(
    responses: ResponseArchive, channels: DataFrame | None
) -> Extraction:
    attempts = responses.attempts(CHANNELS).filter(col("sections") == PROFILE_SECTIONS)
    return Extraction(
        lambda: records.extract_channel_records(attempts, channels),
        lambda: failures(attempts, CHANNELS, channels),
    )


def _build_upload_extraction(
    responses: ResponseArchive, channels: DataFrame
) -> Extraction:
    lookups = responses.attempts(CHANNELS).filter(col("sections") == UPLOADS_SECTIONS)
    playlist_attempts = responses.attempts(PLAYLISTS)
    playlists = extract_uploads_playlists(lookups, channels)

    def get_failures() -> DataFrame:
        playlist_failures = failures(
            playlist_attempts, PLAYLISTS, playlists.drop("channel_id")
        )
        return failures(lookups, CHANNELS, channels).union(playlist_failures)

    return Extraction(
        lambda: extract_playlist_items(playlist_attempts, playlists), get_failures
    )


def _build_video_extraction(
    responses: ResponseArchive, channels: DataFrame | None
) -> Extraction:
    attempts = responses.attempts(VIDEOS)
    get_failures = partial(failures, attempts, VIDEOS, channels)
    if channels is None:
        return Extraction(lambda: records.extract_video_records(attempts), get_failures)
    uploads = _build_upload_extraction(responses, channels)
    return Extraction(
        lambda: records.extract_listed_video_records(attempts, uploads.records()),
        lambda: uploads.failures().union(get_failures()),
    )


def _build_comment_extraction(
    responses: ResponseArchive, channels: DataFrame | None
) -> Extraction:
    attempts = responses.attempts(COMMENTS)
    get_failures = partial(failures, attempts, COMMENTS, channels)
    if channels is None:
        return Extraction(
            lambda: records.extract_comment_records(
                records.trim_pages_to_run_date(attempts)
            ),
            get_failures,
        )
    uploads = _build_upload_extraction(responses, channels)

    def get_pages() -> DataFrame:
        # Broadcast a small channel list to avoid parsing other channels' response bodies. A large
        # list is not worth the shuffle, since the join with uploads drops those channels anyway.
        if channels.count() > BROADCAST_ROWS:
            return records.trim_pages_to_run_date(attempts)
        return records.trim_pages_to_run_date(
            filter_by_channels(attempts, broadcast(channels))
        )

    return Extraction(
        lambda: records.extract_comment_records(
            *run_concurrently(responses.spark, get_pages, uploads.records)
        ),
        lambda: uploads.failures().union(get_failures()),
    )


_EXTRACTORS = {
    CHANNEL: _build_channel_extraction,
    VIDEO: _build_video_extraction,
    COMMENT: _build_comment_extraction,
}
