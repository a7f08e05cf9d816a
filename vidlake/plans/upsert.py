"""Current-state tables with one row per video or comment, maintained by upserting messages.

Each run processes only messages that previous runs have not merged. Every merge commits a new table
version, so the previous version stays readable if a run is interrupted. Merges are commutative and
idempotent: batches may arrive out of order or more than once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, when

from vidlake.entities import COMMENT, VIDEO
from vidlake.functions.partitions import PARTITION_COLUMNS
from vidlake.operators.frames import filter_not_null
from vidlake.operators.messages import decode
from vidlake.operators.repeats import deduplicate_by_precedence
from vidlake.sources.lake import Lake
from vidlake.sources.topics import Topic, get_arrival_days, filter_by_received_date
from vidlake.sources.versions import VersionedTable
from vidlake.sources.warehouse import Warehouse
from vidlake.streaming.running import run_available_now

CURRENT_VIDEOS = "current_videos"
CURRENT_COMMENTS = "current_comments"

_VIDEO_PRECEDENCE = [
    "date",
    *VIDEO.counters,
    "channel_id",
    "title",
    "description",
    "published_at",
]


def refresh_videos(
    lake: Lake, topic: Topic, warehouse: Warehouse, since: dt.date | None = None
) -> DataFrame:
    """Upsert new messages into the video table by day, bootstrapping it from the lake if needed."""
    if not warehouse.has(CURRENT_VIDEOS):
        merge_videos(warehouse, lake.read())

    def merge_by_day(messages: DataFrame) -> None:
        for day in get_arrival_days(messages):
            merge_videos(
                warehouse, decode(filter_by_received_date(messages, day, day), VIDEO)
            )

    _merge_backlog(topic, warehouse.versioned(CURRENT_VIDEOS), since, merge_by_day)
    return warehouse.read(CURRENT_VIDEOS)


def refresh_comments(
    lake: Lake, topic: Topic, warehouse: Warehouse, since: dt.date | None = None
) -> DataFrame:
    """Upsert new messages into the comment table, bootstrapping it from the lake if needed."""
    if not warehouse.has(CURRENT_COMMENTS):
        initialize_comments_table(warehouse, lake.read())
    table = warehouse.versioned(CURRENT_COMMENTS)
    _merge_backlog(topic, table, since, partial(merge_comments, warehouse))
    return table.read()


def merge_videos(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Upsert typed snapshots from the lake or from messages, and return the video table.

    For each video, the snapshot with the latest date is kept, with ties broken by the highest
    counters, so late or duplicate snapshots cannot overwrite newer data.
    """
    valid_df = filter_not_null(snapshots.select(*VIDEO.columns), *VIDEO.key)
    latest_df = deduplicate_by_precedence(valid_df, ["video_id"], _VIDEO_PRECEDENCE)
    table = warehouse.versioned(CURRENT_VIDEOS)
    return table.merge(latest_df, "video_id", _VIDEO_PRECEDENCE, greatest)


def initialize_comments_table(warehouse: Warehouse, lake_df: DataFrame) -> DataFrame:
    """Rebuild the comment table from the latest record of each comment in the lake."""
    precedence = [*PARTITION_COLUMNS, "like_count"]
    latest_df = deduplicate_by_precedence(
        filter_not_null(lake_df, "comment_id"), ["comment_id"], precedence
    )
    comments_df = latest_df.select(
        *COMMENT.columns,
        lit("kept").alias("outcome"),
        lit(None).cast("bigint").alias("msg_offset"),
    )
    return warehouse.replace_table(
        CURRENT_COMMENTS, comments_df, bucket_by="comment_id"
    )


def merge_comments(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Upsert comment messages and return the table. The highest offset replaces the entire row.

    ``outcome`` records whether a comment appears only in the lake (``kept``), only in messages
    (``inserted``) or in both (``updated``). ``msg_offset`` identifies the row's source message.
    """
    incoming_df = filter_not_null(decode(messages, COMMENT), "comment_id")
    incoming_df = incoming_df.select(
        *COMMENT.columns, lit("inserted").alias("outcome"), "msg_offset"
    )
    latest_df = deduplicate_by_precedence(incoming_df, ["comment_id"], ["msg_offset"])

    def resolve_conflict(existing: Column, incoming: Column) -> Column:
        latest = greatest(existing, incoming)
        is_update = incoming.isNotNull() & (existing["outcome"] != "inserted")
        return latest.withField(
            "outcome", when(is_update, "updated").otherwise(latest["outcome"])
        )

    value_columns = [
        "msg_offset",
        *(name for name in COMMENT.columns if name != "comment_id"),
        "outcome",
    ]
    return warehouse.versioned(CURRENT_COMMENTS).merge(
        latest_df, "comment_id", value_columns, resolve_conflict
    )


def _merge_backlog(
    topic: Topic,
    table: VersionedTable,
    since: dt.date | None,
    merge_batch: Callable[[DataFrame], object],
) -> None:
    """Merge all unprocessed messages, checkpointing under the table's path.

    Each ``since`` value has its own checkpoint, so messages it filters out can be merged later.
    """
    writer = filter_by_received_date(topic.stream(), since).writeStream.foreachBatch(
        lambda batch_df, _: merge_batch(batch_df)
    )
    run_available_now(
        writer.option("checkpointLocation", f"{table.path}/_progress/{since or 'all'}")
    )
