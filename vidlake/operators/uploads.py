"""Resolve channels to their uploaded videos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    md5,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
)

from vidlake.operators.frames import filter_not_null, with_hash_blocks
from vidlake.operators.ordering import with_running_total
from vidlake.operators.responses import get_successful_responses, follow_pagination
from vidlake.sources.endpoints import (
    CHANNELS,
    PLAYLISTS,
    UPLOADS_SECTIONS,
    VIDEO_BATCH_SIZE,
)
from vidlake.storage import checkpoint

_BATCHES_PER_BLOCK = 200


def listed_video_ids() -> Column:
    """Return the video ids on a playlist page in order, with null for items that have no video id."""
    return col("items.snippet.resourceId.videoId")


def filter_by_channels(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Keep rows whose ``channel_id`` is in ``channels``. Duplicates in ``channels`` are ignored."""
    return df.join(channels.select("channel_id"), "channel_id", "semi")


def extract_uploads_playlists(
    channel_attempts: DataFrame, channels: DataFrame
) -> DataFrame:
    """Extract the uploads ``playlist_id`` for each ``run_date`` and ``channel_id``."""
    uploads_attempts = channel_attempts.filter(col("sections") == UPLOADS_SECTIONS)
    playlist_id = get("items", 0)["contentDetails"]["relatedPlaylists"]["uploads"]
    playlists = get_successful_responses(uploads_attempts, CHANNELS).select(
        "run_date", "channel_id", playlist_id.alias("playlist_id")
    )
    return filter_by_channels(filter_not_null(playlists, "playlist_id"), channels)


def extract_playlist_items(
    playlist_attempts: DataFrame, playlists: DataFrame
) -> DataFrame:
    """Extract every item in the channels' playlists, with its ``page_no`` and ``pos`` on the page."""
    pages = follow_pagination(playlist_attempts, PLAYLISTS, keep=listed_video_ids())
    return pages.join(playlists, PLAYLISTS.chain).select(
        "run_date",
        "channel_id",
        "playlist_id",
        "page_no",
        posexplode("items").alias("pos", "video_id"),
    )


def build_id_batches(
    playlist_attempts: DataFrame, batch_size: int = VIDEO_BATCH_SIZE
) -> DataFrame:
    """Split each playlist's video ids into ordered, comma-separated batches of up to ``batch_size``."""
    playlist_key = PLAYLISTS.chain
    pages = follow_pagination(
        playlist_attempts, PLAYLISTS, keep=array_compact(listed_video_ids())
    )
    pages = checkpoint(
        pages.select(*playlist_key, "page_no", col("items").alias("ids"))
    )
    pages_with_totals = with_running_total(
        filter_not_null(pages, "ids"), playlist_key, ["page_no"], size("ids")
    )
    items = pages_with_totals.select(
        *playlist_key,
        (col("running_total") - size("ids")).alias("page_start"),
        posexplode("ids").alias("pos", "video_id"),
    ).withColumn("index", col("page_start") + col("pos"))
    batch_no = floor(col("index") / batch_size).cast("int").alias("batch_no")
    ordered_ids = sort_array(collect_list(struct("index", "video_id")))["video_id"]
    return items.groupBy(*playlist_key, batch_no).agg(
        count("*").cast("int").alias("id_count"),
        array_join(ordered_ids, ",").alias("ids"),
    )


def build_detail_batches(
    videos: DataFrame, batch_size: int = VIDEO_BATCH_SIZE
) -> DataFrame:
    """Group already distinct videos into tagged batches per ``run_date`` and ``channel_id``.

    Each batch holds at most ``batch_size`` ids. Large channels are hash-partitioned into blocks of
    a few hundred batches, and each block is numbered independently.
    """
    channel_key = ["run_date", "channel_id"]
    videos_with_blocks = with_hash_blocks(
        videos, channel_key, "video_id", lit(1), batch_size * _BATCHES_PER_BLOCK
    )
    index = (
        row_number().over(Window.partitionBy(*channel_key, "block").orderBy("video_id"))
        - 1
    )
    by_batch = videos_with_blocks.withColumn(
        "batch", floor(index / batch_size)
    ).groupBy(*channel_key, "block", "batch")
    batches = by_batch.agg(sort_array(collect_list("video_id")).alias("video_ids"))
    return batches.select(
        *channel_key, md5(to_json("video_ids")).alias("batch_tag"), "video_ids"
    )
