"""Flatten API responses into channel, video and comment records.

Apart from ``run_date``, fields remain the raw strings returned by the API. Casting is deferred to
the load step, so malformed values reach the topic unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    date_sub,
    exists,
    explode,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    substring_index,
    transform,
    try_element_at,
)

from vidlake.entities import CHANNEL, COMMENT, VIDEO, Entity
from vidlake.functions.parsing import instant, parse_as
from vidlake.functions.partitions import load_day_columns
from vidlake.functions.times import utc_day
from vidlake.operators.frames import filter_not_null, join_lookup
from vidlake.operators.responses import get_successful_responses, follow_pagination
from vidlake.operators.uploads import filter_by_channels
from vidlake.sources.endpoints import CHANNELS, COMMENTS, PROFILE_SECTIONS, VIDEOS

# Path of each record field within a response item. The other fields come from the request.
_ITEM_PATHS = {
    CHANNEL: {
        "channel_id": "id",
        "title": "snippet.title",
        "description": "snippet.description",
        "published_at": "snippet.publishedAt",
        "country": "snippet.country",
        "view_count": "statistics.viewCount",
        "subscriber_count": "statistics.subscriberCount",
        "video_count": "statistics.videoCount",
    },
    VIDEO: {
        "video_id": "id",
        "title": "snippet.title",
        "description": "snippet.description",
        "published_at": "snippet.publishedAt",
        "view_count": "statistics.viewCount",
        "like_count": "statistics.likeCount",
        "comment_count": "statistics.commentCount",
    },
    COMMENT: {
        "comment_id": "id",
        "text": "snippet.topLevelComment.snippet.textDisplay",
        "author": "snippet.topLevelComment.snippet.authorDisplayName",
        "published_at": "snippet.topLevelComment.snippet.publishedAt",
        "like_count": "snippet.topLevelComment.snippet.likeCount",
    },
}

# Join key between a record and its source playlist item.
UPLOAD_KEY = ["run_date", "channel_id", "video_id"]


def _extract_field(entity: Entity, name: str) -> Column:
    """Extract one field of the record in ``item`` as a string."""
    path = _ITEM_PATHS[entity].get(name)
    if path is None:
        return col("run_date").cast("string") if name == "date" else col(name)
    value = col(f"item.{path}")
    # The API omits statistics hidden by the owner; default them to 0.
    return coalesce(value, lit("0")) if path.startswith("statistics.") else value


def _flatten(items: DataFrame, entity: Entity) -> DataFrame:
    return items.select(
        "run_date",
        *(_extract_field(entity, name).alias(name) for name in entity.columns),
    )


def _published_text(thread: Column) -> Column:
    return thread["snippet"]["topLevelComment"]["snippet"]["publishedAt"]


def is_off_day(thread: Column) -> Column:
    """Check whether the date in a thread's raw ``publishedAt`` is missing or not ``run_date``."""
    published_date = substring_index(_published_text(thread), "T", 1)
    return ~published_date.eqNullSafe(col("run_date").cast("string"))


def extract_channel_records(
    attempts: DataFrame, channels: DataFrame | None = None
) -> DataFrame:
    """Extract the last item of each successful profile response, optionally only for ``channels``."""
    profiles = get_successful_responses(
        attempts.filter(col("sections") == PROFILE_SECTIONS), CHANNELS
    )
    if channels is not None:
        profiles = filter_by_channels(profiles, channels)
    non_empty = profiles.filter(size("items") > 0)
    return _flatten(
        non_empty.withColumn("item", try_element_at("items", lit(-1))), CHANNEL
    )


def extract_video_records(attempts: DataFrame) -> DataFrame:
    """Extract one record per successful response item, including duplicates and items with no id."""
    return _flatten(
        get_successful_responses(attempts, VIDEOS).withColumn("item", explode("items")),
        VIDEO,
    )


def extract_listed_video_records(attempts: DataFrame, uploads: DataFrame) -> DataFrame:
    """Extract one record per upload with details, using its first match in the latest response."""
    items = get_successful_responses(attempts, VIDEOS).select(
        "*", posexplode("items").alias("pos", "item")
    )
    latest_item = max_by("item", struct("request_id", -col("pos"))).alias("item")
    details = (
        items.withColumn("video_id", col("item.id"))
        .groupBy(*UPLOAD_KEY)
        .agg(latest_item)
    )
    upload_keys = uploads.select(*UPLOAD_KEY).distinct()
    return _flatten(details.join(upload_keys, UPLOAD_KEY, "semi"), VIDEO)


def trim_pages_to_run_date(attempts: DataFrame) -> DataFrame:
    """Trim each video's pages to the leading consecutive threads dated ``run_date``.

    Threads arrive newest first, so pagination stops at the first one with any other date. This is
    cheap, but a single pinned or late-night comment causes the rest to be missed; see
    :func:`extract_previous_day_comments`.
    """
    first_off_day_pos = array_position(
        array_append(transform("items", is_off_day), True), True
    )
    leading_threads = F.slice("items", lit(1), (first_off_day_pos - 1).cast("int"))
    pages = follow_pagination(
        attempts, COMMENTS, stop_after=exists("items", is_off_day), keep=leading_threads
    )
    return pages.filter(size("items") > 0)


def extract_comment_records(
    pages: DataFrame, uploads: DataFrame | None = None
) -> DataFrame:
    """Extract one record per thread from the output of :func:`trim_pages_to_run_date`.

    If ``uploads`` is given, only comments on those videos are returned.
    """
    if uploads is not None:
        pages = join_lookup(
            pages, uploads.select(*UPLOAD_KEY).distinct(), UPLOAD_KEY, "semi"
        )
    return _flatten(pages.withColumn("item", explode("items")), COMMENT)


def ends_before_previous_day() -> Column:
    """Check whether a page's last thread is older than the day before its ``run_date``."""
    oldest_published_at = instant(_published_text(try_element_at("items", lit(-1))))
    return utc_day(oldest_published_at) < date_sub("run_date", 1)


def extract_previous_day_comments(attempts: DataFrame) -> DataFrame:
    """Extract typed, deduplicated comments published on the day before ``run_date``.

    That day becomes their load day. Threads from other days are skipped without stopping
    pagination, which continues until a page ends before that day.
    """
    previous_day = date_sub("run_date", 1)
    pages = follow_pagination(attempts, COMMENTS, stop_after=ends_before_previous_day())
    threads = pages.select(
        *COMMENTS.chain, "page_no", posexplode("items").alias("pos", "item")
    )
    typed_cols = {
        name: parse_as(_extract_field(COMMENT, name), data_type)
        for name, data_type in COMMENT.fields
    }
    comments = filter_not_null(threads.withColumns(typed_cols), "comment_id").filter(
        utc_day("published_at") == previous_day
    )
    key_cols = [*COMMENTS.chain, "comment_id"]
    payload = struct(*(name for name in COMMENT.columns if name not in key_cols))
    deduplicated = comments.groupBy(*key_cols).agg(
        min_by(payload, struct("page_no", "pos")).alias("first")
    )
    return (
        deduplicated.select(*key_cols, "first.*")
        .withColumns(load_day_columns(previous_day))
        .drop("run_date")
    )
