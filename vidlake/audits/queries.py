"""Audit and profiling queries that run against a data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vidlake.audits import api, lakes, topics
from vidlake.entities import (
    CHANNEL,
    COMMENT,
    ENTITIES,
    POSITIVE,
    SENTIMENT_LABELS,
    VIDEO,
    Entity,
)
from vidlake.operators import profile
from vidlake.operators.frames import union_all
from vidlake.operators.responses import failures
from vidlake.sources.endpoints import COMMENTS, ENDPOINTS, PLAYLISTS, VIDEOS, Endpoint
from vidlake.sources.folder import DataFolder, read_lake


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API requests that never succeeded, with their last error."""
    return _audit_all_endpoints(spark, data_dir, failures)


def api_usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, failures, redundant calls and items received per day and endpoint."""
    return _audit_all_endpoints(spark, data_dir, api.usage_by_day)


def videos_without_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find playlist videos missing from the detail responses, which a daily run silently drops."""
    read_attempts = DataFolder(spark, data_dir).responses().attempts
    return api.find_videos_without_details(
        read_attempts(PLAYLISTS), read_attempts(VIDEOS)
    )


def playlist_walk_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pages read per playlist and day, and why pagination stopped."""
    return api.audit_playlist_pagination(
        DataFolder(spark, data_dir).responses().attempts(PLAYLISTS)
    )


def comments_lost_to_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each video's run-date comments fetched but skipped after a thread from another day."""
    return api.find_early_stop_losses(
        DataFolder(spark, data_dir).responses().attempts(COMMENTS)
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed on each topic, including undeclared fields."""
    get_topic = DataFolder(spark, data_dir).topic
    return union_all(
        topics.profile_fields(get_topic(entity).read(), entity) for entity in ENTITIES
    )


def counters_as_int32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast channel counters to 32-bit integers and flag messages with an overflow."""
    return topics.cast_counters_to_int32(
        DataFolder(spark, data_dir).topic(CHANNEL).read(), CHANNEL
    )


def lake_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each lake, in total and per load day."""
    return _audit_all_lakes(spark, data_dir, lakes.row_counts)


def repeated_keys_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with exact duplicates or conflicting versions in each lake."""
    return _audit_all_lakes(spark, data_dir, lakes.repeated_keys)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event-to-load lag, in days, for each lake."""
    return _audit_all_lakes(spark, data_dir, lakes.arrival_lags)


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges in each video's snapshot history."""
    return lakes.find_snapshot_gaps(read_lake(spark, data_dir, VIDEO), VIDEO)


def vanished_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos that were probably deleted or made private."""
    return lakes.vanished_videos(read_lake(spark, data_dir, VIDEO))


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos that have comments but no stored snapshot."""
    comments_df = read_lake(spark, data_dir, COMMENT)
    return lakes.orphan_comments(comments_df, read_lake(spark, data_dir, VIDEO))


def channel_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each channel's reported totals with the videos collected on the same day."""
    channels_df = read_lake(spark, data_dir, CHANNEL)
    return lakes.reconcile_channel_totals(
        channels_df, read_lake(spark, data_dir, VIDEO)
    )


def comment_capture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each video's new comments that the comment job captured."""
    videos_df = read_lake(spark, data_dir, VIDEO)
    return lakes.compute_capture_coverage(
        videos_df, read_lake(spark, data_dir, COMMENT)
    )


def counter_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel and video counters that decreased because they were hidden or corrected."""
    return union_all(
        lakes.find_counter_decreases(read_lake(spark, data_dir, entity), entity)
        for entity in (CHANNEL, VIDEO)
    )


def tracked_channel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the tracked channel list for duplicate, mistyped, uncollected and missing entries."""
    folder = DataFolder(spark, data_dir)
    return lakes.compute_tracking_coverage(
        folder.tracked_channels(), folder.lake(CHANNEL).read()
    )


def preview_videos(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return up to ``count`` rows from the video lake."""
    return profile.preview(read_lake(spark, data_dir, VIDEO), count)


def videos_loaded_on_day(spark: SparkSession, data_dir: str, day: int = 6) -> DataFrame:
    """Return the video lake rows loaded on the given day of any month."""
    return profile.filter_by_value(read_lake(spark, data_dir, VIDEO), "day", day)


def video_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the video lake."""
    return profile.count_nulls(read_lake(spark, data_dir, VIDEO))


def label_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative, neutral and positive posts alongside the total."""
    posts_df = DataFolder(spark, data_dir).labelled_posts()
    counts_df = profile.count_by_class(posts_df, "target", SENTIMENT_LABELS)
    return counts_df.withColumnRenamed("class_count", "post_count")


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct post labels, to help spot unexpected values."""
    return profile.distinct_values(
        DataFolder(spark, data_dir).labelled_posts(), "target"
    )


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts with a binary label indicating positive sentiment."""
    posts_df = DataFolder(spark, data_dir).labelled_posts()
    return profile.binarize(posts_df, "target", POSITIVE, "target_new")


def positive_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts with a positive binarized label, for manual review."""
    return profile.filter_by_value(binarize_labels(spark, data_dir), "target_new", 1)


def _audit_all_endpoints(
    spark: SparkSession,
    data_dir: str,
    audit: Callable[[DataFrame, Endpoint], DataFrame],
) -> DataFrame:
    responses = DataFolder(spark, data_dir).responses()
    return union_all(
        audit(responses.attempts(endpoint), endpoint) for endpoint in ENDPOINTS
    )


def _audit_all_lakes(
    spark: SparkSession, data_dir: str, audit: Callable[[DataFrame, Entity], DataFrame]
) -> DataFrame:
    return union_all(
        audit(read_lake(spark, data_dir, entity), entity) for entity in ENTITIES
    )
