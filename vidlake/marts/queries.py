"""Entry points that build each mart from a data directory.

Queries that write a table accept a target warehouse and default to a scratch warehouse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from vidlake.entities import CHANNEL, COMMENT, ENTITIES, VIDEO
from vidlake.functions.partitions import loaded_between
from vidlake.marts import (
    audiences,
    channel_days,
    channels,
    comments,
    questions,
    videos,
    words,
)
from vidlake.sources.folder import read_lake
from vidlake.sources.warehouse import Warehouse, create_scratch_warehouse

SNAPSHOT_DATE = dt.date(2024, 1, 6)
BUILD_STEPS = (dt.date(2024, 1, 5), dt.date(2024, 1, 6))

DISCUSSION_PARAMETERS = {
    "since": dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
    "until": dt.datetime(2024, 1, 7, tzinfo=dt.timezone.utc),
    "snapshot_date": SNAPSHOT_DATE,
    "min_comments": 3,
}


def channel_scorecard(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return each channel's latest snapshot with its video and comment totals."""
    mart = channels.build_scorecard(
        *(read_lake(spark, data_dir, entity) for entity in ENTITIES)
    )
    return (warehouse or create_scratch_warehouse(spark)).replace_table(
        "channel_scorecard", mart
    )


def refresh_channel_day_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    steps: Sequence[dt.date] = BUILD_STEPS,
) -> DataFrame:
    """Refresh the daily channel metrics table from the lakes and return it.

    If the table does not exist, it is first backfilled up to each load day in ``steps``, so that
    a long history can be processed in batches.
    """
    lakes = {entity: read_lake(spark, data_dir, entity) for entity in ENTITIES}
    table = (warehouse or create_scratch_warehouse(spark)).versioned("channel_days")
    for cutoff_date in () if table.current() else steps:
        load_filter = loaded_between(dt.date.min, cutoff_date)
        channel_days.refresh_mart(
            {entity: df.filter(load_filter) for entity, df in lakes.items()}, table
        )
    return channel_days.refresh_mart(lakes, table)


def channel_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's subscriber and view gains per snapshot, with 7-day rolling sums."""
    return channels.compute_daily_growth(read_lake(spark, data_dir, CHANNEL))


def country_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end channel, subscriber, view and video totals, per country and overall."""
    return channels.compute_country_month_totals(read_lake(spark, data_dir, CHANNEL))


def upload_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upload frequency statistics for each channel."""
    return channels.compute_upload_cadence(read_lake(spark, data_dir, VIDEO))


def video_daily_growth(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the fact table of each video's view, like and comment gains."""
    facts = videos.daily_growth(read_lake(spark, data_dir, VIDEO))
    warehouse = warehouse or create_scratch_warehouse(spark)
    return warehouse.replace_table("video_daily_growth", facts, partition_by=["date"])


def video_title_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return each video's title history with validity date ranges (SCD Type 2)."""
    history = videos.build_title_history(read_lake(spark, data_dir, VIDEO))
    return (warehouse or create_scratch_warehouse(spark)).replace_table(
        "video_title_history", history
    )


def top_videos_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's top 10 videos by likes and comments per view."""
    return videos.get_top_videos_by_engagement(read_lake(spark, data_dir, VIDEO))


def trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 videos by view gain for each country and day."""
    return videos.rank_trending_videos(
        read_lake(spark, data_dir, VIDEO), read_lake(spark, data_dir, CHANNEL)
    )


def video_daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's daily view counts, filling gaps for days without a snapshot."""
    return videos.fill_daily_view_gaps(read_lake(spark, data_dir, VIDEO))


def video_launch_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's view count distribution by video age for the first 30 days."""
    return videos.compute_launch_curve(read_lake(spark, data_dir, VIDEO))


def view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a video's view gain far exceeded its median over the prior week."""
    return videos.detect_view_spikes(read_lake(spark, data_dir, VIDEO))


def hashtag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video, channel and view counts for each hashtag."""
    return videos.compute_hashtag_performance(read_lake(spark, data_dir, VIDEO))


def approx_view_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily view count percentiles across all videos."""
    return videos.estimate_view_percentiles(read_lake(spark, data_dir, VIDEO))


def comments_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's comments numbered from newest to oldest, in pages of 100."""
    return comments.paginate_newest_first(read_lake(spark, data_dir, COMMENT))


def video_daily_comments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return comment, author and like counts per video and day."""
    mart = comments.compute_daily_totals(read_lake(spark, data_dir, COMMENT))
    warehouse = warehouse or create_scratch_warehouse(spark)
    return warehouse.replace_table(
        "video_daily_comments", mart, partition_by=["comment_date"]
    )


def comment_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's comment distribution by weekday and hour."""
    return comments.build_hourly_heatmap(read_lake(spark, data_dir, COMMENT))


def top_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's 10 most active commenters."""
    return comments.top_commenters(read_lake(spark, data_dir, COMMENT))


def top_comments_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's three most liked comments."""
    return comments.get_most_liked_comments(read_lake(spark, data_dir, COMMENT))


def comments_with_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment with its video's title and view count as of the comment date."""
    snapshots = read_lake(spark, data_dir, VIDEO)
    return comments.with_video_snapshot(read_lake(spark, data_dir, COMMENT), snapshots)


def channel_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most distinctive keywords in each channel's comments."""
    return words.extract_channel_keywords(read_lake(spark, data_dir, COMMENT))


def frequent_comment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's most frequent comment words, for a word cloud."""
    return words.find_frequent_words(read_lake(spark, data_dir, COMMENT))


def comment_spam_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spam messages that are repeated across many videos."""
    return words.detect_spam_campaigns(read_lake(spark, data_dir, COMMENT))


def commenter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for each channel's weekly cohorts of first-time commenters."""
    return audiences.compute_cohort_retention(read_lake(spark, data_dir, COMMENT))


def approx_unique_commenters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write daily HLL sketches and estimate distinct commenters per channel, week and overall."""
    sketches = audiences.build_daily_commenter_sketches(
        read_lake(spark, data_dir, COMMENT)
    )
    stored = (warehouse or create_scratch_warehouse(spark)).replace_table(
        "commenter_sketches", sketches
    )
    return audiences.rollup_commenter_sketches(stored)


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all channel pairs with significant commenter overlap."""
    return audiences.overlap(read_lake(spark, data_dir, COMMENT))


def audience_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communities of channels connected by overlapping audiences."""
    return audiences.detect_communities(read_lake(spark, data_dir, COMMENT))


def channel_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PageRank scores based on commenter transitions between channels."""
    return audiences.compute_influence_scores(read_lake(spark, data_dir, COMMENT))


def warehouse_sql_channel_totals(
    spark: SparkSession, data_dir: str, snapshot_date: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Run the dashboard SQL for each channel's video, view and like totals on ``snapshot_date``."""
    parameters = {"snapshot_date": snapshot_date}
    return adhoc_warehouse_sql(spark, data_dir, questions.CHANNEL_TOTALS, parameters)


def adhoc_warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = questions.DISCUSSED_VIDEOS,
    parameters: Mapping[str, Any] = DISCUSSION_PARAMETERS,
) -> DataFrame:
    """Run ad hoc SQL over the full lake tables. Defaults to the most discussed videos query."""
    questions.register_tables(
        {entity: read_lake(spark, data_dir, entity) for entity in ENTITIES}
    )
    return questions.run_query(spark, sql, parameters)
