"""Channel marts. Windows run over deduplicated snapshots, so they hold at most one row per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    datediff,
    grouping,
    isnotnull,
    lag,
    struct,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from vidlake.entities import CHANNEL, COMMENT, VIDEO
from vidlake.functions.aggregates import diff_from_previous, sum_or_zero
from vidlake.functions.times import MICROS_PER_HOUR
from vidlake.operators.frames import filter_not_null
from vidlake.operators.ordering import compute_distribution_stats, with_previous
from vidlake.operators.repeats import get_latest_snapshots, merge_duplicates
from vidlake.storage import checkpoint


def build_scorecard(
    channels: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Join each channel's latest snapshot with totals of its latest video snapshots and comments."""
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    views_sort_key = when(
        isnotnull("view_count"), struct(bitwise_not("view_count"), "video_id")
    )
    video_totals = (
        get_latest_snapshots(videos, VIDEO)
        .groupBy("channel_id")
        .agg(
            count("*").alias("videos"),
            F.sum("view_count").alias("video_views"),
            F.sum("like_count").alias("video_likes"),
            F.min(views_sort_key)["video_id"].alias("top_video_id"),
        )
    )
    comment_totals = (
        merge_duplicates(comments, COMMENT)
        .groupBy("channel_id")
        .agg(count("*").alias("comments"), count_distinct("author").alias("commenters"))
    )
    return (
        get_latest_snapshots(channels, CHANNEL)
        .select(
            "channel_id", "date", "title", "country", "subscriber_count", "view_count"
        )
        .join(video_totals, "channel_id", "left")
        .join(comment_totals, "channel_id", "left")
        .fillna(0, ["videos", "video_views", "video_likes", "comments", "commenters"])
    )


def compute_daily_growth(channels: DataFrame) -> DataFrame:
    """Compute subscriber and view gains since the previous snapshot, with 7-day rolling sums."""
    history_window = Window.partitionBy("channel_id").orderBy(unix_date("date"))
    window_7d = history_window.rangeBetween(-6, Window.currentRow)
    gains = merge_duplicates(channels, CHANNEL).select(
        "channel_id",
        "date",
        "subscriber_count",
        datediff("date", lag("date").over(history_window)).alias("days_elapsed"),
        diff_from_previous("subscriber_count", history_window).alias("subscriber_gain"),
        diff_from_previous("view_count", history_window).alias("view_gain"),
    )
    return gains.withColumns(
        {
            f"{gain}_7d": F.sum(gain).over(window_7d)
            for gain in ("subscriber_gain", "view_gain")
        }
    )


def compute_country_month_totals(channels: DataFrame) -> DataFrame:
    """Compute month-end totals per country and across all countries.

    The counters are cumulative, so only each channel's last snapshot of the month is summed.
    """
    with_month = channels.withColumn("month_start", trunc("date", "month"))
    month_end_snapshots = get_latest_snapshots(with_month, CHANNEL, per=["month_start"])
    totals = month_end_snapshots.groupingSets(
        [["month_start", "country"], ["month_start"]], "month_start", "country"
    ).agg(
        (grouping("country") == 1).alias("all_countries"),
        count("*").alias("channels"),
        sum_or_zero("subscriber_count").alias("subscribers"),
        sum_or_zero("view_count").alias("views"),
        sum_or_zero("video_count").alias("videos"),
    )
    return totals.select(
        "month_start",
        "all_countries",
        "country",
        "channels",
        "subscribers",
        "views",
        "videos",
    )


def compute_upload_cadence(videos: DataFrame) -> DataFrame:
    """Compute each channel's first and last upload times and its median and longest upload gaps."""
    uploads = (
        filter_not_null(videos, "video_id")
        .groupBy("video_id")
        .agg(*(F.max(name).alias(name) for name in ("channel_id", "published_at")))
    )
    uploads = filter_not_null(uploads, "channel_id", "published_at")
    lagged = with_previous(
        uploads, ["channel_id"], ["published_at", "video_id"], "published_at"
    )
    gap_hours = (
        unix_micros("published_at") - unix_micros("previous")
    ) / MICROS_PER_HOUR
    gaps = checkpoint(
        lagged.select("channel_id", "published_at", gap_hours.alias("gap"))
    )
    upload_stats = gaps.groupBy("channel_id").agg(
        count("*").alias("videos"),
        F.min("published_at").alias("first_upload"),
        F.max("published_at").alias("last_upload"),
    )
    gap_stats = compute_distribution_stats(
        gaps, ["channel_id"], "gap", {"median_gap_hours": 0.5}
    )
    return upload_stats.join(gap_stats, "channel_id", "left").select(
        *upload_stats.columns, "median_gap_hours", col("max").alias("longest_gap_hours")
    )
