"""Comment marts. The input may be heavily skewed toward a single video, channel or author."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    unix_date,
    unix_micros,
    when,
)

from vidlake.entities import COMMENT, VIDEO
from vidlake.functions.aggregates import sum_or_zero
from vidlake.functions.times import utc_day, utc_hour
from vidlake.operators.asof import join_as_of
from vidlake.operators.frames import filter_not_null, top_per_group
from vidlake.operators.ordering import with_running_total
from vidlake.operators.repeats import merge_duplicates


def paginate_newest_first(comments: DataFrame, page_size: int = 100) -> DataFrame:
    """Assign each comment a position and page within its video, newest first as in the API."""
    deduped = filter_not_null(merge_duplicates(comments, COMMENT), "video_id")
    deduped = deduped.select("video_id", "comment_id", "published_at")
    order_by = [isnull("published_at"), -unix_micros("published_at"), "comment_id"]
    position = col("running_total")
    return with_running_total(deduped, ["video_id"], order_by, lit(1)).select(
        *deduped.columns,
        position.alias("position"),
        floor((position - 1) / page_size).alias("page_no"),
    )


def compute_daily_totals(comments: DataFrame) -> DataFrame:
    """Count comments, authors, first-time authors and likes per video and comment date."""
    by_author = (
        filter_not_null(merge_duplicates(comments, COMMENT), "video_id", "published_at")
        .groupBy("video_id", "author", utc_day("published_at").alias("comment_date"))
        .agg(count("*").alias("comments"), F.sum("like_count").alias("likes"))
        .withColumn(
            "debut",
            F.min("comment_date").over(Window.partitionBy("video_id", "author")),
        )
    )
    is_new_author = isnotnull("author") & (col("debut") == col("comment_date"))
    daily_totals = by_author.groupBy("video_id", "comment_date").agg(
        F.sum("comments").alias("comments"),
        count("author").alias("authors"),
        count_if(is_new_author).alias("new_authors"),
        sum_or_zero("likes").alias("likes"),
    )
    cumulative_window = Window.partitionBy("video_id").orderBy("comment_date")
    return daily_totals.withColumn(
        "comments_to_date", F.sum("comments").over(cumulative_window)
    )


def build_hourly_heatmap(comments: DataFrame) -> DataFrame:
    """Compute each channel's comment distribution by weekday (1 is Monday) and UTC hour."""
    weekday = (F.weekday(utc_day("published_at")) + 1).alias("weekday")
    hourly_counts = (
        filter_not_null(
            merge_duplicates(comments, COMMENT), "channel_id", "published_at"
        )
        .groupBy("channel_id", weekday, utc_hour("published_at").alias("hour"))
        .agg(count("*").alias("comments"))
    )
    channel_total = F.sum("comments").over(Window.partitionBy("channel_id"))
    return hourly_counts.withColumn("share", col("comments") / channel_total)


def _longest_streak(days: Column) -> Column:
    """Return the length of the longest consecutive run in an array of distinct integers."""

    def update_streak(acc: Column, day: Column) -> Column:
        length = when(day == acc["last"] + 1, acc["length"] + 1).otherwise(1)
        max_length = greatest(acc["best"], length)
        return struct(
            day.alias("last"), length.alias("length"), max_length.alias("best")
        )

    initial_state = struct(*(lit(0).alias(name) for name in ("last", "length", "best")))
    return aggregate(sort_array(days), initial_state, update_streak)["best"]


def top_commenters(comments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each channel's most active authors with video count, likes and longest daily streak."""
    author_stats = (
        filter_not_null(merge_duplicates(comments, COMMENT), "channel_id", "author")
        .groupBy("channel_id", "author")
        .agg(
            count("*").alias("comments"),
            count_distinct("video_id").alias("videos"),
            sum_or_zero("like_count").alias("likes"),
            # The set is bounded to one entry per calendar day, regardless of comment volume.
            collect_set(unix_date(utc_day("published_at"))).alias("days"),
        )
    )
    order_by = [desc("comments"), desc("likes"), "author"]
    streak = _longest_streak(col("days")).alias("longest_streak")
    return top_per_group(author_stats, ["channel_id"], order_by, top_n).select(
        "channel_id", "rank", "author", "comments", "videos", "likes", streak
    )


def get_most_liked_comments(comments: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each video's most liked comments, breaking ties by earliest publish time."""
    order_by = [
        desc_nulls_last("like_count"),
        asc_nulls_last("published_at"),
        "comment_id",
    ]
    deduped = filter_not_null(merge_duplicates(comments, COMMENT), "video_id")
    return top_per_group(deduped, ["video_id"], order_by, top_n).select(
        "video_id", "rank", "comment_id", "author", "text", "published_at", "like_count"
    )


def with_video_snapshot(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Join each comment to its video's title and view count as of the comment date."""
    events = merge_duplicates(comments, COMMENT).select(
        "comment_id", "video_id", "published_at"
    )
    snapshots = merge_duplicates(videos, VIDEO).select(
        "video_id", "date", "title", "view_count"
    )
    joined = join_as_of(events, snapshots, "video_id", utc_day("published_at"))
    return joined.withColumnsRenamed({"date": "snapshot_date", "title": "video_title"})
