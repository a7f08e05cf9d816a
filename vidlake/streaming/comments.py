"""Streaming views over the comment topic that account for duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    unix_micros,
    when,
    window,
)

from vidlake.entities import COMMENT
from vidlake.functions.times import MICROS_PER_HOUR, floor_time
from vidlake.operators.frames import filter_not_null, top_per_group, semi_join_keys
from vidlake.operators.messages import decode
from vidlake.operators.repeats import deduplicate_by_precedence
from vidlake.streaming.batch_log import BatchLog, DateRanges
from vidlake.streaming.live import StreamingView, is_new_key, with_batch_time


class UniqueComments(StreamingView):
    """Comments deduplicated by lowest ``msg_offset``. Redeliveries are never stored.

    The state store holds ids and offsets but no text, so it stays much smaller than the topic.
    """

    @property
    def deliveries(self) -> BatchLog:
        return self.log(
            "deliveries", f"msg_offset bigint, {COMMENT.schema}, correction boolean"
        )

    def changes(self, messages_df: DataFrame) -> DataFrame:
        """Union the raw messages with one marker row per comment that holds its lowest offset."""
        first_offsets_df = (
            with_batch_time(
                filter_not_null(
                    decode(messages_df, COMMENT, ["comment_id"]), "comment_id"
                )
            )
            .groupBy("comment_id")
            .agg(
                F.min("msg_offset").alias("msg_offset"),
                (~is_new_key()).alias("correction"),
            )
            .drop("comment_id")
        )
        return first_offsets_df.unionByName(
            messages_df.select("msg_offset", "value"), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        correction_flag = F.max("correction").over(Window.partitionBy("msg_offset"))
        first_messages_df = filter_not_null(
            batch_df.withColumn("correction", correction_flag), "value", "correction"
        )
        self.deliveries.append(decode(first_messages_df, COMMENT), batch_id)

    def read(self) -> DataFrame:
        # With a multi-partition topic, a lower offset can arrive in a later batch. That row is
        # stored as a correction and supersedes the previously stored row.
        deliveries_df = self.deliveries.read()
        corrections_df = deliveries_df.filter("correction").select(
            col("comment_id").alias("corrected_id"),
            col("msg_offset").alias("lower_offset"),
        )
        is_superseded = (col("comment_id") == col("corrected_id")) & (
            col("msg_offset") > col("lower_offset")
        )
        return deliveries_df.join(corrections_df, is_superseded, "anti").select(
            "msg_offset", *COMMENT.columns
        )


class HourlyComments(StreamingView):
    """Delivery and distinct comment counts per channel and publication hour."""

    @property
    def hours(self) -> BatchLog:
        return self.log(
            "hours",
            "channel_id string, hour_start timestamp, "
            "deliveries bigint, new_comments bigint, late_deliveries bigint",
        )

    def changes(self, messages_df: DataFrame) -> DataFrame:
        required_cols = ["channel_id", "comment_id", "published_at"]
        hour_start = floor_time("published_at", MICROS_PER_HOUR).alias("hour_start")
        is_late = (
            unix_micros("received_at") - unix_micros("published_at") > MICROS_PER_HOUR
        )
        return (
            with_batch_time(
                filter_not_null(
                    decode(messages_df, COMMENT, required_cols), *required_cols
                )
            )
            # Count each message under its comment id and under a null id for the hourly subtotal.
            .withColumn("comment_id", explode(array("comment_id", lit(None))))
            .groupBy("channel_id", hour_start, "comment_id")
            .agg(
                count("*").alias("deliveries"),
                count_if(is_late).alias("late_deliveries"),
                is_new_key().alias("is_new"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_subtotal = isnull("comment_id")
        updated_hours_df = batch_df.groupBy("channel_id", "hour_start").agg(
            F.max(when(is_subtotal, col("deliveries"))).alias("deliveries"),
            count_if(~is_subtotal & col("is_new")).alias("new_comments"),
            F.max(when(is_subtotal, col("late_deliveries"))).alias("late_deliveries"),
        )
        self.hours.append(updated_hours_df, batch_id)

    def read(self) -> DataFrame:
        # Delivery counts are logged as running totals, and comment counts as per-batch increments.
        by_channel_hour = self.hours.read().groupBy("channel_id", "hour_start")
        return by_channel_hour.agg(
            F.max("deliveries").alias("deliveries"),
            F.sum("new_comments").alias("comments"),
            F.max("late_deliveries").alias("late_deliveries"),
        )


class MostDiscussed(StreamingView):
    """Top videos by distinct comment count in each sliding window of publication time."""

    WINDOW, SLIDE, PLACES = "60 minutes", "15 minutes", 5

    @property
    def additions(self) -> BatchLog:
        return self.log(
            "additions", "window_start timestamp, video_id string, count bigint"
        )

    @property
    def charts(self) -> BatchLog:
        schema = "window_start timestamp, rank int, video_id string, comments bigint"
        return self.log("charts", schema)

    def changes(self, messages_df: DataFrame) -> DataFrame:
        required_cols = ["video_id", "comment_id", "published_at"]
        window_start = window("published_at", self.WINDOW, self.SLIDE)["start"]
        return (
            with_batch_time(
                filter_not_null(
                    decode(messages_df, COMMENT, required_cols), *required_cols
                )
            )
            .withColumn("window_start", window_start)
            .groupBy("window_start", "video_id", "comment_id")
            .agg(is_new_key().alias("is_new"))
            .filter("is_new")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = self.additions.append(
            batch_df.groupBy("window_start", "video_id").count(), batch_id
        )
        if batch_id > 0:
            date_filter = DateRanges.covering(increments_df, "window_start").overlap(
                "window_start"
            )
            affected_windows_df = increments_df.select("window_start").distinct()
            previous_df = semi_join_keys(
                self.additions.before(batch_id).filter(date_filter), affected_windows_df
            )
            increments_df = increments_df.unionByName(previous_df)
        counts_df = increments_df.groupBy("window_start", "video_id").agg(
            F.sum("count").alias("comments")
        )
        sort_cols = [desc("comments"), "video_id"]
        self.charts.append(
            top_per_group(counts_df, ["window_start"], sort_cols, self.PLACES), batch_id
        )

    def read(self) -> DataFrame:
        # A window's ranking never shrinks, so keeping the latest row for each rank is sufficient.
        return deduplicate_by_precedence(
            self.charts.read(), ["window_start", "rank"], ["batch"]
        ).drop("batch")
