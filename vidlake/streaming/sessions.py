"""Sessionization of comment activity by author."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from vidlake.entities import COMMENT
from vidlake.functions.times import MICROS_PER_MINUTE, floor_time, utc_day
from vidlake.operators.frames import filter_not_null, join_lookup
from vidlake.operators.messages import decode
from vidlake.storage import checkpoint
from vidlake.streaming.batch_log import BatchLog, DateRanges
from vidlake.streaming.live import StreamingView

SESSION_GAP = 30 * MICROS_PER_MINUTE


def sessionize(activity_df: DataFrame, gap_micros: int = SESSION_GAP) -> DataFrame:
    """Return one row per author session, splitting on inactivity longer than ``gap_micros``.

    Comments in the same time bucket of width ``gap_micros`` always share a session, so the window
    functions process only one row per author and bucket, even for a continuously active bot.
    """
    bucketed_df = activity_df.withColumn("slot", floor_time("published_at", gap_micros))
    author_window = Window.partitionBy("author").orderBy("slot")
    idle_micros = unix_micros("first") - unix_micros(lag("last").over(author_window))
    session_starts_df = (
        bucketed_df.groupBy("author", "slot")
        .agg(F.min("published_at").alias("first"), F.max("published_at").alias("last"))
        .withColumn(
            "opening", when(idle_micros <= gap_micros, None).otherwise(col("first"))
        )
        .select(
            "author",
            "slot",
            F.max("opening").over(author_window).alias("session_start"),
        )
    )
    by_session = bucketed_df.join(session_starts_df, ["author", "slot"]).groupBy(
        "author", "session_start"
    )
    return by_session.agg(
        F.max("published_at").alias("session_end"),
        count_distinct("comment_id").alias("comments"),
        count_distinct("video_id").alias("videos"),
    )


class CommenterSessions(StreamingView):
    """Per-author sessions, updated when a late message extends a session or merges two.

    Spark's ``session_window`` would have to drop late messages and hold a session's ids in memory.
    Instead, each batch recomputes the sessions it may have affected.
    """

    @property
    def activity(self) -> BatchLog:
        schema = (
            "author string, comment_id string, published_at timestamp, video_id string"
        )
        return self.log("activity", schema)

    @property
    def sessions(self) -> BatchLog:
        return self.log(
            "sessions",
            "author string, session_start timestamp, session_end timestamp, "
            "comments bigint, videos bigint",
        )

    def changes(self, messages_df: DataFrame) -> DataFrame:
        required_cols = ["author", "comment_id", "published_at"]
        decoded_df = decode(messages_df, COMMENT, [*required_cols, "video_id"])
        return filter_not_null(decoded_df, *required_cols).select(
            *required_cols, "video_id"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        activity_df = self.activity.append(batch_df, batch_id)
        if batch_id > 0:
            activity_df = activity_df.unionByName(self._reopened(activity_df, batch_id))
        self.sessions.append(sessionize(activity_df), batch_id)

    def _reopened(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Return previously logged activity for the sessions that ``new_df`` may affect."""
        published_micros = unix_micros("published_at")
        bounds_df = new_df.groupBy("author", utc_day("published_at").alias("day")).agg(
            timestamp_micros(F.min(published_micros) - SESSION_GAP).alias("since"),
            timestamp_micros(F.max(published_micros) + SESSION_GAP).alias("until"),
        )
        date_filter = DateRanges.covering(bounds_df, "since", "until").overlap(
            "session_start", "session_end"
        )
        affected_ranges_df = checkpoint(
            join_lookup(
                self.sessions.before(batch_id).filter(date_filter), bounds_df, "author"
            )
            .filter("session_end >= since AND session_start <= until")
            .groupBy(col("author").alias("owner"), "day")
            .agg(
                F.min("session_start").alias("since"),
                F.max("session_end").alias("until"),
            )
        )
        date_filter = DateRanges.covering(affected_ranges_df, "since", "until").overlap(
            "published_at"
        )
        join_condition = expr("author = owner AND published_at BETWEEN since AND until")
        return (
            self.activity.before(batch_id)
            .filter(date_filter)
            .join(affected_ranges_df, join_condition, "semi")
        )

    def read(self) -> DataFrame:
        # Sessions only grow, so one is superseded if and only if a newer session covers its start.
        preceding_window = (
            Window.partitionBy("author")
            .orderBy("session_start", desc("batch"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_superseded = F.max("session_end").over(preceding_window) >= col(
            "session_start"
        )
        flagged_df = self.sessions.read().withColumn(
            "outdated", coalesce(is_superseded, lit(False))
        )
        return flagged_df.filter(~col("outdated")).drop("outdated", "batch")
