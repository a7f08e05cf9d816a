"""A streaming join of the comment and video topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros, unix_date

from vidlake.entities import COMMENT, VIDEO
from vidlake.functions.times import MICROS_PER_DAY, floor_time
from vidlake.operators.frames import filter_not_null, join_in_tiles
from vidlake.operators.messages import decode
from vidlake.streaming.batch_log import BatchLog, DateRanges
from vidlake.streaming.live import StreamingView


class CommentsWithVideo(StreamingView):
    """Comment messages joined to video snapshot messages on video id and day.

    Either side can arrive arbitrarily late, so rows can never be evicted. Both sides are stored
    as Parquet instead of stream-stream join state. Unlike a stream-stream join, this lets each
    batch scan only the affected days and split skewed join keys from heavily commented videos.
    """

    @property
    def arrivals(self) -> BatchLog:
        return self.log(
            "arrivals",
            "video_id string, day timestamp, comment_offset bigint, comment_id string, "
            "published_at timestamp, video_offset bigint, video_title string, view_count bigint",
        )

    @property
    def pairs(self) -> BatchLog:
        return self.log(
            "pairs",
            "comment_offset bigint, video_offset bigint, video_id string, comment_id string, "
            "published_at timestamp, video_title string, view_count bigint",
        )

    def changes(
        self, comment_messages_df: DataFrame, video_messages_df: DataFrame
    ) -> DataFrame:
        comments_df = decode(
            comment_messages_df, COMMENT, ["video_id", "comment_id", "published_at"]
        )
        comments_df = comments_df.withColumn(
            "day", floor_time("published_at", MICROS_PER_DAY)
        )
        comments_df = comments_df.withColumnRenamed("msg_offset", "comment_offset")
        videos_df = decode(
            video_messages_df, VIDEO, ["video_id", "title", "view_count", "date"]
        )
        videos_df = videos_df.withColumn(
            "day", timestamp_micros(unix_date("date") * MICROS_PER_DAY)
        )
        videos_df = videos_df.withColumnsRenamed(
            {"msg_offset": "video_offset", "title": "video_title"}
        )
        combined_df = comments_df.unionByName(videos_df, allowMissingColumns=True)
        return filter_not_null(combined_df, "video_id", "day").drop(
            "received_at", "date"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.arrivals.append(batch_df.sortWithinPartitions("day"), batch_id)
        if batch_id == 0:
            joined_df = self._pair(new_df, new_df)
        else:
            previous_df = self.arrivals.before(batch_id).filter(
                DateRanges.covering(new_df, "day").overlap("day")
            )
            joined_df = self._pair(new_df, new_df.union(previous_df)).union(
                self._pair(previous_df, new_df)
            )
        self.pairs.append(joined_df, batch_id)

    @staticmethod
    def _pair(comment_source_df: DataFrame, video_source_df: DataFrame) -> DataFrame:
        join_keys = ["video_id", "day"]
        comments_df = comment_source_df.select(
            *join_keys, "comment_offset", "comment_id", "published_at"
        )
        videos_df = video_source_df.select(
            *join_keys, "video_offset", "video_title", "view_count"
        )
        join_inputs = filter_not_null(comments_df, "comment_offset"), filter_not_null(
            videos_df, "video_offset"
        )
        return join_in_tiles(*join_inputs, join_keys)

    def read(self) -> DataFrame:
        return self.pairs.read().drop("batch")
