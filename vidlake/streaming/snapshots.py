"""Streaming views over the channel and video topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnull,
    lit,
    min_by,
    try_subtract,
    when,
)

from vidlake import storage
from vidlake.entities import CHANNEL, VIDEO
from vidlake.functions.aggregates import diff_from_previous
from vidlake.operators.frames import filter_not_null, semi_join_keys
from vidlake.operators.messages import decode
from vidlake.operators.repeats import get_latest_snapshots
from vidlake.streaming.batch_log import BatchLog
from vidlake.streaming.live import StreamingView

_GAIN_COLUMN_TYPES = {
    "msg_offset": "bigint",
    "video_id": "string",
    "date": "date",
    "view_count": "bigint",
    "view_gain": "bigint",
    "days_elapsed": "int",
}


def get_first_messages(snapshots_df: DataFrame) -> DataFrame:
    """Return the lowest-offset message per video and date, the only one that can be accepted."""
    return snapshots_df.groupBy(*VIDEO.key).agg(
        F.min("msg_offset").alias("msg_offset"),
        min_by("view_count", "msg_offset").alias("view_count"),
    )


def compute_accepted_gains(snapshots_df: DataFrame) -> DataFrame:
    """Compute view gains for snapshots dated after all lower-offset snapshots of the same video."""
    offset_window = Window.partitionBy("video_id").orderBy("msg_offset")
    preceding_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        get_first_messages(snapshots_df)
        .withColumn("latest_date", F.max("date").over(preceding_window))
        .filter(isnull("latest_date") | (col("date") > col("latest_date")))
        .withColumn("view_gain", diff_from_previous("view_count", offset_window))
        .withColumn("days_elapsed", datediff("date", "latest_date"))
        .select(*_GAIN_COLUMN_TYPES)
    )


class ViewGains(StreamingView):
    """View count gains for each snapshot that is newer than all preceding snapshots of its video.

    Duplicate and out-of-order snapshots are dropped. Ordering is by ``msg_offset``, regardless of
    batch order: each batch recomputes gains for the affected videos and writes only changed rows.
    """

    @property
    def gains(self) -> BatchLog:
        fields = ", ".join(
            f"{name} {dtype}" for name, dtype in _GAIN_COLUMN_TYPES.items()
        )
        return self.log("gains", f"{fields}, withdrawn boolean")

    def changes(self, messages_df: DataFrame) -> DataFrame:
        required_cols = ["video_id", "date", "view_count"]
        return filter_not_null(
            decode(messages_df, VIDEO, required_cols), *required_cols
        ).select("msg_offset", *required_cols)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self.gains.append(
                compute_accepted_gains(batch_df).withColumn("withdrawn", lit(False)),
                batch_id,
            )
            return
        new_df = storage.checkpoint(get_first_messages(batch_df))
        previous_df = self.gains.read().filter(col("batch") < batch_id)
        existing_df = _exclude_retracted(
            semi_join_keys(previous_df, new_df.select("video_id").distinct())
        )
        # Previously rejected messages can be ignored: they stay rejected, and any message they
        # would exclude is also excluded by an accepted one.
        recomputed_df = compute_accepted_gains(
            new_df.unionByName(existing_df.select(*new_df.columns))
        )
        combined_df = recomputed_df.withColumn("old", lit(False)).union(
            existing_df.withColumn("old", lit(True))
        )
        is_retracted = when(count("*") == 1, F.max("old")).alias("withdrawn")
        self.gains.append(
            filter_not_null(
                combined_df.groupBy(*_GAIN_COLUMN_TYPES).agg(is_retracted), "withdrawn"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return _exclude_retracted(self.gains.read())


def _exclude_retracted(log_df: DataFrame) -> DataFrame:
    """Return the gains that have not been retracted by a later batch."""
    retractions_df = (
        log_df.filter("withdrawn").select("msg_offset", "batch").toDF("offset", "later")
    )
    is_retracted = expr("msg_offset = offset AND batch < later")
    return (
        log_df.filter("NOT withdrawn")
        .join(retractions_df, is_retracted, "anti")
        .select(*_GAIN_COLUMN_TYPES)
    )


class ChannelChanges(StreamingView):
    """New channels, renames and subscriber changes, detected per message against a fixed baseline."""

    _BASELINE = "channel_id string, baseline_date date, old_title string, old_subscribers bigint"

    @property
    def signals(self) -> BatchLog:
        return self.log(
            "signals",
            "msg_offset bigint, channel_id string, baseline_date date, is_new boolean, "
            "subscriber_change bigint, renamed boolean",
        )

    def set_baseline(self, channels_df: DataFrame) -> None:
        """Write each channel's latest snapshot as the baseline, unless a baseline already exists."""
        baseline_df = get_latest_snapshots(channels_df, CHANNEL).select(
            "channel_id",
            col("date").alias("baseline_date"),
            col("title").alias("old_title"),
            col("subscriber_count").alias("old_subscribers"),
        )
        storage.write_once(baseline_df, f"{self.folder}/baseline")

    def changes(self, messages_df: DataFrame) -> DataFrame:
        baseline_df = self.spark.read.schema(self._BASELINE).parquet(
            f"{self.folder}/baseline"
        )
        snapshots_df = decode(
            messages_df, CHANNEL, ["channel_id", "title", "subscriber_count"]
        )
        joined_df = filter_not_null(snapshots_df, "channel_id").join(
            baseline_df, "channel_id", "left"
        )
        return joined_df.select(
            "msg_offset",
            "channel_id",
            "baseline_date",
            isnull("baseline_date").alias("is_new"),
            try_subtract("subscriber_count", "old_subscribers").alias(
                "subscriber_change"
            ),
            coalesce(col("title") != col("old_title"), lit(False)).alias("renamed"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.signals.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.signals.read().drop("batch")
