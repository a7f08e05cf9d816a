"""Entry points that process the backlog in a data folder's topics and return a view's result.

Calling a function again with the same ``folder`` resumes from its checkpoint. If ``folder`` is
omitted, the query starts from the first message in a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidlake.entities import CHANNEL, COMMENT, VIDEO, Entity
from vidlake.sources.folder import DataFolder, read_lake
from vidlake.storage import scratch_folder
from vidlake.streaming.comments import HourlyComments, MostDiscussed, UniqueComments
from vidlake.streaming.pairs import CommentsWithVideo
from vidlake.streaming.sessions import CommenterSessions
from vidlake.streaming.snapshots import ChannelChanges, ViewGains


def stream_unique_comments(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Deduplicate comments, keeping the first delivery of each."""
    view = UniqueComments(spark, folder or scratch_folder(spark))
    return view.catch_up(_messages(spark, data_dir, COMMENT))


def stream_hourly_comments(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return hourly comment counts per channel, including late-arriving messages."""
    view = HourlyComments(spark, folder or scratch_folder(spark))
    return view.catch_up(_messages(spark, data_dir, COMMENT))


def stream_most_discussed(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return the five most commented videos per one-hour window, sliding every 15 minutes."""
    view = MostDiscussed(spark, folder or scratch_folder(spark))
    return view.catch_up(_messages(spark, data_dir, COMMENT))


def stream_commenter_sessions(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Sessionize each author's comments across videos."""
    view = CommenterSessions(spark, folder or scratch_folder(spark))
    return view.catch_up(_messages(spark, data_dir, COMMENT))


def stream_view_gains(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Compute each video's view count gain as newer snapshots arrive."""
    view = ViewGains(spark, folder or scratch_folder(spark))
    return view.catch_up(_messages(spark, data_dir, VIDEO))


def stream_comments_with_video(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Join each comment to its video's snapshot from the same day."""
    view = CommentsWithVideo(spark, folder or scratch_folder(spark))
    return view.catch_up(
        _messages(spark, data_dir, COMMENT), _messages(spark, data_dir, VIDEO)
    )


def stream_channel_changes(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Detect new channels, renames and subscriber changes relative to the snapshots in the lake."""
    view = ChannelChanges(spark, folder or scratch_folder(spark))
    view.set_baseline(read_lake(spark, data_dir, CHANNEL))
    return view.catch_up(_messages(spark, data_dir, CHANNEL))


def _messages(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return DataFolder(spark, data_dir).topic(entity).stream()
