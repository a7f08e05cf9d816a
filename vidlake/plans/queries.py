"""Entry points that run the collection jobs on a data folder and return their output.

They read ``data_dir`` and write to new scratch locations, so they are safe for testing a job on
real data. The CLI runs the same jobs against persistent locations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vidlake.concurrency import run_concurrently
from vidlake.entities import CHANNEL, COMMENT, ENTITIES, VIDEO, Entity
from vidlake.operators import messages, uploads
from vidlake.operators.frames import union_all
from vidlake.plans import upsert
from vidlake.plans.daily import Route, catch_up, run_daily_jobs
from vidlake.plans.extract import extract, build_extraction
from vidlake.plans.load import QUARANTINE_SCHEMA, load, replay
from vidlake.plans.promote import backfill_comments, promote
from vidlake.sources import endpoints
from vidlake.sources.folder import DataFolder, create_scratch_data_folder
from vidlake.sources.warehouse import create_scratch_warehouse

LOAD_DATE = dt.date(2024, 1, 10)
PROMOTION_DATES = (dt.date(2024, 1, 5), dt.date(2024, 1, 6))


def channel_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for each day of archived responses and return the channel table."""
    return _run_daily_jobs(spark, data_dir, CHANNEL)


def video_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for each day of archived responses and return the video table."""
    return _run_daily_jobs(spark, data_dir, VIDEO)


def comment_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for each day of archived responses and return the comment table."""
    return _run_daily_jobs(spark, data_dir, COMMENT)


def extract_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish records from all archived channel responses and return the parsed messages."""
    return _extract_all(spark, data_dir, CHANNEL)


def extract_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish records from all archived video responses and return the parsed messages."""
    return _extract_all(spark, data_dir, VIDEO)


def extract_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each video's leading consecutive run-date comments and return the parsed messages."""
    return _extract_all(spark, data_dir, COMMENT)


def load_channels(
    spark: SparkSession, data_dir: str, run_date: dt.date = LOAD_DATE
) -> DataFrame:
    """Load the channel topic's full backlog in one run and return the lake contents."""
    return _load_backlog(spark, data_dir, CHANNEL, run_date)


def load_videos(
    spark: SparkSession, data_dir: str, run_date: dt.date = LOAD_DATE
) -> DataFrame:
    """Load the video topic's full backlog in one run and return the lake contents."""
    return _load_backlog(spark, data_dir, VIDEO, run_date)


def load_comments(
    spark: SparkSession, data_dir: str, run_date: dt.date = LOAD_DATE
) -> DataFrame:
    """Load the comment topic's full backlog in one run and return the lake contents."""
    return _load_backlog(spark, data_dir, COMMENT, run_date)


def promote_channels(
    spark: SparkSession, data_dir: str, run_dates: Sequence[dt.date] = PROMOTION_DATES
) -> DataFrame:
    """Promote the partitions for ``run_dates`` and return the channel table."""
    return _promote_days(spark, data_dir, CHANNEL, run_dates)


def promote_videos(
    spark: SparkSession, data_dir: str, run_dates: Sequence[dt.date] = PROMOTION_DATES
) -> DataFrame:
    """Promote the partitions for ``run_dates`` and return the video table."""
    return _promote_days(spark, data_dir, VIDEO, run_dates)


def promote_comments(
    spark: SparkSession, data_dir: str, run_dates: Sequence[dt.date] = PROMOTION_DATES
) -> DataFrame:
    """Promote the partitions for ``run_dates`` and return the comment table."""
    return _promote_days(spark, data_dir, COMMENT, run_dates)


def load_and_promote_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """What reached the warehouse, per entity and day, after catching up on all three topics."""
    source = DataFolder(spark, data_dir)
    target = create_scratch_data_folder(spark)
    warehouse = create_scratch_warehouse(spark)
    pipelines = [
        Route(source.topic(entity), target.lake(entity), warehouse)
        for entity in ENTITIES
    ]
    return catch_up(pipelines, retry_pause=0)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three topics with validation and return the quarantined messages with reasons."""
    source = DataFolder(spark, data_dir)
    target = create_scratch_data_folder(spark)

    def load_and_read_quarantine(entity: Entity) -> DataFrame:
        load(
            source.topic(entity),
            target.lake(entity),
            quarantine=target.quarantine(entity),
        )
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(target.quarantine(entity))

    jobs = (partial(load_and_read_quarantine, entity) for entity in ENTITIES)
    return union_all(run_concurrently(spark, *jobs)).drop("value")


def replay_videos_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the video lake into a topic and return its messages with selected decoded fields."""
    topic = create_scratch_data_folder(spark).topic(VIDEO)
    replay(DataFolder(spark, data_dir).lake(VIDEO), topic, delivery="replay")
    columns = ["video_id", "date", "view_count"]
    replayed = topic.read().withColumn("text", messages.message_text())
    return messages.decode(replayed, VIDEO, columns).select(
        *columns, col("text").alias("value")
    )


def backfill_previous_day_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full day before each run and return the comment table."""
    responses = DataFolder(spark, data_dir).responses()
    warehouse = create_scratch_warehouse(spark)
    backfill_comments(
        responses, create_scratch_data_folder(spark).lake(COMMENT), warehouse
    )
    return warehouse.read_entity(COMMENT)


def upsert_current_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's latest snapshot after upserting the topic onto lake data day by day."""
    source = DataFolder(spark, data_dir)
    return upsert.refresh_videos(
        source.lake(VIDEO), source.topic(VIDEO), create_scratch_warehouse(spark)
    )


def upsert_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's latest version and changes after upserting the topic onto lake data."""
    source = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    table = upsert.refresh_comments(
        source.lake(COMMENT), source.topic(COMMENT), warehouse
    )
    return table.drop("msg_offset")


def list_channel_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video ids on each tracked channel's uploads playlist, in page and item order."""
    source = DataFolder(spark, data_dir)
    read_attempts = source.responses().attempts
    playlists = uploads.extract_uploads_playlists(
        read_attempts(endpoints.CHANNELS), source.tracked_channels()
    )
    return uploads.extract_playlist_items(read_attempts(endpoints.PLAYLISTS), playlists)


def batch_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each playlist's video ids into batches for video detail requests."""
    return uploads.build_id_batches(
        DataFolder(spark, data_dir).responses().attempts(endpoints.PLAYLISTS)
    )


def _run_daily_jobs(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    source = DataFolder(spark, data_dir)
    target = create_scratch_data_folder(spark)
    pipeline = Route(
        target.topic(entity), target.lake(entity), create_scratch_warehouse(spark)
    )
    channels = source.tracked_channels()
    responses = source.responses()
    run_dates = responses.run_dates(endpoints.CHANNELS)
    reports_dir = target.failure_reports(entity)
    run_daily_jobs(channels, run_dates, responses, pipeline, reports_dir, retry_pause=0)
    return pipeline.warehouse.read_entity(entity)


def _extract_all(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    responses = DataFolder(spark, data_dir).responses()
    target = create_scratch_data_folder(spark)
    topic = target.topic(entity)
    extraction = build_extraction(entity, responses)
    extract(entity, extraction, topic, target.failure_reports(entity), delivery="all")
    return messages.with_fields(topic.read(), entity.columns).select("fields.*")


def _load_backlog(
    spark: SparkSession, data_dir: str, entity: Entity, run_date: dt.date
) -> DataFrame:
    lake = create_scratch_data_folder(spark).lake(entity)
    load(DataFolder(spark, data_dir).topic(entity), lake, run_date)
    return lake.read()


def _promote_days(
    spark: SparkSession, data_dir: str, entity: Entity, run_dates: Sequence[dt.date]
) -> DataFrame:
    lake = DataFolder(spark, data_dir).lake(entity)
    warehouse = create_scratch_warehouse(spark)
    for run_date in run_dates:
        promote(lake, warehouse, run_date)
    return warehouse.read_entity(entity)
