"""Purge: take the channels that are no longer tracked out of the lakes and the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from vidlake import storage
from vidlake.concurrency import run_concurrently
from vidlake.entities import VIDEO, Entity
from vidlake.functions.partitions import PARTITION_COLUMNS, list_load_days, loaded_on
from vidlake.operators.frames import (
    BROADCAST_ROWS,
    broadcast_if_small,
    filter_not_null,
    union_all,
)
from vidlake.plans.promote import get_promotion_log
from vidlake.sources.lake import Lake
from vidlake.sources.notes import MetadataLog
from vidlake.sources.warehouse import Warehouse


def purge_untracked(
    channels: DataFrame, lakes: Mapping[Entity, Lake], warehouse: Warehouse
) -> DataFrame:
    """Rewrite partitions that contain untracked channels and return a summary for every load day.

    A row with a null channel is deleted if the video lake maps its video only to untracked channels.
    An empty channel list deletes nothing. Concurrent writes are not allowed. Rerun if interrupted.

    Old files are moved to the lake's ``_replaced`` folder, which readers ignore. If the rows must
    also be physically deleted, expire that folder.
    """
    staging_lakes = {entity: lake.begin_rewrite() for entity, lake in lakes.items()}
    tracked = storage.checkpoint(
        filter_not_null(channels, "channel_id").select("channel_id").distinct()
    )
    tracked_count = tracked.count()
    tracked = broadcast_if_small(
        tracked.withColumn("tracked", lit(True)), tracked_count
    )
    purge_log = MetadataLog(warehouse.spark, f"{lakes[VIDEO].path}/_purges")
    owners_by_video = (
        _get_video_owners(lakes[VIDEO], purge_log)
        .join(tracked, "channel_id", "left")
        .groupBy("video_id")
    )
    untracked_videos = owners_by_video.agg(
        (count("tracked") == 0).alias("disowned")
    ).filter("disowned")
    untracked_videos = storage.checkpoint(untracked_videos)
    untracked_video_count = untracked_videos.count()
    untracked_videos = broadcast_if_small(untracked_videos, untracked_video_count)
    # Broadcast joins preserve the partitioning by day, so each task writes back the rows it read.
    by_day = max(tracked_count, untracked_video_count) <= BROADCAST_ROWS

    def mark_for_deletion(df: DataFrame) -> DataFrame:
        should_delete = isnotnull("channel_id") & isnull("tracked")
        if "video_id" in df.columns:
            df = df.join(untracked_videos, "video_id", "left")
            should_delete |= isnull("channel_id") & isnotnull("disowned")
        joined = df.join(tracked, "channel_id", "left")
        return joined.withColumn("goes", should_delete & lit(tracked_count > 0))

    purge = partial(
        _purge_lake, warehouse=warehouse, marked=mark_for_deletion, by_day=by_day
    )
    jobs = (partial(purge, lakes[entity], staging_lakes[entity]) for entity in lakes)
    summaries = run_concurrently(warehouse.spark, *jobs)
    purge_log.add(None)
    return union_all(summaries)


def _get_video_owners(video_lake: Lake, purge_log: MetadataLog) -> DataFrame:
    """Snapshot the video-to-channel mapping, including pairs deleted by an interrupted purge."""
    spark = video_lake.spark
    owners = filter_not_null(video_lake.read(), "channel_id", "video_id").select(
        "video_id", "channel_id"
    )
    if previous_snapshot := purge_log.latest():
        owners = owners.union(
            spark.read.schema(owners.schema).parquet(
                f"{purge_log.path}/{previous_snapshot}"
            )
        )
    snapshot_name = storage.unique_name()
    owners.distinct().write.parquet(f"{purge_log.path}/{snapshot_name}")
    purge_log.add(snapshot_name)
    return spark.read.schema(owners.schema).parquet(f"{purge_log.path}/{snapshot_name}")


def _purge_lake(
    lake: Lake,
    rewritten: Lake,
    warehouse: Warehouse,
    marked: Callable[[DataFrame], DataFrame],
    by_day: bool,
) -> DataFrame:
    entity = lake.entity
    should_retain = ~col("goes")
    deletion_counts = (
        marked(lake.read())
        .groupBy(*PARTITION_COLUMNS)
        .agg(count_if("goes").alias("rows_deleted"))
    )
    summary = storage.checkpoint(deletion_counts)
    if days := list_load_days(summary.filter("rows_deleted > 0")):
        retained_df = (
            marked(lake.read_days(days))
            .filter(should_retain)
            .select(*entity.columns, *PARTITION_COLUMNS)
        )
        if not by_day:
            retained_df = retained_df.hint("rebalance", *PARTITION_COLUMNS)
        retained_df.write.parquet(rewritten.path, partitionBy=PARTITION_COLUMNS)
        # Invalidate the logged row counts, which can no longer be used to detect new rows.
        for day in days:
            get_promotion_log(warehouse, entity, day).add(None)
        lake.exchange_days(rewritten, days)

    table = marked(warehouse.read_entity(entity))
    if days := list_load_days(table.filter("goes")):
        retained_df = table.filter(loaded_on(days) & should_retain).select(
            *entity.columns, *PARTITION_COLUMNS
        )
        warehouse.replace_days(entity, retained_df, days, by_day)

    channel_count = count_distinct("channel_id").alias("channels_left")
    lake_stats = (
        lake.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(count("*").alias("lake_rows"), channel_count)
    )
    table_by_day = warehouse.read_entity(entity).groupBy(*PARTITION_COLUMNS)
    for stats in (lake_stats, table_by_day.agg(count("*").alias("table_rows"))):
        summary = summary.join(stats, list(PARTITION_COLUMNS), "left")
    count_columns = ["rows_deleted", "lake_rows", "table_rows", "channels_left"]
    return summary.fillna(0).select(
        lit(entity.name).alias("entity"), *PARTITION_COLUMNS, *count_columns
    )
