"""Daily channel metrics for dashboards, refreshed incrementally as new loads arrive."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vidlake.concurrency import run_concurrently
from vidlake.entities import CHANNEL, COMMENT, ENTITIES, VIDEO, Entity
from vidlake.functions.aggregates import sum_or_zero
from vidlake.functions.partitions import LoadDay, loaded_on, rows_per_day
from vidlake.functions.times import utc_day
from vidlake.operators.frames import filter_not_null, union_all, semi_join_keys
from vidlake.operators.repeats import merge_duplicates
from vidlake.sources.versions import VersionedTable
from vidlake.storage import checkpoint

Lakes = Mapping[Entity, DataFrame]


def channel_days(lakes: Lakes) -> DataFrame:
    """Aggregate subscribers, videos, video views, comments and commenters per channel and date."""
    key_cols = ["channel_id", "date"]
    channels, videos, comments = (
        merge_duplicates(lakes[entity], entity) for entity in ENTITIES
    )
    dated_comments = comments.withColumn("date", utc_day("published_at"))
    facts = channels.select(*key_cols, "subscriber_count")
    for entity_facts in (
        videos.select(*key_cols, "video_id", "view_count"),
        dated_comments.groupBy(*key_cols, "author").count(),
    ):
        facts = facts.unionByName(entity_facts, allowMissingColumns=True)
    grouped = filter_not_null(facts, *key_cols).groupBy(*key_cols)
    return grouped.agg(
        F.max("subscriber_count").alias("subscriber_count"),
        F.count("video_id").alias("videos"),
        sum_or_zero("view_count").alias("video_views"),
        sum_or_zero("count").alias("comments"),
        F.count("author").alias("commenters"),
    )


def refresh_mart(lakes: Lakes, table: VersionedTable) -> DataFrame:
    """Incrementally refresh the mart from the lakes, overwriting only the dates that changed.

    Each table version records row counts per load day, so a second load into the same day is also
    detected. If rows were deleted from a lake, all dates are recomputed.
    """
    results = run_concurrently(
        table.spark, *(partial(rows_per_day, lakes[entity]) for entity in ENTITIES)
    )
    row_counts = dict(zip(ENTITIES, results))
    progress = {
        _load_day_key(entity, day): count
        for entity in ENTITIES
        for day, count in row_counts[entity].items()
    }
    current_version = table.current()
    if current_version is None:
        recomputed = checkpoint(channel_days(lakes))
        return table.replace_dates(
            recomputed, _collect_distinct_dates(recomputed), progress
        )
    if current_version.progress == progress:
        return table.read()

    existing = table.read()
    if any(
        progress.get(key, 0) < count for key, count in current_version.progress.items()
    ):
        recomputed = checkpoint(channel_days(lakes))
    else:
        changed_keys = {
            key
            for key, count in progress.items()
            if count != current_version.progress.get(key)
        }
        changed_loads = {
            entity: lakes[entity].filter(
                loaded_on(
                    day for day in days if _load_day_key(entity, day) in changed_keys
                )
            )
            for entity, days in row_counts.items()
        }
        affected_dates = _get_affected_dates(lakes, changed_loads)
        date_filter = col("date").isin(affected_dates)
        recomputed = checkpoint(
            channel_days(_filter_lakes_for_dates(lakes, affected_dates)).filter(
                date_filter
            )
        )
        existing = existing.filter(date_filter)
    changed_rows = (
        recomputed.union(existing)
        .groupBy(*recomputed.columns)
        .count()
        .filter("count = 1")
    )
    return table.replace_dates(
        recomputed, _collect_distinct_dates(changed_rows), progress
    )


def _load_day_key(entity: Entity, day: LoadDay) -> str:
    return f"{entity.name}/{day.folder}"


def _collect_distinct_dates(df: DataFrame) -> list[dt.date]:
    return sorted(
        date
        for (date,) in filter_not_null(df, "date").select("date").distinct().collect()
    )


def _get_all_comment_versions(comments: DataFrame, subset: DataFrame) -> DataFrame:
    return semi_join_keys(
        comments, filter_not_null(subset, "comment_id").select("comment_id").distinct()
    )


def _get_affected_dates(lakes: Lakes, changed_loads: Lakes) -> list[dt.date]:
    """Return the dates to recompute for the changed loads.

    A new version of a comment can change its date, so the dates of all its versions are included.
    """
    comment_versions = _get_all_comment_versions(lakes[COMMENT], changed_loads[COMMENT])
    comment_dates = comment_versions.select(utc_day("published_at").alias("date"))
    return _collect_distinct_dates(
        union_all(
            [
                comment_dates,
                changed_loads[CHANNEL].select("date"),
                changed_loads[VIDEO].select("date"),
            ]
        )
    )


def _filter_lakes_for_dates(lakes: Lakes, dates: Sequence[dt.date]) -> Lakes:
    """Filter the lakes to the rows needed to compute the metrics for ``dates``."""
    snapshots = {
        entity: lakes[entity].filter(col("date").isin(dates))
        for entity in (CHANNEL, VIDEO)
    }
    matching_comments = lakes[COMMENT].filter(utc_day("published_at").isin(dates))
    return {
        **snapshots,
        COMMENT: _get_all_comment_versions(lakes[COMMENT], matching_comments),
    }
