"""SQL access to the three entity tables, for analysts and dashboards."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from vidlake.entities import ENTITIES, Entity
from vidlake.operators.repeats import merge_duplicates
from vidlake.sources.warehouse import Warehouse

# Video, view and like totals per channel on a snapshot date.
CHANNEL_TOTALS = """
SELECT channel_id, title, country, videos, total_views, total_likes
FROM (
    SELECT
        channel_id,
        count(*) AS videos,
        coalesce(sum(view_count), 0) AS total_views,
        coalesce(sum(like_count), 0) AS total_likes
    FROM merged_videos
    WHERE date = :snapshot_date AND channel_id IS NOT NULL
    GROUP BY channel_id
)
LEFT JOIN (
    SELECT channel_id, title, country FROM merged_channels WHERE date = :snapshot_date
) USING (channel_id)
"""

# Videos with at least :min_comments comments in a period, joined to the video and channel
# snapshots from the end of that period (:snapshot_date).
DISCUSSED_VIDEOS = """
SELECT
    video_id,
    video.title AS video_title,
    channel.title AS channel_title,
    video.view_count,
    comments,
    authors
FROM (
    SELECT video_id, count(*) AS comments, count(DISTINCT author) AS authors
    FROM merged_comments
    WHERE published_at >= :since AND published_at < :until AND video_id IS NOT NULL
    GROUP BY video_id
    HAVING count(*) >= :min_comments
)
LEFT JOIN (SELECT * FROM merged_videos WHERE date = :snapshot_date) AS video USING (video_id)
LEFT JOIN (SELECT * FROM merged_channels WHERE date = :snapshot_date) AS channel USING (channel_id)
"""


def register_tables(tables: Mapping[Entity, DataFrame]) -> None:
    """Register entity DataFrames as the temp views ``channels``, ``videos`` and ``comments``.

    These views contain duplicates, which sums would double-count. ``merged_channels``,
    ``merged_videos`` and ``merged_comments`` expose the same data deduplicated by key.
    """
    for entity, df in tables.items():
        df.createOrReplaceTempView(f"{entity.name}s")
        merge_duplicates(df, entity).createOrReplaceTempView(f"merged_{entity.name}s")


def register_warehouse(warehouse: Warehouse) -> None:
    """Register a warehouse's entity tables (raw and merged) and versioned tables as temp views."""
    register_tables({entity: warehouse.read_entity(entity) for entity in ENTITIES})
    for table in warehouse.versioned_tables():
        warehouse.read(table).createOrReplaceTempView(table)


def run_query(
    spark: SparkSession, sql: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a query with ``:name`` parameters. Use ``IDENTIFIER(:name)`` for table or column names.

    Values are bound after parsing, so they cannot inject SQL. The statement is wrapped in a
    subquery, so any statement that would modify data fails with a syntax error.
    """
    query = sql.strip().removesuffix(";")
    return spark.sql(f"SELECT * FROM (\n{query}\n)", args=dict(parameters or {}))
