"""Compaction: merge the small files produced by repeated loads into fewer files per partition."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, pmod, xxhash64

from vidlake import storage
from vidlake.functions.aggregates import sum_or_zero
from vidlake.functions.partitions import PARTITION_COLUMNS, Day, loaded_between
from vidlake.sources.lake import Lake

TARGET_FILE_BYTES = 256 * 2**20


class CompactionError(RuntimeError):
    """The compacted files failed row count validation. No partitions were replaced."""


def get_partition_stats(lake: Lake, days: tuple[Day, Day] | None = None) -> DataFrame:
    """Return ``rows``, ``files`` and ``bytes`` per partition, without reading any data columns."""
    df = _read(lake, days)
    file_stats = df.groupBy(
        *PARTITION_COLUMNS, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return file_stats.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("count").alias("rows"),
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )


def compact(
    lake: Lake,
    into: str | None = None,
    days: tuple[Day, Day] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact all partitions, or an inclusive range of days, in place or ``into`` another folder.

    New files are staged and swapped in only after every partition's row count has been validated.
    Replaced folders are moved to ``_replaced``, not deleted. If a run is interrupted during a
    partition swap, the next run completes that swap first. Concurrent writes to these partitions
    are not allowed. Subsequent loads are unaffected.

    Returns the result of :func:`get_partition_stats` before compaction.
    """
    target = replace(lake, path=into or lake.path)
    staging = target.begin_rewrite()
    stats_before = storage.checkpoint(get_partition_stats(lake, days))
    if partition_stats := stats_before.collect():
        df = _read(lake, days)
        _one_task_per_file(df, partition_stats, file_bytes).write.parquet(
            staging.path, partitionBy=PARTITION_COLUMNS
        )
        if mismatches := _row_counts(partition_stats) ^ _row_counts(
            get_partition_stats(staging).collect()
        ):
            raise CompactionError(
                f"row counts differ in {staging.path}: {sorted(mismatches)}"
            )
        target.exchange_days(staging, partition_stats)
    return stats_before


def compute_comment_checksums(lake: Lake, before: DataFrame) -> DataFrame:
    """Compute per-partition checksums of a compacted comment lake, which compaction must preserve.

    ``before`` is the result of :func:`compact`. The file counts show the reduction achieved.
    """
    checksums = (
        lake.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("comment_id").alias("distinct_comments"),
            sum_or_zero("like_count").alias("like_total"),
        )
    )
    for name, stats in (
        ("files_before", before),
        ("files_after", get_partition_stats(lake)),
    ):
        checksums = checksums.join(
            stats.select(*PARTITION_COLUMNS, col("files").alias(name)),
            list(PARTITION_COLUMNS),
        )
    return checksums


def _read(lake: Lake, days: tuple[Day, Day] | None) -> DataFrame:
    return lake.read().filter(loaded_between(*days)) if days else lake.read()


def _row_counts(partition_stats: list[Row]) -> set[tuple[int, ...]]:
    return {
        (stats.year, stats.month, stats.day, stats.rows) for stats in partition_stats
    }


def _one_task_per_file(
    rows: DataFrame, partition_stats: list[Row], file_bytes: int
) -> DataFrame:
    """Repartition each day into one task per target-size file, capped at its current file count."""
    task_ranges, num_tasks = [], 0
    for stats in partition_stats:
        num_files = min(stats.files, math.ceil(stats.bytes / file_bytes))
        task_ranges.append(
            f"({stats.year}, {stats.month}, {stats.day}, {num_tasks}, {num_files})"
        )
        num_tasks += num_files
    task_ranges_df = rows.sparkSession.sql(f"VALUES {', '.join(task_ranges)}")
    task_ranges_df = task_ranges_df.toDF(*PARTITION_COLUMNS, "first", "wanted")
    # Hashing the source position spreads duplicate rows evenly and is stable across task retries.
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index").alias(
        "origin"
    )
    partition_id = (col("first") + pmod("origin", "wanted")).cast("int")
    joined = rows.select("*", position_hash).join(
        broadcast(task_ranges_df), list(PARTITION_COLUMNS)
    )
    return joined.repartitionById(num_tasks, partition_id).select(*rows.columns)
