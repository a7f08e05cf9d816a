"""Data quality audits of the lakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    inline,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    lower,
    max_by,
    min_by,
    row_number,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from vidlake.entities import CHANNEL, COMMENT, VIDEO, Entity
from vidlake.functions.aggregates import fingerprint, sum_or_zero
from vidlake.functions.partitions import PARTITION_COLUMNS, load_date
from vidlake.functions.times import utc_day
from vidlake.operators.frames import (
    filter_not_null,
    with_column_evaluated_once,
    semi_join_keys,
)
from vidlake.operators.repeats import get_latest_snapshots, merge_duplicates


def row_counts(rows: DataFrame, entity: Entity) -> DataFrame:
    """Count rows per load day and add a grand total with a null day, even for an empty lake."""
    daily_df = rows.groupBy(*PARTITION_COLUMNS).agg(count("*").alias("row_count"))
    total_df = daily_df.agg(sum_or_zero("row_count").alias("row_count"))
    counts_df = daily_df.unionByName(total_df, allowMissingColumns=True)
    return counts_df.select(lit(entity.name).alias("entity"), "*")


def summarize_channel_history(rows: DataFrame, entity: Entity) -> DataFrame:
    """Summarize row counts, date range and completeness per channel, including null channel IDs."""
    event_day = col("date") if entity.is_snapshot else utc_day("published_at")
    by_channel = rows.groupBy(lit(entity.name).alias("entity"), "channel_id")
    return by_channel.agg(
        count("*").alias("row_count"),
        count_distinct(*PARTITION_COLUMNS).alias("load_days"),
        F.sum(sum(isnull(name).cast("int") for name in entity.columns)).alias(
            "null_values"
        ),
        F.min(event_day).alias("first_day"),
        F.max(event_day).alias("last_day"),
        F.max(array_max(array(*entity.counters))).alias("largest_counter"),
    )


def repeated_keys(rows: DataFrame, entity: Entity) -> DataFrame:
    """Find duplicate keys. A ``version_count`` of 1 indicates harmless exact duplicates."""
    key_counts_df = filter_not_null(rows, *entity.key).groupBy(*entity.key).count()
    duplicate_keys_df = key_counts_df.filter(col("count") > 1).select(*entity.key)
    content_hash = fingerprint(
        [name for name in entity.columns if name not in entity.key]
    )
    key_stats_df = (
        semi_join_keys(
            with_column_evaluated_once(rows, "content", content_hash), duplicate_keys_df
        )
        .groupBy(*entity.key)
        .agg(
            count("*").alias("row_count"),
            count_distinct("content").alias("version_count"),
            count_distinct(*PARTITION_COLUMNS).alias("load_days"),
        )
    )
    return key_stats_df.select(
        lit(entity.name).alias("entity"),
        col(entity.id_column).alias("entity_id"),
        (col("date") if entity.is_snapshot else lit(None).cast("date")).alias("date"),
        "row_count",
        "version_count",
        "load_days",
    )


def arrival_lags(rows: DataFrame, entity: Entity) -> DataFrame:
    """Compute the distribution of event-to-load lag, in days, for each load day."""
    event_day = col("date") if entity.is_snapshot else utc_day("published_at")
    lags_df = (
        rows.groupBy(*PARTITION_COLUMNS, event_day.alias("event_day"))
        .count()
        .groupBy(
            *PARTITION_COLUMNS, datediff(load_date(), "event_day").alias("lag_days")
        )
        .agg(F.sum("count").alias("row_count"))
    )
    share = col("row_count") / F.sum("row_count").over(
        Window.partitionBy(*PARTITION_COLUMNS)
    )
    return lags_df.select(lit(entity.name).alias("entity"), "*", share.alias("share"))


def find_snapshot_gaps(snapshots: DataFrame, entity: Entity) -> DataFrame:
    """Find missing date ranges between consecutive snapshots."""
    next_date = lead("date").over(Window.partitionBy(entity.id_column).orderBy("date"))
    snapshot_keys_df = (
        filter_not_null(snapshots, *entity.key).select(*entity.key).distinct()
    )
    gaps_df = snapshot_keys_df.select(
        entity.id_column,
        date_add("date", 1).alias("gap_start"),
        date_sub(next_date, 1).alias("gap_end"),
        (datediff(next_date, "date") - 1).alias("missing_days"),
    )
    return gaps_df.filter(col("missing_days") > 0)


def vanished_videos(videos: DataFrame) -> DataFrame:
    """Find videos that stopped appearing while their channel was still being collected."""
    later_runs = (
        row_number().over(Window.partitionBy("channel_id").orderBy(desc("date"))) - 1
    )
    runs_df = (
        filter_not_null(merge_duplicates(videos, VIDEO), "channel_id")
        .select("channel_id", "date")
        .distinct()
        .withColumn("missed_runs", later_runs.cast("bigint"))
        .filter(col("missed_runs") > 0)
    )
    last_seen = col("date").alias("last_seen")
    disappeared_df = get_latest_snapshots(videos, VIDEO).join(
        runs_df, ["channel_id", "date"]
    )
    return disappeared_df.select(
        "video_id", "channel_id", "title", last_seen, "view_count", "missed_runs"
    )


def orphan_comments(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Count comments per video that has no snapshot. Joined reports would drop these comments."""
    comment_stats_df = (
        filter_not_null(merge_duplicates(comments, COMMENT), "video_id")
        .groupBy("video_id")
        .agg(
            count("*").alias("comments"),
            F.min("published_at").alias("first_published_at"),
            F.max("published_at").alias("last_published_at"),
        )
    )
    return comment_stats_df.join(
        videos.select("video_id").distinct(), "video_id", "anti"
    )


def reconcile_channel_totals(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Reconcile each channel's reported totals with the video snapshots collected for that day."""
    reported_df = merge_duplicates(channels, CHANNEL).select(
        *CHANNEL.key, "video_count", "view_count"
    )
    collected_df = (
        filter_not_null(merge_duplicates(videos, VIDEO), "channel_id")
        .groupBy(*CHANNEL.key)
        .agg(count("*").alias("videos"), F.sum("view_count").alias("views"))
    )
    expected = col("video_count")
    actual = zeroifnull("videos")
    status = (
        when(expected.isNull(), "no_report")
        .when(actual < expected, "missing_videos")
        .when(actual > expected, "extra_videos")
        .otherwise("complete")
    )
    return reported_df.join(collected_df, list(CHANNEL.key), "full").select(
        *CHANNEL.key,
        expected.alias("reported_videos"),
        actual.alias("collected_videos"),
        col("view_count").alias("reported_views"),
        zeroifnull("views").alias("collected_views"),
        status.alias("status"),
    )


def compute_capture_coverage(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute the ratio of captured comments to growth in each video's reported comment count.

    The reported count includes replies, which are not collected, so full capture is below 1.
    """
    date_ranges_df = (
        filter_not_null(merge_duplicates(videos, VIDEO), "comment_count")
        .groupBy("video_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            try_subtract(
                max_by("comment_count", "date"), min_by("comment_count", "date")
            ).alias("reported_gain"),
        )
        .filter(col("first_date") < col("last_date"))
    )
    comment_date = utc_day("published_at").alias("comment_date")
    daily_counts_df = (
        merge_duplicates(comments, COMMENT).groupBy("video_id", comment_date).count()
    )
    in_range = col("comment_date").between(date_add("first_date", 1), col("last_date"))
    captured_df = (
        date_ranges_df.join(daily_counts_df, "video_id", "left")
        .groupBy(*date_ranges_df.columns)
        .agg(sum_or_zero(when(in_range, col("count"))).alias("captured"))
    )
    gain = col("reported_gain")
    return captured_df.withColumn("coverage", when(gain > 0, col("captured") / gain))


def find_counter_decreases(snapshots: DataFrame, entity: Entity) -> DataFrame:
    """Find snapshots in which a cumulative counter is below its previous non-null value.

    A drop to 0 most likely means the owner hid the counter, since hidden counters are stored as 0.
    Any other decrease is a platform correction. Both show up as negative gains in growth reports.
    """
    preceding_window = Window.partitionBy(entity.id_column).orderBy("date")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    counter_structs = [
        struct(
            lit(name).alias("counter"),
            last(name, ignorenulls=True).over(preceding_window).alias("previous_value"),
            col(name).alias("value"),
        )
        for name in entity.counters
    ]
    return (
        merge_duplicates(snapshots, entity)
        .withColumn("readings", array(*counter_structs))
        .select(
            lit(entity.name).alias("entity"),
            col(entity.id_column).alias("entity_id"),
            "date",
            inline("readings"),
        )
        .filter(col("value") < col("previous_value"))
        .withColumn("cause", when(col("value") == 0, "hidden").otherwise("corrected"))
    )


def compute_tracking_coverage(tracked: DataFrame, channels: DataFrame) -> DataFrame:
    """Compare the manually maintained channel list with the channels that have snapshots.

    A listed ID without snapshots is ``mistyped`` if a collected ID differs from it only in case;
    ``probably_meant`` then holds the collected ID.
    """
    listed_df = tracked.groupBy("channel_id").agg(count("*").alias("times_listed"))
    collected_df = (
        filter_not_null(channels, *CHANNEL.key)
        .groupBy("channel_id")
        .agg(
            count_distinct("date").alias("snapshot_days"),
            F.max("date").alias("last_snapshot"),
        )
    )
    id_lookup = collected_df.groupBy(lower("channel_id").alias("folded"))
    id_lookup = id_lookup.agg(F.min("channel_id").alias("spelling"))
    suggested_id = when(isnull("snapshot_days"), col("spelling"))
    status = (
        when(isnull("times_listed"), "not_listed")
        .when(isnotnull("snapshot_days"), "collected")
        .when(suggested_id.isNotNull(), "mistyped")
        .otherwise("never_collected")
    )
    return (
        listed_df.join(collected_df, "channel_id", "full")
        .join(id_lookup, lower("channel_id") == col("folded"), "left")
        .select(
            "channel_id",
            status.alias("status"),
            zeroifnull("times_listed").alias("times_listed"),
            zeroifnull("snapshot_days").alias("snapshot_days"),
            "last_snapshot",
            suggested_id.alias("probably_meant"),
        )
    )
