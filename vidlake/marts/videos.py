"""Video marts. Windows run over deduplicated snapshots, so they hold at most one row per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    percentile_approx,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from vidlake.entities import VIDEO
from vidlake.functions.aggregates import diff_from_previous, sorted_median, sum_or_zero
from vidlake.functions.text import hashtags
from vidlake.functions.times import utc_day
from vidlake.operators.frames import filter_not_null, top_per_group
from vidlake.operators.ordering import compute_distribution_stats
from vidlake.operators.repeats import get_latest_snapshots, merge_duplicates


def _video_history_window() -> WindowSpec:
    return Window.partitionBy("video_id").orderBy(unix_date("date"))


def get_daily_views(videos: DataFrame) -> DataFrame:
    """Return the maximum ``view_count`` per ``video_id`` and ``date``, dropping null counts."""
    non_null_views = filter_not_null(videos, *VIDEO.key, "view_count")
    return non_null_views.groupBy(*VIDEO.key).agg(
        F.max("view_count").alias("view_count")
    )


def _compute_day_over_day_gains(snapshots: DataFrame) -> DataFrame:
    """Add the day-over-day ``view_gain``, dropping rows without a previous-day snapshot."""
    is_consecutive_day = (
        datediff("date", lag("date").over(_video_history_window())) == 1
    )
    gains = snapshots.withColumn(
        "view_gain",
        when(
            is_consecutive_day,
            diff_from_previous("view_count", _video_history_window()),
        ),
    )
    return filter_not_null(gains, "view_gain")


def daily_growth(videos: DataFrame) -> DataFrame:
    """Convert cumulative counts to deltas from the previous snapshot, keeping negative values."""
    gains = merge_duplicates(videos, VIDEO).select(
        "video_id",
        "date",
        "channel_id",
        "view_count",
        datediff("date", lag("date").over(_video_history_window())).alias(
            "days_elapsed"
        ),
        diff_from_previous("view_count", _video_history_window()).alias("view_gain"),
        diff_from_previous("like_count", _video_history_window()).alias("like_gain"),
        diff_from_previous("comment_count", _video_history_window()).alias(
            "comment_gain"
        ),
    )
    return gains.withColumn("views_per_day", col("view_gain") / col("days_elapsed"))


def build_title_history(videos: DataFrame) -> DataFrame:
    """Build an SCD Type 2 title history. Reverting to an earlier title starts a new version."""
    titles = filter_not_null(videos, *VIDEO.key, "title").groupBy(*VIDEO.key)
    title_changed = ~col("title").eqNullSafe(lag("title").over(_video_history_window()))
    versions = (
        titles.agg(F.max("title").alias("title"))
        .withColumn("retitled", title_changed)
        .withColumn(
            "version", count_if("retitled").over(_video_history_window()).cast("int")
        )
        .groupBy("video_id", "version", "title")
        .agg(F.min("date").alias("valid_from"), count("*").alias("snapshot_days"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("video_id").orderBy("version")
    )
    return versions.select(
        "video_id",
        "version",
        "title",
        "valid_from",
        valid_to.alias("valid_to"),
        "snapshot_days",
    )


def get_top_videos_by_engagement(videos: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each channel's top videos by likes and comments per view in their latest snapshot."""
    viewed = filter_not_null(get_latest_snapshots(videos, VIDEO), "channel_id").filter(
        col("view_count") > 0
    )
    interactions = zeroifnull("like_count").cast("double") + zeroifnull("comment_count")
    scored = viewed.withColumn("engagement", interactions / col("view_count"))
    order_by = [desc("engagement"), desc("view_count"), "video_id"]
    return top_per_group(scored, ["channel_id"], order_by, top_n).select(
        "channel_id", "rank", "video_id", "title", "view_count", "engagement"
    )


def rank_trending_videos(
    videos: DataFrame, channels: DataFrame, top_n: int = 20
) -> DataFrame:
    """Rank the top videos by daily view gain per country and date, with the previous day's rank."""
    countries = (
        filter_not_null(channels, "channel_id", "date", "country")
        .groupBy("channel_id")
        .agg(F.max(struct("date", "country"))["country"].alias("country"))
    )
    positive_gains = _compute_day_over_day_gains(
        merge_duplicates(videos, VIDEO)
    ).filter(col("view_gain") > 0)
    order_by = [desc("view_gain"), "video_id"]
    # A channel maps to one country, so only its top N videos can reach that country's top N.
    # Pre-filtering to those gives the same result and avoids join skew from large channels.
    candidates = top_per_group(positive_gains, ["date", "channel_id"], order_by, top_n)
    with_country = candidates.join(countries, "channel_id", "left").fillna(
        "unknown", "country"
    )
    ranked = top_per_group(with_country, ["date", "country"], order_by, top_n)
    rank_window = Window.partitionBy("country", "video_id").orderBy(unix_date("date"))
    previous_rank = (
        F.max("rank").over(rank_window.rangeBetween(-1, -1)).alias("previous_rank")
    )
    return ranked.select(
        "date", "country", "rank", "video_id", "view_gain", previous_rank
    )


def fill_daily_view_gaps(videos: DataFrame) -> DataFrame:
    """Fill missing days per video with both forward-filled and linearly interpolated views."""
    intervals = get_daily_views(videos).withColumns(
        {
            "days": coalesce(
                datediff(lead("date").over(_video_history_window()), "date"), lit(1)
            ),
            "next_views": coalesce(
                lead("view_count").over(_video_history_window()), "view_count"
            ),
        }
    )
    day_offset = col("step")
    view_delta = (
        (col("next_views").cast("double") - col("view_count"))
        * day_offset
        / col("days")
    )
    return intervals.withColumn(
        "step", explode(sequence(lit(0), col("days") - 1))
    ).select(
        "video_id",
        date_add("date", day_offset).alias("date"),
        (day_offset == 0).alias("observed"),
        col("view_count").alias("carried_views"),
        (col("view_count") + view_delta).alias("interpolated_views"),
    )


def compute_launch_curve(videos: DataFrame, num_days: int = 30) -> DataFrame:
    """Compute the mean and exact quartiles of view counts per channel and video age in days."""
    launch_snapshots = (
        filter_not_null(merge_duplicates(videos, VIDEO), "channel_id")
        .withColumn("age_days", datediff("date", utc_day("published_at")))
        .filter(col("age_days").between(0, num_days - 1))
    )
    quartiles = {"p25_views": 0.25, "median_views": 0.5, "p75_views": 0.75}
    curve = compute_distribution_stats(
        launch_snapshots, ["channel_id", "age_days"], "view_count", quartiles
    )
    return curve.drop("max").withColumnsRenamed(
        {"count": "snapshots", "mean": "mean_views"}
    )


def detect_view_spikes(
    videos: DataFrame, min_ratio: float = 5, min_observations: int = 4
) -> DataFrame:
    """Find days when a video's view gain is at least ``min_ratio`` times its prior 7-day median."""
    lookback_window = _video_history_window().rangeBetween(-7, -1)
    recent_gains = sort_array(
        collect_list(col("view_gain").cast("double")).over(lookback_window)
    )
    gain = col("view_gain")
    baseline = col("baseline")
    return (
        _compute_day_over_day_gains(get_daily_views(videos))
        .withColumn("recent", recent_gains)
        .filter(size("recent") >= min_observations)
        .withColumn("baseline", sorted_median(col("recent")))
        .filter((baseline > 0) & (gain >= min_ratio * baseline))
        .select("video_id", "date", gain, baseline, (gain / baseline).alias("ratio"))
    )


def compute_hashtag_performance(videos: DataFrame) -> DataFrame:
    """Aggregate videos, channels and views per hashtag, using each video's latest description."""
    tagged = get_latest_snapshots(videos, VIDEO).withColumn(
        "tag", explode(hashtags("description"))
    )
    return tagged.groupBy("tag").agg(
        count("*").alias("videos"),
        count_distinct("channel_id").alias("channels"),
        sum_or_zero("view_count").alias("total_views"),
        avg("view_count").alias("mean_views"),
    )


def estimate_view_percentiles(
    videos: DataFrame,
    percentiles: Sequence[int] = (25, 50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate daily view percentiles across all videos, within 1 / ``accuracy`` rank error.

    Each task shuffles one bounded-size sketch per date, which avoids sorting a date's videos.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    views = get_daily_views(videos).withColumn(
        "rounded", col("view_count").cast("double")
    )
    approx_values = percentile_approx("rounded", quantiles, accuracy).alias("rounded")
    estimates = (
        views.groupBy("date")
        .agg(count("*").alias("videos"), approx_values)
        .withColumn("percent", lit(list(percentiles)))
        .select("date", "videos", inline(arrays_zip("percent", "rounded")))
    )
    # Sketches store doubles, so join the few estimates per date back to the original view counts.
    matched = views.join(broadcast(estimates), ["date", "rounded"])
    return matched.groupBy("date", "percent", "videos").agg(
        F.min("view_count").alias("views")
    )
