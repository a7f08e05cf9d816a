"""Forecasting a video's total views.

View growth decays mostly as a function of video age. The forecast therefore multiplies a video's
current growth rate, in views per day, by the fraction of their growth rate that videos of similar
age retained over the same horizon. Both are medians, so they are robust to spikes and corrected
totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    datediff,
    floor,
    greatest,
    lag,
    least,
    lit,
    log2,
    median,
    size,
    sort_array,
    try_subtract,
    unix_date,
)

from vidlake.entities import VIDEO
from vidlake.functions.aggregates import diff_from_previous, sorted_median
from vidlake.functions.times import utc_day
from vidlake.marts.videos import get_daily_views
from vidlake.operators.frames import filter_not_null
from vidlake.operators.repeats import merge_duplicates

GROWTH_RATE_WINDOW_DAYS = 5
AGE_BUCKETS_PER_DOUBLING = 2
MAX_GROWTH_RATIO = 5


def forecast_views(videos: DataFrame, cutoff: dt.date, horizon: int) -> DataFrame:
    """Return ``predicted_views`` ``horizon`` days ahead for videos with a view count on ``cutoff``.

    No snapshot after the cutoff is read.
    """
    snapshots = merge_duplicates(
        filter_not_null(videos, "view_count").filter(col("date") <= cutoff), VIDEO
    )
    window = Window.partitionBy("video_id").orderBy(unix_date("date"))
    upload_date = coalesce(
        utc_day(F.max("published_at").over(window)), F.min("date").over(window)
    )
    days_online = greatest(datediff("date", upload_date) + 1, lit(1))
    daily_gain = diff_from_previous("view_count", window) / datediff(
        "date", lag("date").over(window)
    )
    recent_gains = collect_list("daily_gain").over(
        window.rangeBetween(1 - GROWTH_RATE_WINDOW_DAYS, 0)
    )
    views_at_horizon = F.max("view_count").over(window.rangeBetween(horizon, horizon))
    features = (
        snapshots.withColumns({"days_online": days_online, "daily_gain": daily_gain})
        .withColumn("recent", sort_array(recent_gains))
        .withColumn("gain_ahead", try_subtract(views_at_horizon, "view_count"))
        .withColumns(
            {
                "age_class": floor(log2("days_online") * AGE_BUCKETS_PER_DOUBLING),
                "has_history": size("recent") > 0,
                "pace": coalesce(
                    sorted_median(col("recent")), col("view_count") / col("days_online")
                ),
            }
        )
    )
    # Quantize the ratio so an exact median needs only one count per value and is deterministic.
    growth_ratio = col("gain_ahead") / (col("pace") * horizon)
    quantized_ratio = F.round(
        least(greatest(growth_ratio, lit(0)), lit(MAX_GROWTH_RATIO)), 3
    )
    # Age buckets are logarithmic, so this has at most about a hundred rows.
    decay_factors = (
        filter_not_null(features, "gain_ahead")
        .filter(col("pace") > 0)
        .groupBy("age_class", "has_history")
        .agg(median(quantized_ratio).alias("kept"))
    )
    predicted_gain = greatest("pace", lit(0)) * horizon * coalesce("kept", lit(1))
    return (
        features.filter(col("date") == cutoff)
        .join(broadcast(decay_factors), ["age_class", "has_history"], "left")
        .select(
            "video_id",
            col("view_count").alias("cutoff_views"),
            (col("view_count") + predicted_gain).alias("predicted_views"),
        )
    )


def backtest(videos: DataFrame, cutoff: dt.date, horizon: int) -> DataFrame:
    """Join the forecast to the ``actual_views`` on its target date, where available."""
    target_views = get_daily_views(videos).filter(
        col("date") == cutoff + dt.timedelta(days=horizon)
    )
    actuals = target_views.select("video_id", col("view_count").alias("actual_views"))
    return forecast_views(videos, cutoff, horizon).join(actuals, "video_id", "left")
