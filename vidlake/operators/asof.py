"""As-of join of events to the daily snapshot that was current when they happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnull, last, struct

from vidlake.operators.frames import filter_not_null


def join_as_of(
    events: DataFrame, snapshots: DataFrame, key: str, event_day: Column
) -> DataFrame:
    """Join each event to its key's latest snapshot dated on or before ``event_day``.

    ``snapshots`` has one row per ``key`` and ``date``. Events without such a snapshot get nulls.

    The window runs over distinct event days rather than events, so each key's partition is bounded
    by the date range. The events themselves only go through an equi-join on key and day, where
    adaptive query execution splits skewed partitions further.
    """
    value_cols = [name for name in snapshots.columns if name != key]
    dated_events = events.withColumn("_day", event_day)
    lookup_keys = (
        filter_not_null(dated_events, key, "_day").select(key, "_day").distinct()
    )
    snapshot_structs = snapshots.select(
        key, col("date").alias("_day"), struct(*value_cols).alias("_offer")
    )
    window = (
        Window.partitionBy(key)
        .orderBy("_day", isnull("_offer"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_lookup = (
        snapshot_structs.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("_snapshot", last("_offer", ignorenulls=True).over(window))
        .filter(isnull("_offer"))
    )
    return dated_events.join(as_of_lookup, [key, "_day"], "left").select(
        *events.columns, "_snapshot.*"
    )
