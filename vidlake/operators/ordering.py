"""Running aggregates, lagged values and exact quantiles within groups of any size.

A window sorts each group in a single task. These operators first range-partition large groups into
slices, run the window within each slice, and carry one summary row per slice across the boundaries.
Group columns must not be null. The sort order is ascending with nulls first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from vidlake.operators import frames
from vidlake.session import get_shuffle_partitions

BOUNDARIES_PER_PARTITION = 8
MAX_BOUNDARIES = 8191


def _with_range_slices(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add the sort key ``_order``, a ``_slice`` index that increases with it, and ``_was_cut``.

    Boundaries are a uniform hash sample of the sort keys, so each group is split in proportion to
    its size and task retries are deterministic. They only balance the load: no rows are dropped,
    and results do not depend on where the boundaries fall.
    """
    num_boundaries = min(
        BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        MAX_BOUNDARIES,
    )
    keyed = df.withColumn("_order", struct(*order))
    boundaries = (
        frames.sample_by_hash(keyed.select(*group_cols, "_order"), num_boundaries)
        .groupBy(*group_cols)
        .agg(sort_array(collect_list("_order")).alias("_cuts"))
    )
    sliced = keyed.join(broadcast(boundaries), list(group_cols), "left").withColumn(
        "_slice", lit(0)
    )
    # Binary search for the number of boundaries at or before the row.
    for power in reversed(range(num_boundaries.bit_length())):
        candidate = col("_slice") + 2**power
        reaches_boundary = get("_cuts", candidate - 1) <= col("_order")
        sliced = sliced.withColumn(
            "_slice", when(reaches_boundary, candidate).otherwise(col("_slice"))
        )
    return sliced.withColumn("_was_cut", isnotnull("_cuts")).drop("_cuts")


def _with_slice_carryover(
    sliced: DataFrame,
    group_cols: Sequence[str],
    summary: Column,
    carryover_cols: dict[str, Column],
) -> DataFrame:
    """Add ``carryover_cols``, window expressions over the per-slice ``_summary``, to split groups."""
    summaries = (
        sliced.filter("_was_cut")
        .groupBy(*group_cols, "_slice")
        .agg(summary.alias("_summary"))
    )
    # Safe to broadcast: there are at most twice as many summaries as boundaries.
    return sliced.join(
        broadcast(summaries.withColumns(carryover_cols)),
        [*group_cols, "_slice"],
        "left",
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight``, and ``group_total``.

    A weight of 1 yields row numbers. ``order`` must be unique within a group.
    """
    group_window = Window.partitionBy(*group_cols)
    slice_window = Window.partitionBy(*group_cols, "_slice")
    carryover_cols = {
        "_before": F.sum("_summary").over(group_window.orderBy("_slice"))
        - col("_summary"),
        "_total": F.sum("_summary").over(group_window),
    }
    running_window = slice_window.orderBy("_order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _with_slice_carryover(
        _with_range_slices(df, group_cols, order),
        group_cols,
        F.sum(weight),
        carryover_cols,
    ).select(
        *df.columns,
        (zeroifnull("_before") + F.sum(weight).over(running_window)).alias(
            "running_total"
        ),
        coalesce("_total", F.sum(weight).over(slice_window)).alias("group_total"),
    )


def with_running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the running maximum of each named value, including the current row and ignoring nulls.

    ``order`` must be unique within a group.
    """
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    summary = struct(*(F.max(value).alias(name) for name, value in values.items()))
    carryover_cols = {
        f"_before_{name}": F.max(col("_summary")[name]).over(preceding_window)
        for name in values
    }
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy("_order")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _with_slice_carryover(
        _with_range_slices(df, group_cols, order), group_cols, summary, carryover_cols
    ).select(
        *df.columns,
        *(
            greatest(f"_before_{name}", F.max(value).over(running_window)).alias(name)
            for name, value in values.items()
        ),
    )


def with_previous(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], column: str
) -> DataFrame:
    """Add ``previous``, the value of ``column`` in the group's preceding row.

    ``order`` must be unique within a group.
    """
    # With the column in the sort key, every pass reads the same columns and reuses one shuffle.
    sliced = _with_range_slices(df, group_cols, [*order, col(column).alias("_value")])
    carryover_cols = {
        "_carried": lag("_summary").over(
            Window.partitionBy(*group_cols).orderBy("_slice")
        )
    }
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy("_order")
    is_first_in_slice = row_number().over(slice_window) == 1
    previous = when(is_first_in_slice, col("_carried")).otherwise(
        lag(column).over(slice_window)
    )
    joined = _with_slice_carryover(
        sliced, group_cols, F.max("_order")["_value"], carryover_cols
    )
    return joined.select(*df.columns, previous.alias("previous"))


def compute_distribution_stats(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``count``, ``mean``, ``max`` and the named exact quantiles per group, ignoring nulls.

    Quantile p is linearly interpolated at position p * (n - 1) of the n sorted values. The result
    matches Spark's ``percentile``, which holds all of a group's values in one task's memory.
    """
    value = col(column).cast("double")
    frequency = col("count")
    value_counts = (
        df.filter(col(column).isNotNull()).groupBy(*group_cols, column).count()
    )
    cumulative_counts = with_running_total(
        value_counts, group_cols, [column], frequency
    )

    def get_value_at(position: Column) -> Column:
        return F.min(when(col("running_total") > position, value))

    def compute_quantile(fraction: float) -> Column:
        position = (col("group_total") - 1) * fraction
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum(frequency).alias("count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
        F.max(column).alias("max"),
        *(
            compute_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        ),
    )
