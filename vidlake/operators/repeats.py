"""Deduplicate data lake records to one row per key.

These operators are plain aggregations, so duplicates are combined before the shuffle and Spark
prunes columns that are not used downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from vidlake.entities import Entity
from vidlake.operators.frames import filter_not_null


def merge_duplicates(df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per fully non-null key, with the maximum non-null value of each column."""
    agg_exprs = [
        F.max(name).alias(name) for name in entity.columns if name not in entity.key
    ]
    return filter_not_null(df, *entity.key).groupBy(*entity.key).agg(*agg_exprs)


def get_latest_snapshots(
    df: DataFrame, entity: Entity, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest merged snapshot of each channel or video, overall or ``per`` period.

    The maximum ``(date, value)`` pair holds the maximum value on the latest date, so one aggregation
    both merges and selects, and each task shuffles one row per id instead of its full history.
    """
    agg_exprs = [
        F.max(struct("date", name))[name].alias(name)
        for name in entity.columns
        if name not in entity.key
    ]
    by_id = filter_not_null(df, *entity.key).groupBy(entity.id_column, *per)
    return by_id.agg(F.max("date").alias("date"), *agg_exprs)


def deduplicate_by_precedence(
    df: DataFrame, key_cols: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the full row per key that ranks highest by the ``precedence`` columns, with nulls lowest.

    The remaining columns break ties, so the result never depends on row order.
    """
    tiebreak_cols = [
        name for name in df.columns if name not in (*key_cols, *precedence)
    ]
    deduplicated = df.groupBy(*key_cols).agg(
        F.max(struct(*precedence, *tiebreak_cols)).alias("winner")
    )
    return deduplicated.select(*key_cols, "winner.*").select(*df.columns)
