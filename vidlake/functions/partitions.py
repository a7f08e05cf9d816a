"""Partition helpers. Lakes and tables are partitioned by load day, not by event date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, dayofmonth, format_string, lit


class LoadDay(NamedTuple):
    """The values of one partition. Externally written partitions may not form a valid date."""

    year: int
    month: int
    day: int

    @classmethod
    def of(cls, day: Day) -> LoadDay:
        return cls(day.year, day.month, day.day)

    @property
    def folder(self) -> str:
        return f"year={self.year}/month={self.month}/day={self.day}"


Day = dt.date | LoadDay

PARTITION_COLUMNS = LoadDay._fields


def load_day_columns(date: Column) -> dict[str, Column]:
    """Derive the partition columns from a date."""
    return {"year": F.year(date), "month": F.month(date), "day": dayofmonth(date)}


def load_date() -> Column:
    """Return the partition columns as a date, or null if they do not form a valid date."""
    return format_string("%04d-%02d-%02d", *PARTITION_COLUMNS).try_cast("date")


def loaded_on(days: Iterable[Day]) -> Column:
    """Build a predicate that matches the given load days and allows partition pruning."""
    days_by_month: dict[tuple[int, int], list[int]] = {}
    for day in days:
        days_by_month.setdefault((day.year, day.month), []).append(day.day)
    predicate = lit(False)
    for (year, month), month_days in days_by_month.items():
        predicate |= (
            (col("year") == year)
            & (col("month") == month)
            & col("day").isin(month_days)
        )
    return predicate


def loaded_between(start: Day, end: Day) -> Column:
    """Build a partition-pruning predicate for load days from ``start`` to ``end`` inclusive."""
    bounds = (lit(list(LoadDay.of(day))) for day in (start, end))
    return array(*PARTITION_COLUMNS).between(*bounds)


def list_load_days(rows: DataFrame) -> list[LoadDay]:
    """Return the distinct load days, oldest first."""
    return sorted(
        LoadDay(*row) for row in rows.select(*PARTITION_COLUMNS).distinct().collect()
    )


def rows_per_day(rows: DataFrame) -> dict[LoadDay, int]:
    """Return the row count for each load day present, oldest first."""
    counts = rows.groupBy(*PARTITION_COLUMNS).count().collect()
    return {LoadDay(*day): count for *day, count in sorted(counts)}
