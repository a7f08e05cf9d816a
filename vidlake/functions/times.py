"""UTC calendar arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
)

# Durations in microseconds, the resolution of a Spark timestamp.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_time(time: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_micros`` since the Unix epoch."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(interval_micros)))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / 86_400).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(pmod(unix_micros(time), lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast(
        "int"
    )


def utc_midnight(day: dt.date) -> Column:
    """Return a timestamp literal for the start of the given day in UTC."""
    return lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given day."""
    return date_sub(day, weekday(day))
