"""Expressions over several rows or columns that many reports share."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    isnull,
    lag,
    lit,
    struct,
    try_subtract,
    xxhash64,
)


def sum_or_zero(values: Column | str) -> Column:
    """The sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(values), lit(0))


def diff_from_previous(column: str, history: WindowSpec) -> Column:
    """A column's value minus that of the preceding row, or null if either is missing."""
    return try_subtract(column, lag(column).over(history))


def sorted_median(values: Column) -> Column:
    """The median of a sorted array of doubles, or null if it is empty."""
    size = F.size(values)
    below, above = (get(values, (index / 2).cast("int")) for index in (size - 1, size))
    return (below + above) / 2


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def fingerprint(columns: Sequence[str]) -> Column:
    """128 bits that stand for the columns' values, so that long texts need not be shuffled.

    Hash functions skip nulls, so the pattern of nulls is hashed too.
    """
    parts = [*columns, *(isnull(name) for name in columns)]
    return struct(
        *(xxhash64(lit(half), *parts).alias(half) for half in ("low", "high"))
    )
