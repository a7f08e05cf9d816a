"""Data profiling helpers. Each count takes one pass, for any number of columns or classes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct


def _quoted_column(name: str) -> Column:
    """Reference a top-level column whose name may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def preview(df: DataFrame, count: int = 20) -> DataFrame:
    """Return up to ``count`` arbitrary full rows. There is no sort, so the scan can stop early."""
    return df.limit(count)


def filter_by_value(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Return the rows where ``column`` equals ``value``. Nulls never match."""
    return df.filter(_quoted_column(column) == lit(value))


def count_nulls(df: DataFrame) -> DataFrame:
    """Return a single row with each column's null count under its original name."""
    return df.agg(
        *(count_if(_quoted_column(name).isNull()).alias(name) for name in df.columns)
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(_quoted_column(column)).distinct()


def count_by_class(df: DataFrame, column: str, classes: Sequence[Any]) -> DataFrame:
    """Return one row per class with its ``class_count`` (even if 0) and the ``total_count``."""
    class_counts = [
        struct(
            lit(value).alias(column),
            count_if(_quoted_column(column) == value).alias("class_count"),
        )
        for value in classes
    ]
    aggregated = df.agg(
        array(*class_counts).alias("classes"), F.count("*").alias("total_count")
    )
    return aggregated.select(inline("classes"), "total_count")


def binarize(
    df: DataFrame, column: str, positive_value: Any, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is 1 where ``column`` equals ``positive_value`` and 0 otherwise."""
    return df.withColumn(
        output_col, _quoted_column(column).eqNullSafe(positive_value).cast("int")
    )
