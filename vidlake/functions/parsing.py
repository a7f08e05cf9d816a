"""Strict parsers for string columns. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, when

_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"^ *([+-]?\d+)(?:\.\d*)? *\z"
_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
_FULL_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")


def is_decimal_number(text: Column) -> Column:
    """Check whether the text is digits with an optional sign, fraction and surrounding spaces."""
    return coalesce(text.rlike(_DECIMAL_PATTERN), lit(False))


def truncated_int32(text: Column) -> Column:
    """Parse a decimal number and truncate it to a 32-bit integer, returning null on overflow."""
    return regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("int")


def calendar_day(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return when(text.rlike(_DATE_PATTERN), text).try_cast("date")


def instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. The time zone defaults to UTC and the time to midnight."""

    def extract(group: int, default: str) -> Column:
        value = regexp_extract(text, _TIMESTAMP_PATTERN, group)
        return when(value == "", default).otherwise(value)

    with_defaults = concat(
        extract(1, ""),
        lit("T"),
        extract(2, "00:00"),
        extract(3, ":00"),
        extract(4, "Z"),
    )
    normalised = when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_TIMESTAMP_PATTERN), with_defaults
    )
    return normalised.try_cast("timestamp")


_PARSERS_BY_TYPE = {"bigint": whole_number, "date": calendar_day, "timestamp": instant}


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string column as one of the supported entity field types."""
    return text if data_type == "string" else _PARSERS_BY_TYPE[data_type](text)
