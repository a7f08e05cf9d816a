"""Parsing JSON text into typed columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    transform,
    when,
)

from vidlake.operators.frames import with_column_evaluated_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Generated randomly in each process, so that no stored text can contain it.
_SENTINEL = uuid.uuid4().hex

_DECIMAL_CANDIDATE_PATTERN = r'"\s*+:\s*+-?+(?:\d++[.eE]|\d{20})'
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d{1,19}+(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


def with_json_object(df: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """Add ``text`` parsed as a struct or map type; null unless it is exactly one JSON object.

    On its own, ``from_json`` ignores content after the first value and cannot distinguish malformed
    JSON from ``{}``. The text is therefore wrapped in an array with a sentinel, which is the second
    element only if one well-formed value precedes it. Numbers read as strings keep their original
    digits.
    """
    is_struct = schema.startswith("struct<")
    element_schema = (
        schema.replace("struct<", "struct<_end: string, ", 1) if is_struct else schema
    )
    wrapped = concat(
        lit("["), _quote_decimals(text), lit(f',{{"_end":"{_SENTINEL}"}}]')
    )
    parsed = with_column_evaluated_once(
        df, name, from_json(wrapped, f"array<{element_schema}>", _STRICT_JSON_OPTIONS)
    )
    value = get(name, 0).dropFields("_end") if is_struct else get(name, 0)
    return parsed.withColumn(name, when(get(name, 1)["_end"] == _SENTINEL, value))


def parse_array_elements(text: Column, field: str, schema: str) -> Column:
    """Parse ``field`` as an array of structs. An element of the wrong type affects no others."""
    raw_elements = from_json(
        _quote_decimals(text), f"{field} array<string>", _STRICT_JSON_OPTIONS
    )[field]
    return transform(
        raw_elements, lambda element: from_json(element, schema, _STRICT_JSON_OPTIONS)
    )


def _quote_decimals(text: Column) -> Column:
    """Quote all numbers except short integers, so that Spark does not reformat or reject them."""
    quoted = regexp_replace(text, _NEXT_DECIMAL_PATTERN, '$1"$2"')
    return when(text.rlike(_DECIMAL_CANDIDATE_PATTERN), quoted).otherwise(text)
