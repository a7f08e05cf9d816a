"""Audits of topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    inline,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    substr,
    substring,
    when,
)

from vidlake.entities import Entity
from vidlake.functions.aggregates import any_of
from vidlake.functions.parsing import is_decimal_number, truncated_int32
from vidlake.operators.documents import with_json_object
from vidlake.operators.messages import message_text, with_fields

JSON_TYPES = ("string", "number", "null", "other")

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def _deduplicate_map_entries(map_col: Column) -> Column:
    """Return a map's entries, keeping the last occurrence of each key to match the load job."""
    keys = map_keys(map_col)
    entries = map_entries(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def profile_fields(messages: DataFrame, entity: Entity) -> DataFrame:
    """Count the JSON types of each top-level field and flag whether the schema declares it."""
    # "12" and 12 are indistinguishable once parsed as strings, so first prefix every JSON string
    # with "s", which no other JSON value starts with.
    prefixed_json = regexp_replace(message_text(), _JSON_STRING_PATTERN, '"s$1"')
    parsed_df = with_json_object(
        messages, "fields", prefixed_json, "map<string, string>"
    )
    first_char = substring("value", 1, 1)
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char.isin("{", "[", "t", "f"), "other")
        .otherwise("number")
    )
    entries_df = parsed_df.select(inline(_deduplicate_map_entries(col("fields"))))
    field_types_df = entries_df.select(
        substr("key", lit(2)).alias("field"), json_type.alias("type")
    )
    is_declared = col("field").isin(entity.columns).alias("declared")
    return field_types_df.groupBy(
        lit(entity.name).alias("entity"), "field", is_declared
    ).agg(
        count("*").alias("message_count"),
        *(count_if(col("type") == name).alias(f"as_{name}") for name in JSON_TYPES),
    )


def cast_counters_to_int32(messages: DataFrame, entity: Entity) -> DataFrame:
    """Cast counters as a consumer with 32-bit columns would, and flag messages with an overflow."""
    raw_counters = {name: col("fields")[name] for name in entity.counters}
    overflow_flags = (
        is_decimal_number(text) & truncated_int32(text).isNull()
        for text in raw_counters.values()
    )
    return with_fields(messages, [entity.id_column, *raw_counters]).select(
        "msg_offset",
        col("fields")[entity.id_column].alias(entity.id_column),
        *(truncated_int32(text).alias(name) for name, text in raw_counters.items()),
        any_of(overflow_flags).alias("overflowed"),
    )
