"""Serialize records to and from keyless UTF-8 JSON messages, in batch or streaming queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from vidlake.entities import Entity
from vidlake.functions.aggregates import any_of
from vidlake.functions.parsing import parse_as
from vidlake.operators.documents import with_json_object

_MESSAGE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def encode(records: DataFrame, entity: Entity) -> DataFrame:
    """Serialize each record to a binary ``value``. Fields may be typed or raw strings.

    Counters are written as strings because many JSON parsers lose precision above 2**53.
    """
    fields = [
        col(name).cast("string").alias(name) if name in entity.counters else col(name)
        for name in entity.columns
    ]
    return records.select(
        to_json(struct(*fields), _MESSAGE_JSON_OPTIONS).cast("binary").alias("value")
    )


def message_text() -> Column:
    """Return the message value as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("value").cast("string"))


def with_fields(messages: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add ``fields``, a struct of the named string fields; null if the value is not a JSON object."""
    schema = ", ".join(f"{name}: string" for name in field_names)
    return with_json_object(messages, "fields", message_text(), f"struct<{schema}>")


def typed_field(entity: Entity, name: str) -> Column:
    """Parse a member of ``fields`` as its declared type; null if it is missing or malformed."""
    return parse_as(col("fields")[name], dict(entity.fields)[name])


def decode(
    messages: DataFrame, entity: Entity, field_names: Sequence[str] | None = None
) -> DataFrame:
    """Replace ``value`` with the entity's typed fields, optionally limited to ``field_names``.

    Every message produces a row. A malformed field becomes null without affecting the others.
    """
    field_names = field_names or entity.columns
    typed_cols = {name: typed_field(entity, name) for name in field_names}
    return (
        with_fields(messages, field_names)
        .withColumns(typed_cols)
        .drop("value", "fields")
    )


def validate(messages: DataFrame, entity: Entity) -> DataFrame:
    """Add the typed fields and ``reason``: a message's first validation error, or null if valid."""
    fields = col("fields")

    def has_parse_error(field_names: Sequence[str]) -> Column:
        return any_of(fields[name].isNotNull() & isnull(name) for name in field_names)

    reason = (
        when(coalesce(length("value"), lit(0)) == 0, "no_value")
        .when(fields.isNull(), "not_object")
        .when(any_of(fields[name].isNull() for name in entity.key), "missing_key")
        .when(has_parse_error(entity.times), "bad_time")
        .when(has_parse_error(entity.counters), "bad_counter")
    )
    typed_cols = {name: typed_field(entity, name) for name in entity.columns}
    decoded = with_fields(messages, entity.columns).withColumns(typed_cols)
    return decoded.withColumn("reason", reason).drop("fields")
