"""Channel, video and comment entities. Messages, lakes and tables share these definitions."""

from __future__ import annotations

from dataclasses import dataclass

from vidlake.functions.partitions import PARTITION_COLUMNS

# The values of ``target`` in the labelled posts.
SENTIMENT_LABELS = NEGATIVE, NEUTRAL, POSITIVE = (0, 2, 4)


@dataclass(frozen=True)
class Entity:
    """A record type: its typed fields in storage order and its (unenforced) key columns."""

    name: str
    fields: tuple[tuple[str, str], ...]
    key: tuple[str, ...]

    @property
    def id_column(self) -> str:
        return self.key[0]

    @property
    def is_snapshot(self) -> bool:
        """Whether a record is a daily snapshot of running totals rather than a single event."""
        return "date" in self.key

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def counters(self) -> list[str]:
        return [name for name, data_type in self.fields if data_type == "bigint"]

    @property
    def times(self) -> list[str]:
        return [
            name
            for name, data_type in self.fields
            if data_type in ("timestamp", "date")
        ]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in self.fields)

    @property
    def lake_schema(self) -> str:
        return ", ".join([self.schema, *(f"{name} int" for name in PARTITION_COLUMNS)])


CHANNEL = Entity(
    name="channel",
    fields=(
        ("channel_id", "string"),
        ("title", "string"),
        ("description", "string"),
        ("published_at", "timestamp"),
        ("country", "string"),
        ("view_count", "bigint"),
        ("subscriber_count", "bigint"),
        ("video_count", "bigint"),
        ("date", "date"),
    ),
    key=("channel_id", "date"),
)

VIDEO = Entity(
    name="video",
    fields=(
        ("channel_id", "string"),
        ("video_id", "string"),
        ("title", "string"),
        ("description", "string"),
        ("published_at", "timestamp"),
        ("view_count", "bigint"),
        ("like_count", "bigint"),
        ("comment_count", "bigint"),
        ("date", "date"),
    ),
    key=("video_id", "date"),
)

COMMENT = Entity(
    name="comment",
    fields=(
        ("channel_id", "string"),
        ("video_id", "string"),
        ("comment_id", "string"),
        ("text", "string"),
        ("author", "string"),
        ("published_at", "timestamp"),
        ("like_count", "bigint"),
    ),
    key=("comment_id",),
)

ENTITIES = (CHANNEL, VIDEO, COMMENT)
