"""Deduplicate cumulative chat logs and render the remaining conversations for training.

A service that logs the whole history with every request stores each conversation once per turn.
A rolling hash over the turns identifies every prefix of every conversation. An anti-join then drops
the conversations whose hash matches a prefix of a longer conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    isnull,
    lead,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from vidlake.operators import frames, ordering
from vidlake.storage import checkpoint, checkpoint_and_count

UNKNOWN_ROLE = "unknown"

_PART_KEY = ["conv_id", "part"]
# The rolling hash consists of two independent 64-bit hashes.
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn's role and content, and the role to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the conversations in ``turns`` that are not a prefix of a longer conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has ``conv_id``,
    ``part``, ``n_turns``, ``text`` and ``loss_spans``: the zero-based ``start`` and ``end``
    character offsets of each trained turn's content and end-of-turn marker. Offsets are computed
    from lengths, so markers inside a message cannot shift them. A conversation is a single part 0
    unless it exceeds ``turns_per_part`` turns, in which case it is split into consecutive parts
    that concatenate to the full conversation.

    Conversations are deduplicated by roles and texts, keeping the smallest id. Duplicate rows count
    once. Turns are ordered by number, nulls last, then by role and the MD5 of their text. Null text
    is treated as empty, a null role becomes ``unknown``, and rows without ``conv_id`` are dropped.
    """
    text = coalesce("text", lit(""))
    message = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        unhex(md5(text)).alias("digest"),
    )
    valid_turns = frames.filter_not_null(turns, "conv_id")
    messages = valid_turns.select(
        "conv_id", message.alias("message"), text.alias("text")
    )
    by_part = _with_part(messages, turns_per_part).groupBy(*_PART_KEY)

    def collect_sorted(value: Column) -> DataFrame:
        return by_part.agg(sort_array(collect_set(value)).alias("messages"))

    # Deduplicate on digests so that the full texts are shuffled only once, for rendering.
    deduplicated = _drop_prefix_conversations(
        checkpoint(_prefix_hashes(collect_sorted(col("message")), turns_per_part))
    )
    parts = collect_sorted(col("message").withField("text", col("text")))
    part_keys = deduplicated.select(
        "conv_id", explode(sequence(lit(0), "part")).alias("part")
    )
    return parts.join(part_keys, _PART_KEY, "semi").select(
        *_PART_KEY,
        size("messages").alias("n_turns"),
        _render_messages(col("messages"), template).alias("text"),
        _loss_spans(col("messages"), template).alias("loss_spans"),
    )


def _with_part(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` column. Only oversized conversations need distributed row numbering."""
    sizes = messages.groupBy("conv_id").count()
    oversized_ids, count = checkpoint_and_count(
        sizes.filter(col("count") > turns_per_part).select("conv_id")
    )
    single_part = messages.withColumn("part", lit(0))
    if not count:
        return single_part
    oversized_ids = frames.broadcast_if_small(oversized_ids, count)
    distinct_messages = checkpoint(
        messages.join(oversized_ids, "conv_id", "semi").distinct()
    )
    numbered = ordering.with_running_total(
        distinct_messages, ["conv_id"], ["message"], lit(1)
    )
    part = floor((col("running_total") - 1) / turns_per_part).cast("int")
    return single_part.join(oversized_ids, "conv_id", "anti").union(
        numbered.select(*messages.columns, part)
    )


def _prefix_hashes(parts: DataFrame, turns_per_part: int) -> DataFrame:
    """Compute prefix hashes per part: the running XOR of each turn hashed with its position."""
    turns = parts.select(*_PART_KEY, posexplode("messages").alias("index", "message"))
    position = col("part").cast("long") * turns_per_part + col("index")
    part_window = Window.partitionBy(*_PART_KEY).orderBy("index")

    def rolling_hash(half: str) -> Column:
        turn_hash = xxhash64(lit(half), position, "message.role", "message.digest")
        return bit_xor(turn_hash).over(part_window).alias(half)

    ends_part = lead("index").over(part_window).isNull().alias("ends_part")
    return turns.select(*_PART_KEY, ends_part, *map(rolling_hash, _HASH_HALVES))


def _drop_prefix_conversations(hashes: DataFrame) -> DataFrame:
    """Return the ``conv_id`` and last ``part`` of each distinct, non-prefix conversation."""
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_hashes = hashes.filter("ends_part").select(
        *_PART_KEY,
        lead("part").over(conv_window).isNull().alias("last_part"),
        *(
            bit_xor(half)
            .over(conv_window)
            .bitwiseXOR(col(half))
            .alias(f"{half}_before")
            for half in _HASH_HALVES
        ),
    )
    cumulative_hashes = {
        half: col(half).bitwiseXOR(col(f"{half}_before")) for half in _HASH_HALVES
    }
    prefixes = hashes.join(preceding_hashes, _PART_KEY).withColumns(cumulative_hashes)
    is_last_turn = col("ends_part") & col("last_part")
    min_aggs = F.min("conv_id").alias("conv_id"), F.min("part").alias("part")
    conversations = prefixes.filter(is_last_turn).groupBy(*_HASH_HALVES).agg(*min_aggs)
    proper_prefixes = prefixes.filter(~is_last_turn).select(*_HASH_HALVES).distinct()
    return conversations.join(proper_prefixes, list(_HASH_HALVES), "anti")


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def render_turn(message: Column) -> Column:
        header = concat(
            lit(template.before_role), message.role, lit(template.after_role)
        )
        return concat(
            header, message.text, lit(template.end_of_turn + template.after_turn)
        )

    return array_join(transform(messages, render_turn), "")


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, message: Column) -> Column:
        header_length = length(message.role) + len(
            template.before_role + template.after_role
        )
        start = acc.position + header_length
        end = start + length(message.text) + len(template.end_of_turn)
        updated_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message.role == template.trained_role, updated_spans).otherwise(
            acc.spans
        )
        return make_state(end + len(template.after_turn), spans)

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(messages, make_state(lit(0), empty_spans), update_state).spans
