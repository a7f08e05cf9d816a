"""Best-fit decreasing bin packing of documents into training sequences of several allowed lengths.

Document chunks are placed longest first, each into the open sequence with the tightest fit,
regardless of its length. If none fits, a new sequence is opened at the length with the lowest cost
per token that can hold the chunk. Finally, each sequence is resized to the cheapest length that
fits its contents.
"""

from __future__ import annotations

import bisect
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    format_string,
    greatest,
    inline,
    least,
    lit,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from vidlake.operators import frames
from vidlake.shipping import ship_package
from vidlake.storage import checkpoint

_PIECE_FIELDS = "doc_id long, token_start long, n_tokens int"
_PLACEMENT_FIELDS = "sequence_id long, capacity int, offset int"


def training_costs(
    lengths: Iterable[int], overhead: float = 256, attention_span: float = 65_536
) -> dict[int, float]:
    """Return the training cost of each sequence length, in tokens.

    The cost includes a fixed ``overhead`` and a quadratic attention term, which doubles the
    per-token cost at ``attention_span``.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack chunks in order, returning their sequence ids and offsets, and each sequence's length."""
    by_token_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    sequence_ids, offsets, used_tokens = [], [], []
    free_sizes: list[int] = []
    ids_by_free_size: dict[int, list[int]] = defaultdict(list)
    for size in sizes:
        best_index = bisect.bisect_left(free_sizes, size)
        if best_index < len(free_sizes):
            free_size = free_sizes[best_index]
            sequence_id = ids_by_free_size[free_size].pop()
            if not ids_by_free_size[free_size]:
                del free_sizes[best_index]
        else:
            free_size = next(length for length in by_token_cost if length >= size)
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += size
        if not ids_by_free_size[free_size - size]:
            bisect.insort(free_sizes, free_size - size)
        ids_by_free_size[free_size - size].append(sequence_id)
    lengths = [
        next(length for length in by_cost if length >= used) for used in used_tokens
    ]
    return sequence_ids, offsets, lengths


def pack_sequences(
    lengths: DataFrame, costs: Mapping[int, float], group_size: int = 20_000
) -> DataFrame:
    """Assign each token of the documents in ``lengths`` (``doc_id``, ``n_tokens``) to one sequence.

    ``costs`` maps each allowed sequence length to its cost. Each output row places a chunk of
    ``n_tokens`` tokens, starting at ``token_start`` in its document, at ``offset`` in sequence
    ``sequence_id`` of length ``capacity``. Only documents that exceed the maximum length are split.

    Chunks are hash-partitioned into groups of about ``group_size``, which are packed independently.
    Every group has the same size distribution, so this wastes about one sequence per group. Ties in
    size are broken by id, and the result does not depend on the input partitioning.

    A document with a zero or null token count gets one row with a null sequence. Duplicate ids are
    packed once, using the maximum count. Rows with a null id are dropped, as no sequence could
    reference them.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "there must be a permitted length, and every one must be positive"
        )
    max_length = max(costs)
    total = greatest(F.max("n_tokens"), lit(0)).cast("long").alias("total")
    valid_lengths = frames.filter_not_null(
        lengths.select(col("doc_id").cast("long"), "n_tokens"), "doc_id"
    )
    starts = sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(max_length))
    chunk_size = least(col("total") - col("token_start"), lit(max_length)).cast("int")
    exploded = (
        valid_lengths.groupBy("doc_id")
        .agg(total)
        .withColumn("token_start", explode(starts))
    )
    chunks = checkpoint(
        exploded.select("doc_id", "token_start", chunk_size.alias("n_tokens"))
    )
    n_groups = max(math.ceil(chunks.count() / group_size), 1)

    def pack_group(key, group):
        order = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
        group = group.drop_columns("group").sort_by(order)
        sequence_ids, offsets, capacities = best_fit(
            group["n_tokens"].to_pylist(), costs
        )
        return (
            group.append_column(
                "sequence_id", [np.array(sequence_ids) * n_groups + key[0].as_py()]
            )
            .append_column("capacity", [np.array(capacities, np.int32)[sequence_ids]])
            .append_column("offset", [np.array(offsets, np.int32)])
        )

    ship_package(lengths.sparkSession)
    group_id = pmod(xxhash64("doc_id", "token_start"), lit(n_groups))
    grouped = (
        chunks.filter("n_tokens > 0").withColumn("group", group_id).groupBy("group")
    )
    packed = grouped.applyInArrow(pack_group, f"{_PIECE_FIELDS}, {_PLACEMENT_FIELDS}")
    return packed.unionByName(chunks.filter("n_tokens = 0"), allowMissingColumns=True)


def fill_sequences(
    placements: DataFrame, tokens: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Build the sequences planned by ``pack_sequences`` from ``tokens`` (``doc_id``, ``token_ids``).

    Each row has the ``sequence_id``, its ``token_ids`` padded to capacity, the unpadded
    ``n_tokens``, and the ``doc_ids`` and ``offsets`` of its chunks, which mark attention
    boundaries. No intermediate row holds more than one document or one sequence.

    Duplicate ids use the longest token list, with ties going to the one that sorts last. Documents
    without a placement are excluded. A placed document that is missing or has a different token
    count raises an error.
    """
    chunk = struct("sequence_id", "capacity", "offset", "token_start", "n_tokens")
    plan_aggs = collect_list(chunk).alias("pieces"), F.sum("n_tokens").alias("total")
    doc_plans = (
        frames.filter_not_null(placements, "sequence_id")
        .groupBy("doc_id")
        .agg(*plan_aggs)
    )
    longest = F.max(struct(array_size("token_ids"), "token_ids")).token_ids.alias(
        "token_ids"
    )
    doc_tokens = frames.filter_not_null(tokens, "doc_id").groupBy("doc_id").agg(longest)

    def with_tokens(chunk: Column) -> Column:
        start = (chunk.token_start + 1).cast("int")
        return chunk.withField("token_ids", F.slice("token_ids", start, chunk.n_tokens))

    error = format_string(
        "the tokens of document %d are not those that were packed", "doc_id"
    )
    sliced = when(
        array_size("token_ids") == col("total"), transform("pieces", with_tokens)
    )
    joined = doc_plans.join(doc_tokens, "doc_id", "left")
    chunks = joined.select("doc_id", inline(sliced.otherwise(raise_error(error))))

    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = chunks.groupBy("sequence_id", "capacity").agg(
        sorted_chunks.alias("pieces")
    )
    token_ids = flatten("pieces.token_ids")
    padding = array_repeat(lit(pad_id), col("capacity") - array_size(token_ids))
    return sequences.select(
        "sequence_id",
        concat(token_ids, padding).alias("token_ids"),
        array_size(token_ids).alias("n_tokens"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
