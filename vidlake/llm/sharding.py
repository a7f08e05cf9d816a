"""Weighted rendezvous hashing: assign each key to the shard with the highest hash score.

A score depends only on the key and the shard. As a result, adding a shard moves rows only into it,
removing a shard moves only its own rows, and changing a weight moves rows only to or from that shard.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    ln,
    monotonically_increasing_id,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
    zip_with,
)

from vidlake.operators import frames
from vidlake.session import get_shuffle_partitions
from vidlake.storage import checkpoint

MAX_RANGE_BITS = 16
BLOCK_ROWS = 100_000


def equal_weights(num_shards: int) -> dict[int, float]:
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for a key. Each shard receives keys in proportion to its weight.

    Keys are hashed as strings, so widening an integer key's type does not change its shard. Null is
    treated as a regular key.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("there must be a shard, and every weight must be positive")
    shard_ids = lit(list(weights))
    shard_weights = lit([float(weight) for weight in weights.values()])

    def score_shard(shard: Column, weight: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(key.cast("string"), shard), 12)
        return struct(
            (-weight / ln((bits + 0.5) / 2**52)).alias("score"), shard.alias("shard")
        )

    return array_max(zip_with(shard_ids, shard_weights, score_shard)).shard


def assign_shards(
    records: DataFrame, key: str, weights: Mapping[int, float]
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Existing columns with these names are replaced. Slots are in pseudorandom order. Rows with equal
    keys, including null, get distinct slots in the same shard. To avoid numbering a whole shard in
    one task, each task numbers a hash range, offset by the row count of the preceding ranges.
    """
    range_bits = min(
        get_shuffle_partitions(records.sparkSession).bit_length() + 1, MAX_RANGE_BITS
    )
    key_hash = xxhash64(col(key).cast("string"))
    sharded = records.select(
        struct("*").alias("record"),
        shard_for_key(col(key), weights).alias("shard"),
        key_hash.alias("place"),
        shiftright(key_hash, 64 - range_bits).alias("range"),
    )
    sharded = _salt_skewed_keys(sharded)
    partition_keys = ["shard", "range", "block"]
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range", "block")
    )
    offsets = (
        sharded.groupBy(*partition_keys)
        .count()
        .withColumn("start", running_count - col("count"))
    )
    window_spec = Window.partitionBy(*partition_keys).orderBy(
        "place", xxhash64(to_json("record"))
    )
    slot = col("start") + row_number().over(window_spec) - 1
    record = col("record").withField("shard", col("shard")).withField("slot", slot)
    with_offsets = sharded.join(offsets, partition_keys, "left")
    return with_offsets.select(record.alias("record")).select("record.*")


def _salt_skewed_keys(sharded: DataFrame) -> DataFrame:
    """Add a ``block`` salt column that splits keys with too many rows for a single task."""
    if sharded.groupBy("place").count().filter(col("count") > BLOCK_ROWS).isEmpty():
        return sharded.withColumn("block", lit(0))
    # Identical rows can only be distinguished by a row id, checkpointed to keep it stable.
    with_row_id = checkpoint(sharded.withColumn("row", monotonically_increasing_id()))
    return frames.with_hash_blocks(with_row_id, ["place"], "row", lit(1), BLOCK_ROWS)


def moves(
    records: DataFrame,
    key: str,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
) -> DataFrame:
    """Return ``key``, ``from_shard`` and ``to_shard`` for each row that resharding would move."""
    assignments = records.select(
        col(key).alias("key"),
        shard_for_key(col(key), old_weights).alias("from_shard"),
        shard_for_key(col(key), new_weights).alias("to_shard"),
    )
    return assignments.filter(col("from_shard") != col("to_shard"))


def write_shards(
    records: DataFrame, key: str, weights: Mapping[int, float], path: str
) -> None:
    """Write a new Parquet dataset partitioned by shard, splitting large shards across tasks."""
    sharded = records.withColumn("shard", shard_for_key(col(key), weights))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
