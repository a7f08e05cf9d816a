"""DataFrame helpers for filtering, unioning, ranking and joining."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from vidlake.functions.aggregates import all_of
from vidlake.session import get_shuffle_partitions
from vidlake.storage import checkpoint_and_count

# Broadcast threshold. This many rows of ids and a few numeric columns take tens of megabytes.
BROADCAST_ROWS = 500_000

# Target number of rows from each side in one tile of a skewed join key.
TILE_ROWS = 256


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this pushes down to the scan."""
    return rows.filter(all_of(col(name).isNotNull() for name in columns))


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Spark inlines an expression into every filter it pushes below a projection. Wrapping the
    expression in a generator blocks that pushdown.
    """
    return rows.withColumn(name, explode(array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based ``rank``.

    Spark also applies limits of up to 1,000 before the shuffle, so each task shuffles at most
    ``count`` rows per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= count)


def sample_by_hash(rows: DataFrame, count: int) -> DataFrame:
    """Return a deterministic, uniform sample of about ``count`` rows, never more.

    Each partition is first filtered by a hash threshold derived from the total row count, so the
    task that applies the final limit receives about ``count`` rows, however many tasks feed it.
    """
    unit_hash = pmod(xxhash64(*rows.columns), lit(2**53)) / 2**53
    # Counting the hashes reads the same columns as the sample, so both reuse any upstream shuffle.
    sampled = rows.filter(unit_hash * rows.agg(F.count(unit_hash)).scalar() < count)
    return sampled.orderBy(unit_hash, *rows.columns).limit(count)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits skewed
    keys across tasks. Splitting requires both sides to be shuffled for the join itself, which does
    not happen if the lookup was just aggregated by the join key. Coalescing moves no data, but
    clears the lookup's known partitioning.
    """
    return rows.join(
        lookup.coalesce(get_shuffle_partitions(rows.sparkSession)), on, how
    )


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup if ``row_count``, an upper bound, is small enough."""
    return broadcast(lookup) if row_count <= BROADCAST_ROWS else lookup


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in the narrow ``keys`` DataFrame.

    The keys are materialized and counted first. If they are small enough to broadcast, the rows are
    never shuffled; AQE would only switch to a broadcast join after shuffling them.
    """
    return rows.join(
        broadcast_if_small(*checkpoint_and_count(keys)), keys.columns, "semi"
    )


def with_hash_blocks(
    rows: DataFrame,
    group_cols: Sequence[str],
    hash_col: Column | str,
    weight: Column,
    capacity: int,
) -> DataFrame:
    """Split each group into ``n_blocks`` of about ``capacity`` weight and add each row's ``block``.

    Blocks are assigned by hashing ``hash_col``, so task retries are deterministic. The lookup holds
    only groups that need multiple blocks, usually few enough to broadcast and avoid a shuffle.
    """
    block_counts = rows.groupBy(*group_cols).agg(
        ceil(F.sum(weight) / capacity).alias("n_blocks")
    )
    large_groups, count = checkpoint_and_count(block_counts.filter("n_blocks > 1"))
    joined = rows.join(
        broadcast_if_small(large_groups, count), list(group_cols), "left"
    ).fillna({"n_blocks": 1})
    return joined.withColumn("block", pmod(xxhash64(hash_col), "n_blocks"))


def join_in_tiles(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames that may both be skewed on the join key.

    Such a key has few input bytes but many output pairs, so AQE would leave it in one task. Instead,
    its rows are salted into blocks, and each pair of blocks (a tile) becomes a separate join key.
    """
    on, block_cols = list(on), ("_left_block", "_right_block")
    left_counts, right_counts = (
        df.groupBy(*on).agg(ceil(F.count("*") / TILE_ROWS).alias(f"{block_col}s"))
        for df, block_col in zip((left, right), block_cols)
    )
    tiles = left_counts.join(right_counts, on)
    skewed_keys, count = checkpoint_and_count(
        tiles.filter("_left_blocks * _right_blocks > 1")
    )
    if not count:
        return left.join(right, on)

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_counts = df.join(broadcast_if_small(skewed_keys, count), on, "left")
        block_counts = {
            block_col: coalesce(f"{block_col}s", lit(1)) for block_col in block_cols
        }
        salted = with_counts.select(
            *df.columns,
            pmod(xxhash64(*df.columns), block_counts[salt_col]).alias(salt_col),
            explode(sequence(lit(0), block_counts[replica_col] - 1)).alias(replica_col),
        )
        return salted.repartition(
            get_shuffle_partitions(df.sparkSession), *on, *block_cols
        )

    joined = add_salt(left, *block_cols).join(
        add_salt(right, *reversed(block_cols)), [*on, *block_cols]
    )
    return joined.drop(*block_cols)
