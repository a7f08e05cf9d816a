from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, least, lit

from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df, rows, settings
from vidlake.llm.sharding import (
    assign_shards,
    equal_weights,
    moves,
    shard_for_key,
    write_shards,
)


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_col = shard_for_key(col("id"), {3: 1, 5: 2, 9: 5}).alias("shard")
    sizes = dict(rows(spark.range(40_000).groupBy(shard_col).count()))
    assert sizes == pytest.approx({3: 5000, 5: 10_000, 9: 25_000}, rel=0.05)


def test_resharding_moves_only_required_rows(spark):
    keys_df = spark.range(9000)
    old_weights = equal_weights(8)
    target_shards = rows(
        moves(keys_df, "id", old_weights, equal_weights(9)), "to_shard"
    )
    assert set(target_shards) == {(8,)} and len(target_shards) == pytest.approx(
        1000, rel=0.1
    )
    remaining_weights = {
        shard: weight for shard, weight in old_weights.items() if shard != 2
    }
    assert set(
        rows(moves(keys_df, "id", old_weights, remaining_weights), "from_shard")
    ) == {(2,)}
    assert set(
        rows(moves(keys_df, "id", old_weights, old_weights | {4: 2}), "to_shard")
    ) == {(4,)}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((doc_id, "x") for doc_id in range(-300, 300)),
    ]
    input_rows += [(None, "a"), (None, "b"), (7, "x")]
    df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, input_rows), "slot", "place", "record"
    )
    columns = "doc_id", "text", "place", "shard", "slot"
    assigned_rows = rows(assign_shards(df, "doc_id", equal_weights(4)), *columns)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        reassigned_df = assign_shards(df.repartition(5), "doc_id", equal_weights(4))
        assert assigned_rows == rows(reassigned_df, *columns)
    assert Counter(row[:3] for row in assigned_rows) == Counter(
        (*row, "mine") for row in input_rows
    )
    slots_by_shard = defaultdict(list)
    for *_, shard, slot in assigned_rows:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row[0], row[3]) for row in assigned_rows}) == len(
        {row[0] for row in assigned_rows}
    )


def test_duplicate_rows_of_skewed_key_are_numbered_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("vidlake.llm.sharding.BLOCK_ROWS", 50)
    df = spark.range(900).select(least("id", lit(600)).alias("key"))
    assert rows(assign_shards(df, "key", equal_weights(1)), "slot") == [
        *zip(range(900))
    ]


def test_written_shards_contain_assigned_rows(spark, tmp_path):
    df = spark.range(200)
    path = str(tmp_path / "shards")
    write_shards(df, "id", equal_weights(3), path)
    assigned_df = assign_shards(df, "id", equal_weights(3))
    assert rows(spark.read.parquet(path)) == rows(assigned_df, "id", "shard")


def test_accepts_empty_input_and_rejects_zero_weight(spark):
    assert rows(assign_shards(spark.range(0), "id", equal_weights(2))) == []
    with pytest.raises(ValueError):
        shard_for_key(col("id"), {0: 1, 1: 0})
