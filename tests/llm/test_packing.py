import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.support import make_df, rows
from vidlake.llm.packing import best_fit, fill_sequences, pack_sequences

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"
TOKENS_SCHEMA = "doc_id bigint, token_ids array<int>"
# Sequence length 16 has the lowest cost per token.
COSTS = {4: 6, 8: 10, 16: 17, 32: 40}


def reference_best_fit(sizes):
    free_spaces, chosen_spaces = [], []
    for size in sizes:
        candidates = [free_space for free_space in free_spaces if free_space >= size]
        if not candidates:
            free_spaces.append(16 if size <= 16 else 32)
        free_space = min(candidates, default=free_spaces[-1])
        free_spaces[free_spaces.index(free_space)] -= size
        chosen_spaces.append(free_space)
    return chosen_spaces


@settings(deadline=None)
@given(st.lists(st.integers(1, 32)).map(lambda sizes: sorted(sizes, reverse=True)))
def test_best_fit_matches_reference_and_minimizes_sequence_lengths(sizes):
    seq_ids, offsets, lengths = best_fit(sizes, COSTS)
    capacities, used_tokens = {}, {}
    for size, seq_id, offset, free_space in zip(
        sizes, seq_ids, offsets, reference_best_fit(sizes)
    ):
        assert capacities.setdefault(seq_id, free_space) - offset == free_space
        used_tokens[seq_id] = offset + size
    assert lengths == [
        min(length for length in COSTS if length >= n) for n in used_tokens.values()
    ]


def test_best_fit_mixes_sequence_lengths():
    assert best_fit([20, 13, 12, 5, 3], COSTS) == (
        [0, 1, 0, 2, 1],
        [0, 0, 20, 0, 13],
        [32, 16, 8],
    )


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(1)
    token_counts = {
        doc_id: rng.choice([5, rng.randint(1, 40)]) for doc_id in range(900)
    }
    token_counts |= {900: 64, 901: 10_000}
    edge_cases = [(0, 1), (1, token_counts[1]), (None, 9), (-1, 0), (-2, None)]
    lengths_df = make_df(
        spark, LENGTHS_SCHEMA, [*token_counts.items(), *edge_cases]
    ).selectExpr("*", "1 group", "2 offset")
    packed = rows(pack_sequences(lengths_df, COSTS, group_size=400))
    assert packed == rows(
        pack_sequences(lengths_df.repartition(5), COSTS, group_size=400)
    )
    assert packed[:2] == [(-2, 0, 0, None, None, None), (-1, 0, 0, None, None, None)]

    packed_counts = defaultdict(int)
    used_tokens = defaultdict(int)
    for doc_id, start, size, *_ in packed[2:]:
        assert start == packed_counts[doc_id] and start % 32 == 0
        packed_counts[doc_id] += size
    for _, _, size, seq_id, capacity, offset in sorted(
        packed[2:], key=lambda row: row[5]
    ):
        assert offset == used_tokens[seq_id, capacity] <= capacity - size
        used_tokens[seq_id, capacity] += size
    assert packed_counts == token_counts
    assert len({seq_id for seq_id, _ in used_tokens}) == len(used_tokens)
    assert sum(used_tokens.values()) > 0.95 * sum(
        capacity for _, capacity in used_tokens
    )


def test_documents_round_trip_through_filled_sequences(spark):
    rng = random.Random(1)
    doc_tokens = {
        doc_id: rng.choices(range(1, 99), k=rng.randint(1, 40)) for doc_id in range(200)
    }
    doc_tokens[200] = list(range(1, 5000))
    edge_cases = [(0, doc_tokens[0]), (200, [7]), (None, [7]), (-1, []), (-2, None)]
    tokens_df = make_df(
        spark, TOKENS_SCHEMA, [*doc_tokens.items(), *edge_cases]
    ).selectExpr("*", "1 pieces", "2 total")
    placements_df = pack_sequences(
        tokens_df.selectExpr("doc_id", "array_size(token_ids) n_tokens"), COSTS
    )
    placement_lookup = {(row[3], row[5]): row for row in rows(placements_df)}

    chunks = []
    for seq_id, token_ids, count, doc_ids, offsets in fill_sequences(
        placements_df, tokens_df, pad_id=-1
    ).collect():
        assert token_ids[count:] == [-1] * (placement_lookup[seq_id, 0][4] - count)
        for doc_id, start, end in zip(
            doc_ids, offsets, [*offsets[1:], count], strict=True
        ):
            chunks.append(
                (doc_id, placement_lookup[seq_id, start][1], token_ids[start:end])
            )
    reconstructed = defaultdict(list)
    for doc_id, _, token_ids in sorted(chunks):
        reconstructed[doc_id] += token_ids
    assert reconstructed == doc_tokens


@pytest.mark.parametrize("tokens", [[], [(1, None)], [(1, [5, 6, 7])]])
def test_fill_sequences_raises_on_token_count_mismatch(spark, tokens):
    placements_df = pack_sequences(make_df(spark, LENGTHS_SCHEMA, [(1, 2)]), COSTS)
    with pytest.raises(PySparkException, match="tokens of document 1 are not"):
        fill_sequences(placements_df, make_df(spark, TOKENS_SCHEMA, tokens)).collect()


def test_empty_input_returns_no_sequences(spark):
    placements_df = pack_sequences(make_df(spark, LENGTHS_SCHEMA, []), COSTS)
    assert (
        rows(placements_df)
        == rows(fill_sequences(placements_df, make_df(spark, TOKENS_SCHEMA, [])))
        == []
    )
