"""Compare skew-resistant operators with brute-force results on inputs dominated by one hot key."""

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.support import dense_page_rank, make_df, rows
from vidlake.operators import frames, graphs, ordering, overlap, profile
from vidlake.operators.chains import find_long_chains, number_pages
from vidlake.operators.overlap import SimilarityThresholds, find_similar_sets


@pytest.fixture(scope="module")
def readings():
    """Return skewed (group, id, value) rows whose values include ties and nulls."""
    rng = random.Random(1)
    groups = ["hot"] * 20 + [f"g{n}" for n in range(10)]
    values = [None, *[0] * 200, *range(-50, 400)]
    return [(rng.choice(groups), n, rng.choice(values)) for n in range(3000)] + [
        ("alone", -1, 5)
    ]


@pytest.fixture
def readings_frame(spark, readings):
    return make_df(spark, "g string, id int, value int", readings)


def in_order(readings):
    ordered = sorted(
        readings, key=lambda row: (row[0], row[2] is not None, row[2], row[1])
    )
    return [
        list(group_rows)
        for _, group_rows in itertools.groupby(ordered, key=lambda row: row[0])
    ]


def test_running_total_carries_across_slices(readings, readings_frame):
    result_df = ordering.with_running_total(
        readings_frame, ["g"], ["value", "id"], col("id")
    )
    expected = []
    for group_rows in in_order(readings):
        ids = [row[1] for row in group_rows]
        expected += [
            (n, cumsum, sum(ids)) for n, cumsum in zip(ids, itertools.accumulate(ids))
        ]
    assert rows(result_df, "id", "running_total", "group_total") == sorted(expected)


def test_lag_carries_across_slices(readings, readings_frame):
    result_df = ordering.with_previous(readings_frame, ["g"], ["value", "id"], "value")
    expected = []
    for group_rows in in_order(readings):
        expected += zip(
            [row[1] for row in group_rows], [None] + [row[2] for row in group_rows]
        )
    assert rows(result_df, "id", "previous") == sorted(expected)


def test_range_slicing_splits_large_groups(readings, readings_frame):
    slice_counts_df = (
        ordering._with_range_slices(readings_frame, ["g"], ["value", "id"])
        .groupBy("g", "_slice")
        .count()
    )
    assert max(rows(slice_counts_df, "count"))[0] < len(readings) / 8


def test_quantiles_are_exact(readings, readings_frame):
    probabilities = {"least": 0.0, "p25": 0.25, "median": 0.5, "p99": 0.99}
    actual = rows(
        ordering.compute_distribution_stats(
            readings_frame, ["g"], "value", probabilities
        )
    )
    assert len(actual) == len(in_order(readings))
    for (_, *stats), group_rows in zip(actual, in_order(readings)):
        values = [row[2] for row in group_rows if row[2] is not None]
        quantiles = np.quantile(values, list(probabilities.values()))
        assert stats == pytest.approx(
            [len(values), np.mean(values), max(values), *quantiles]
        )


@pytest.mark.parametrize("short", [1000, 4])
def test_pagination_stops_at_cycles_missing_pages_and_empty_tokens(spark, short):
    rng, pages, expected = random.Random(2), [], []
    for chain in range(80):
        tokens = [None, *(f"t{n}" for n in range(rng.choice([0, 1, 3, 7, 8, 40])))]
        next_tokens = dict(
            zip(tokens, [*tokens[1:], rng.choice([None, "", "gone", *tokens])])
        )
        next_tokens |= {"": "t1", "stray": rng.choice(tokens)}
        if rng.random() < 0.3:
            next_tokens[rng.choice(tokens)] = rng.choice(tokens)
        if rng.random() < 0.2:
            del next_tokens[rng.choice(tokens)]
        ids = {token: len(pages) + n for n, token in enumerate(next_tokens)}
        pages += [
            (chain, ids[token], token, target) for token, target in next_tokens.items()
        ]

        path = [None] if None in next_tokens else []
        while (
            path
            and (token := next_tokens[path[-1]])
            and token in next_tokens
            and token not in path
        ):
            path.append(token)
        expected += [(ids[token], page_no) for page_no, token in enumerate(path)]

    pages_df = make_df(
        spark, "chain int, request_id long, page_token string, next_token string", pages
    )
    result_df = number_pages(
        pages_df, ["chain"], find_long_chains(pages_df, ["chain"], short)
    )
    assert rows(result_df, "request_id", "page_no") == sorted(expected)


@pytest.mark.parametrize(
    "threshold, min_shared", [(Fraction(1, 20), 2), (Fraction(2, 7), 1)]
)
def test_similar_sets_finds_all_pairs_with_high_frequency_members(
    spark, threshold, min_shared
):
    rng, sets = random.Random(3), {}
    for n in range(70):
        rare_members = rng.sample(
            range(600), rng.choice([0, 1, 2, 5, 19, 20, 21, 40, 90])
        )
        sets[n] = {
            *rare_members,
            *(-hub for hub in range(1, 7) if rng.random() < 1 / hub),
        }
    expected = [
        (a, b, len(sets[a]), len(sets[b]), shared)
        for a, b in itertools.combinations(sets, 2)
        if (shared := len(sets[a] & sets[b]))
        >= max(min_shared, threshold * len(sets[a] | sets[b]))
    ]
    duplicated_rows = [(n, member) for n in sets for member in sets[n]] * 2
    memberships_df = make_df(spark, "set_id int, member int", duplicated_rows)
    assert len(expected) > 50
    assert (
        rows(
            find_similar_sets(
                memberships_df, SimilarityThresholds(threshold, min_shared)
            )
        )
        == expected
    )


def test_members_common_to_all_sets_generate_no_extra_candidate_pairs(
    spark, monkeypatch
):
    num_sets = 1000
    candidate_dfs = []
    find_candidates = overlap._meetings

    def capture_candidates(*args):
        candidate_dfs.append(find_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(overlap, "_meetings", capture_candidates)
    # Each set has 30 members: two belong to all sets, and one is shared with exactly one other set.
    member_expr = "CASE WHEN slot < 2 THEN -1 - slot WHEN slot = 2 THEN -3 - set_id DIV 2 ELSE id END"
    slots_df = spark.range(30 * num_sets).selectExpr(
        "id", "id DIV 30 AS set_id", "id % 30 AS slot"
    )
    memberships_df = slots_df.withColumn("member", expr(member_expr))
    assert (
        find_similar_sets(
            memberships_df, SimilarityThresholds(Fraction(1, 20), 2)
        ).count()
        == num_sets / 2
    )
    assert candidate_dfs[0].count() == num_sets / 2


def test_connected_components_of_long_path_star_and_isolated_nodes(spark):
    nodes = list(range(200))
    random.Random(4).shuffle(nodes)
    path = nodes[:120]
    star = nodes[120:190]
    isolated = nodes[190:]
    edges = [
        *itertools.pairwise(path),
        *((star[0], node) for node in star),
        (path[1], path[0]),
    ]
    result_df = graphs.connected_components(
        make_df(spark, "node int", zip(nodes)),
        make_df(spark, "source int, target int", edges),
    )
    components = [path, star, *([node] for node in isolated)]
    assert rows(result_df) == sorted(
        (node, min(component)) for component in components for node in component
    )


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_page_rank_matches_dense_matrix_reference(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rng, weights = random.Random(5), defaultdict(int)
    for _ in range(60):
        weights[rng.randrange(8), rng.choice([0, rng.randrange(10)])] += 1
    weighted_edges = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = make_df(spark, "source int, target int, weight int", weighted_edges)
    result_df = graphs.page_rank(
        make_df(spark, "node int", zip(range(12))), edges_df, 7, 0.85
    )
    assert dict(rows(result_df)) == pytest.approx(
        dense_page_rank(range(12), weights, 7), rel=1e-12
    )


def test_profiling_handles_special_column_names_and_counts_only_sql_nulls(spark):
    values = [("", float("nan")), (None, 0.0), ("null", None), (None, 1.0)]
    df = make_df(spark, "`a.b` string, `c``d` double", values)
    assert profile.count_nulls(df).first().asDict() == {"a.b": 2, "c`d": 1}
    assert rows(profile.distinct_values(df, "a.b")) == [(None,), ("",), ("null",)]
    assert rows(profile.count_by_class(df, "a.b", ["", "x"])) == [
        ("", 1, 4),
        ("x", 0, 4),
    ]
    assert profile.filter_by_value(df, "a.b", None).isEmpty()


def test_preview_does_not_truncate_values(spark):
    values = [(n, "long " * 500) for n in range(30)]
    preview_rows = rows(profile.preview(make_df(spark, "n int, text string", values)))
    assert len(set(preview_rows)) == 20 and set(preview_rows) <= set(values)


def test_running_max_carries_across_slices(readings, readings_frame):
    max_by_group, expected = {}, []
    for group, row_id, value in sorted(readings, key=lambda row: row[1]):
        if value is not None:
            max_by_group[group] = max(value, max_by_group.get(group, value))
        expected.append((row_id, max_by_group.get(group)))
    result_df = ordering.with_running_max(
        readings_frame, ["g"], ["id"], {"best": col("value")}
    )
    assert rows(result_df, "id", "best") == expected


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        rows(frames.sample_by_hash(spark.range(0, 20_000, 1, n), 200)) for n in (1, 7)
    ]
    assert samples[0] == samples[1] and 150 < len(samples[0]) <= 200
    assert len(rows(frames.sample_by_hash(spark.range(200), 200))) == 200
