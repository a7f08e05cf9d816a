import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    replace_words,
    generate_words,
    split,
    text,
    windows,
    with_conflicting_columns,
)
from tests.support import make_df, rows, inject_crash
from vidlake.llm import arrays, chosen_path, similarity
from vidlake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from vidlake.llm.similarity import Similarity

STRICT_SIMILARITY = Similarity(shingle_words=3, percent=85)


def brute_force_groups(texts, config):
    word_lists = [split(content) for content in texts]
    shingles = [
        set(windows(words, min(config.shingle_words, len(words) or 1)))
        for words in word_lists
    ]
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= config.percent * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


def test_groups_match_brute_force_comparison(spark):
    base_words = generate_words(1, 202)
    long_words = generate_words(2, 120_000)
    chain = [
        text(replace_words(base_words, *range(5, 5 + 40 * step, 10)))
        for step in (2, 0, 4, 1, 3)
    ]
    # The shorter text has 85 of the longer text's 100 shingles at the threshold, and 84 below it.
    at_threshold = [
        text(generate_words(seed, 102)[:count])
        for seed in range(10, 40)
        for count in (102, 87)
    ]
    below_threshold = [
        text(generate_words(seed, 102)[:count])
        for seed in range(40, 50)
        for count in (102, 86)
    ]
    duplicates = [
        text(generate_words(3, 40)).upper().replace("É", "é"),
        "\n".join(generate_words(3, 40)),
    ] * 20
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *at_threshold,
        *below_threshold,
        *duplicates,
        text(long_words),
        text(long_words[500:]),
    ]
    actual = rows(
        group_near_duplicates(
            with_conflicting_columns(make_documents_df(spark, texts)), STRICT_SIMILARITY
        )
    )
    assert actual == brute_force_groups(texts, STRICT_SIMILARITY)


@pytest.mark.parametrize(
    ("task_size", "few_strays"),
    [(24, 1000), (512, 1000), (512, 0)],
    ids=["across_tasks", "within_tasks", "split"],
)
def test_finds_all_links_when_clusters_and_template_groups_exceed_block_size(
    spark, monkeypatch, task_size, few_strays
):
    monkeypatch.setattr(chosen_path, "TASK_SIZE", task_size)
    monkeypatch.setattr(similarity, "FEW_STRAYS", few_strays)
    monkeypatch.setattr(similarity, "BLOCK_DOCUMENTS", 16)
    rng = random.Random(1)
    base_words = generate_words(1, 140)
    cluster = [
        replace_words(base_words, *rng.sample(range(140), 1 + n % 6), mark=f"c{n}-")
        for n in range(150)
    ]
    variants = [replace_words(words, 70, mark="f") for words in cluster[3:60:2]]
    templated = [
        [*generate_words(2, 40), *generate_words(100 + n // 2, 50 + n % 2)]
        for n in range(160)
    ]
    texts = [text(words) for words in [*cluster, *variants, *templated]]
    rng.shuffle(texts)
    actual = rows(
        group_near_duplicates(make_documents_df(spark, texts), STRICT_SIMILARITY)
    )
    assert actual == brute_force_groups(texts, STRICT_SIMILARITY)


def test_skips_comparisons_between_groups_sharing_a_template(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(similarity, "FEW_STRAYS", 32)
    inject_crash(monkeypatch, similarity, "_stray_links")
    # Distinct pages share 80% of their shingles. Most have one near-duplicate, and two have many.
    pages = [
        [*generate_words(1, 160), *generate_words(100 + page_id, 20)]
        for page_id in range(60)
    ]
    texts = [
        text(page, [f"copy{page_id}-{copy_id}"])
        for page_id, page in enumerate(pages)
        for copy_id in range(40 if page_id < 2 else 2)
    ]
    actual = rows(
        group_near_duplicates(make_documents_df(spark, texts), STRICT_SIMILARITY)
    )
    assert actual == brute_force_groups(texts, STRICT_SIMILARITY)
    assert sum(is_kept for *_, is_kept in actual) == len(pages)


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_trees_reach_target_recall_at_threshold(recall):
    config = chosen_path.TreeConfig.for_recall(0.8, recall)
    num_pairs = 2000
    elements = (
        np.random.default_rng(0)
        .integers(2**63, size=(num_pairs, 100))
        .astype(np.uint64)
    )
    offsets = arrays.lengths_to_offsets([90] * num_pairs)
    left_sketches, left_nodes = chosen_path.sketch(
        elements[:, :90].ravel(), offsets, config
    )
    right_sketches, right_nodes = chosen_path.sketch(
        elements[:, 10:].ravel(), offsets, config
    )
    match_counts = (left_sketches == right_sketches).sum(axis=1)
    assert match_counts.mean() == pytest.approx(0.8 * 256, rel=0.01)
    assert match_counts.std() == pytest.approx((0.8 * 0.2 * 256) ** 0.5, rel=0.1)
    assert (
        (left_nodes == right_nodes).any(axis=1) & (match_counts >= config.min_agreement)
    ).mean() >= recall


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    words = generate_words(1, 200)
    unrelated_text = text(generate_words(2, 50))
    records = [
        (3, text(words)),
        (5, text(replace_words(words, 9))),
        (7, unrelated_text),
        (7, unrelated_text),
        (8, None),
    ]
    records += [(9, None), (None, unrelated_text)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, records))
    )
    assert assert_columns_preserved(deduplicated_df) == [records[0], *records[3:]]


def test_empty_input_returns_no_groups(spark):
    assert rows(group_near_duplicates(make_documents_df(spark, []))) == []
