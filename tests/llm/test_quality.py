import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_words,
    split,
    text,
    windows,
    with_conflicting_columns,
)
from tests.support import make_df, physical_plan, rows
from vidlake.llm import quality_classifier, quality_rules
from vidlake.llm.boosting import fit_forest

LABELS_SCHEMA = "doc_id bigint, quality int"

_CORRUPTIONS = [
    lambda words: text(f"{word}###" for word in words),
    lambda words: text(f"{word.upper()}!!" for word in words),
    " | ".join,
]


def make_labelled_texts(seeds):
    """Yield synthetic (text, quality label) pairs, corrupting those whose seed is divisible by 4."""
    for seed in seeds:
        words = generate_words(seed, 60 + seed % 90)
        yield (text(words), 1) if seed % 4 else (_CORRUPTIONS[seed % 3](words), 0)


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*make_labelled_texts(range(200)))
    edge_cases = [(0, 0), (1, None), (2, 7), (None, 1), (9999, 0)]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [*enumerate(labels), *edge_cases]
    ).selectExpr("*", "'x' AS text")
    return with_conflicting_columns(make_documents_df(spark, texts)), labels_df


@pytest.fixture(scope="module")
def forest(training):
    return quality_rules.fit_rules(*training, max_examples=150)


@pytest.fixture(scope="module")
def discriminant(training):
    docs_df, labels_df = training
    return quality_classifier.fit_discriminant(
        quality_classifier.extract_features(docs_df), labels_df
    )


def scores(docs_df, model):
    return rows(
        quality_classifier.score_documents(
            quality_classifier.extract_features(docs_df), model
        )
    )


def reference_counts(content):
    words = split(content, fold_case=False)
    lines = [line for line in (content or "").split("\n") if split(line)]
    trigrams = windows(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", content or ""))
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 2 * len(repeated_positions) > len(words)


def test_counts_and_thresholds_match_reference(spark, forest):
    repeated_words = generate_words(1, 15) * 2
    texts = [
        *EDGE_CASE_TEXTS,
        *(text(generate_words(count, count)) for count in (49, 50)),
        *(text(repeated_words, generate_words(2, count)) for count in (29, 30)),
        text(generate_words(3, 200_000, vocabulary=60)),
    ]
    actual = rows(
        quality_rules.evaluate_quality(
            with_conflicting_columns(make_documents_df(spark, texts)), forest
        )
    )
    assert [row[1:7] for row in actual] == [
        reference_counts(content) for content in texts
    ]
    assert not any(base_failed and is_kept for *_, base_failed, is_kept, _ in actual)


def test_both_models_classify_unseen_texts_correctly(spark, forest, discriminant):
    texts, labels = zip(*make_labelled_texts(range(1000, 1100)))
    unseen_df = make_documents_df(spark, texts)
    assert rows(
        quality_rules.evaluate_quality(unseen_df, forest), "doc_id", "kept"
    ) == [*enumerate(labels)]
    assert tuple(score >= 0.7 for _, score in scores(unseen_df, discriminant)) == labels


def test_filter_evaluates_each_row_once_without_shuffle(spark, forest):
    good_text = text(generate_words(5, 80))
    records = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, None),
        (3, good_text.replace(" ", "### ")),
    ]
    filtered_df = quality_rules.keep_good(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, records)), forest
    )
    plan = physical_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert assert_columns_preserved(filtered_df) == records[:3]


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 3))
    signal = features[:, 0] - features[:, 1] + 0.3 * np.sin(20 * features).sum(axis=1)
    grid = np.linspace(0, 1, 50)

    def compute_deltas(model, feature_index):
        samples = np.repeat(features[:40], len(grid), axis=0)
        samples[:, feature_index] = np.tile(grid, 40)
        return np.diff(model.probability(samples).reshape(40, -1))

    constrained_model = fit_forest(features, (signal > 0).astype(int), [1, -1, 0])
    assert (
        compute_deltas(constrained_model, 0).min() >= -1e-12
        and compute_deltas(constrained_model, 0).max() > 0
    )
    assert (
        compute_deltas(constrained_model, 1).max() <= 1e-12
        and compute_deltas(constrained_model, 1).min() < 0
    )
    assert (
        compute_deltas(constrained_model, 2).min()
        < 0
        < compute_deltas(constrained_model, 2).max()
    )


def test_gaussian_log_density_from_cached_factors_matches_formula():
    rng = np.random.default_rng(0)
    points = rng.random((5, 4))
    covariance = np.cov(rng.random((4, 30)))
    centred = points - points[0]
    distances = np.einsum("ij,jk,ik->i", centred, np.linalg.inv(covariance), centred)
    expected = np.log(0.3) - np.log(np.linalg.det(covariance)) / 2 - distances / 2
    gaussian = quality_classifier.Gaussian.of(points[0], covariance, 0.3)
    assert gaussian.log_density(points) == pytest.approx(expected)


def test_scores_every_edge_case_row_from_text_only(spark, discriminant):
    records = [*enumerate(EDGE_CASE_TEXTS), (0, ""), (None, None)]
    actual = scores(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, records), "features"),
        discriminant,
    )
    assert len(actual) == len(records) and all(0 <= score <= 1 for _, score in actual)
    assert actual[:5] == [(None, 0), (0, 0), (0, 0), (1, 0), (2, 0)]


def test_empty_inputs_produce_neutral_models_and_empty_results(spark):
    empty_docs_df = make_documents_df(spark, [])
    empty_labels_df = make_df(spark, LABELS_SCHEMA, [])
    docs_df = make_documents_df(spark, [text(generate_words(1, 80))])
    forest = quality_rules.fit_rules(empty_docs_df, empty_labels_df)
    assert rows(quality_rules.evaluate_quality(docs_df, forest), "kept", "score") == [
        (True, 0.5)
    ]
    assert rows(quality_rules.evaluate_quality(empty_docs_df, forest)) == []
    model = quality_classifier.fit_discriminant(
        quality_classifier.extract_features(empty_docs_df), empty_labels_df
    )
    assert (scores(docs_df, model), scores(empty_docs_df, model)) == ([(0, 0.5)], [])


def test_classifier_keeps_high_scoring_rows_and_preserves_columns(spark):
    good_texts = [text(generate_words(seed, 80)) for seed in range(20)]
    bad_texts = [
        text([f"#{word}!!" for word in generate_words(seed, 80)]) for seed in range(20)
    ]
    texts = [*good_texts, *bad_texts, None, ""]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n < 20)) for n in range(0, 40, 2)]
    )
    docs_df = make_documents_df(spark, texts)
    model = quality_classifier.fit_discriminant(
        quality_classifier.extract_features(docs_df), labels_df
    )
    filtered_df = quality_classifier.filter_by_quality(
        with_conflicting_columns(docs_df), model
    )
    assert sorted(assert_columns_preserved(filtered_df)) == list(enumerate(good_texts))
    assert rows(quality_classifier.filter_by_quality(docs_df.limit(0), model)) == []
