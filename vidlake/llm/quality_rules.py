"""Quality filtering with two fixed thresholds, followed by boosted trees over document statistics.

Evaluation takes a single pass over the texts and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline

from vidlake.llm import corpus, statistics
from vidlake.llm.boosting import Forest, fit_forest
from vidlake.llm.tasks import apply_text_udf
from vidlake.operators import frames

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_SCORE = 0.5

FEATURES = ("n_words", *statistics.RATIOS)
# Higher values of these features must never raise the score, even if the labels suggest otherwise.
MONOTONE_CONSTRAINTS = {
    "symbols": -1,
    "marks": -1,
    "stutters": -1,
    "repeat_words": -1,
    "dup_lines": -1,
}

_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_PSEUDOCOUNTS = {"n_words": 1, "word_chars": 1, "n_lines": 1}


def fit_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
) -> Forest:
    """Fit boosted trees on up to ``max_examples`` labelled documents, sampled uniformly by hash.

    ``labels`` has columns ``doc_id`` and ``quality`` (1 for good, 0 for bad); other values and
    nulls are ignored. A duplicate id counts once per label, using its maximum text. With no
    training examples, the model rejects nothing.
    """
    texts = corpus.select_texts_with_id(documents)
    valid_labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).distinct()
    )
    sampled_labels = frames.sample_by_hash(
        valid_labels.join(texts, "doc_id", "semi"), max_examples
    )
    grouped = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "quality"
    )

    def extract_features(chunk: list[bytes]) -> pa.Array:
        return pa.array(list(_build_feature_matrix(statistics.count(chunk))))

    features = apply_text_udf(extract_features, "array<double>", col("text")).alias(
        "features"
    )
    examples = grouped.agg(F.max("text").alias("text")).select(
        "doc_id", "quality", features
    )
    table = examples.toArrow().sort_by(
        [("doc_id", "ascending"), ("quality", "ascending")]
    )
    matrix = np.array(table["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    constraints = [monotone_constraints.get(name, 0) for name in FEATURES]
    return fit_forest(matrix, table["quality"].to_numpy(), constraints)


def evaluate_quality(
    documents: DataFrame, forest: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept`` and model ``score``.

    ``base_failed`` is true if a text has fewer than 50 words (including null and empty texts), or
    if more than half of its words are in repeated windows. Rows are evaluated independently, even
    if their id is null or duplicated.
    """
    return documents.select("doc_id", inline(array(_verdict_column(forest, min_score))))


def keep_good(
    documents: DataFrame, forest: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to the rows that ``evaluate_quality`` marks as ``kept``, preserving all columns."""
    temp_column = corpus.temp_column_name(documents)
    evaluated = frames.with_column_evaluated_once(
        documents, temp_column, _verdict_column(forest, min_score).kept
    )
    return evaluated.filter(col(temp_column)).drop(temp_column)


def _build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [counts["n_words"], statistics.compute_ratios(counts, _PSEUDOCOUNTS)]
    )


def _verdict_column(forest: Forest, min_score: float) -> Column:
    def evaluate_chunk(chunk: list[bytes]) -> pa.Array:
        counts = statistics.count(chunk)
        repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        failed = (counts["n_words"] < MIN_WORDS) | repetitive
        score = forest.probability(_build_feature_matrix(counts))
        columns = {name: counts[name] for name in _REPORTED_COUNTS}
        columns |= {
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "score": score,
        }
        return pa.record_batch(columns).to_struct_array()

    count_fields = ", ".join(f"{name} long" for name in _REPORTED_COUNTS)
    schema = f"{count_fields}, base_failed boolean, kept boolean, score double"
    return apply_text_udf(evaluate_chunk, schema, col("text"))
