"""Regularised quadratic discriminant analysis on document statistics (Friedman, 1989).

Good and bad documents are each modelled as a Gaussian. Bad documents differ from good prose in
many directions, so a quadratic decision boundary fits well. Fitting sums moments over all labelled
documents in a single aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from vidlake.llm import corpus, statistics
from vidlake.llm.boosting import sigmoid
from vidlake.llm.tasks import apply_arrow_udf, apply_text_udf
from vidlake.operators import frames

DIMENSIONS = len(statistics.RATIOS)
VARIANCE_FLOOR = 1e-4
MIN_SCORE = 0.7

# Additive smoothing with the counts of one line of typical prose, so that a single unusual word
# does not give a short text extreme feature values.
_PSEUDOCOUNTS = {
    "n_lines": 1,
    "n_words": 10,
    "word_chars": 50,
    "n_capitals": 1,
    "n_stops": 1.5,
    "n_short_words": 4,
}


@dataclass(frozen=True)
class Gaussian:
    """A per-class Gaussian. ``whitening`` is the inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_weight - mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    bad: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.good.log_density(features) - self.bad.log_density(features))


def extract_features(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``features``, the square roots of its text's ratios.

    The square root stabilises the variance across rare and common events. A null text, or one
    without words, has null features.
    """
    return documents.select("doc_id", _features_column().alias("features"))


def fit_discriminant(
    features: DataFrame, labels: DataFrame, pooling: float = 0.3, shrinkage: float = 0.2
) -> Discriminant:
    """Fit the model on rows with non-null features and a ``quality`` of 0 or 1 in ``labels``.

    Each class's covariance is shrunk by ``pooling`` towards the pooled covariance, and then by
    ``shrinkage`` towards its own diagonal. Duplicate labels count once. If either class has no
    examples, the model ignores the features and predicts the smoothed fraction of good labels.
    """
    valid_labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).distinct()
    )
    valid_features = frames.filter_not_null(
        features.select("doc_id", "features"), "features"
    )
    moments = _compute_moments(
        frames.join_lookup(valid_features, valid_labels, "doc_id")
    )
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        zero_mean = np.zeros(DIMENSIONS)
        identity = np.eye(DIMENSIONS)
        return Discriminant(
            *(Gaussian.of(zero_mean, identity, prior) for prior in priors)
        )

    averages = moments / counts[:, None, None]
    means = averages[:, 0, 1:]
    covariances = averages[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
    pooled = np.average(covariances, axis=0, weights=counts)
    blended = (1 - pooling) * covariances + pooling * pooled
    diagonal = (shrinkage * blended + VARIANCE_FLOOR) * np.eye(DIMENSIONS)
    return Discriminant(
        *map(Gaussian.of, means, (1 - shrinkage) * blended + diagonal, priors)
    )


def score_documents(features: DataFrame, model: Discriminant) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that the document is good.

    Each row is scored independently, even if its id is null or duplicated. A text without words
    scores 0.
    """
    return features.select(
        "doc_id", _score_column(model, col("features")).alias("score")
    )


def filter_by_quality(
    documents: DataFrame, model: Discriminant, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that ``score_documents`` would score at least ``min_score``.

    Runs in a single pass and preserves all columns.
    """
    temp_col = corpus.temp_column_name(documents)
    scored = frames.with_column_evaluated_once(
        documents, temp_col, _score_column(model, _features_column())
    )
    return scored.filter(col(temp_col) >= min_score).drop(temp_col)


def _features_column() -> Column:
    def compute_features(chunk: list[bytes]) -> pa.Array:
        counts = statistics.count(chunk)
        features = np.sqrt(statistics.compute_ratios(counts, _PSEUDOCOUNTS))
        return pa.array(
            list(features), pa.list_(pa.float64()), mask=counts["n_words"] == 0
        )

    return apply_text_udf(compute_features, "array<double>", col("text"))


def _score_column(model: Discriminant, features_col: Column) -> Column:
    def score_batch(features: pa.Array) -> pa.Array:
        scores = np.zeros(len(features))
        values = features.flatten().to_numpy()
        scores[np.asarray(features.is_valid())] = model.probability(
            values.reshape(-1, DIMENSIONS)
        )
        return pa.array(scores)

    return apply_arrow_udf(score_batch, "double", features_col)


def _compute_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, features) per class, giving count, sums and second moments."""
    terms = [lit(1.0), *(col("features")[index] for index in range(DIMENSIONS))]
    rows, columns = np.triu_indices(len(terms))
    sums = array(
        *(F.sum(terms[row] * terms[column]) for row, column in zip(rows, columns))
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for label, values in examples.groupBy("quality").agg(sums).collect():
        moments[int(label), rows, columns] = moments[int(label), columns, rows] = values
    return moments
