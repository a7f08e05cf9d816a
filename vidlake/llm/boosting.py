"""Array-backed gradient-boosted trees for binary classification with monotonic constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BINS = 64
L2_PENALTY = 1.0
MIN_LEAF_ROWS = 2


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """Trees of equal depth, one array row per tree. Node i has children 2i + 1 and 2i + 2.

    A sample goes right if its ``feature`` exceeds the ``threshold``, which is infinite for nodes
    without a split. Its log-odds are ``bias`` plus the ``value`` of every leaf it reaches.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict probabilities with a level-by-level traversal vectorised over rows and trees."""
        n_trees, n_nodes = self.value.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), np.intp)
        for _ in range(n_nodes.bit_length() - 1):
            feature_values = np.take_along_axis(
                features, self.feature[tree, node], axis=1
            )
            node = 2 * node + 1 + (feature_values > self.threshold[tree, node])
        return sigmoid(self.bias + self.value[tree, node].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    n_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss. With no rows, the model predicts 0.5.

    ``constraints`` holds one monotonic constraint per feature: 1 if the probability must be
    non-decreasing in that feature, -1 if non-increasing, and 0 if unconstrained.
    """
    edges = [_bin_edges(column) for column in features.T]
    binned = np.array(
        [np.searchsorted(col_edges, col) for col_edges, col in zip(edges, features.T)]
    )
    shape = (n_trees, 2 ** (depth + 1) - 1)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    forest = Forest(
        np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape), bias
    )
    margins = np.full(len(labels), bias)

    for tree in range(n_trees):
        probs = sigmoid(margins)
        grad_stats = np.array(
            [probs - labels, probs * (1 - probs), np.ones(len(labels))]
        )
        stack = [(0, np.arange(len(labels)), (-np.inf, np.inf))]
        while stack:
            node, rows, bounds = stack.pop()
            if node >= 2**depth - 1:
                step = (
                    learning_rate
                    * _best_leaf_value(grad_stats[:, rows].sum(axis=1), bounds)[0]
                )
                forest.value[tree, node] = step
                margins[rows] += step
            elif split := _best_split(
                binned[:, rows], grad_stats[:, rows], constraints, bounds
            ):
                feature, edge, left_bounds, right_bounds = split
                forest.feature[tree, node] = feature
                forest.threshold[tree, node] = edges[feature][edge]
                right_mask = binned[feature, rows] > edge
                stack.append((2 * node + 1, rows[~right_mask], left_bounds))
                stack.append((2 * node + 2, rows[right_mask], right_bounds))
            else:
                stack.append((2 * node + 1, rows, bounds))
    return forest


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    values = np.unique(column)
    if len(values) < 2:
        return np.empty(0)
    quantiles = np.quantile(
        column, np.linspace(0, 1, BINS * 3 // 4 - 1), method="lower"
    )
    widest_gaps = np.argsort(np.diff(values), kind="stable")[-BINS // 4 :]
    indices = np.union1d(
        np.searchsorted(values, quantiles).clip(max=len(values) - 2), widest_gaps
    )
    return (values[indices] + values[indices + 1]) / 2


def _best_leaf_value(
    sums: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf value within ``bounds`` that minimises the loss, and the resulting loss."""
    gradient, hessian = sums[0], sums[1] + L2_PENALTY
    value = np.clip(-gradient / hessian, *bounds)
    return value, gradient * value + hessian * value**2 / 2


def _best_split(
    binned: np.ndarray,
    grad_stats: np.ndarray,
    constraints: Sequence[int],
    bounds: tuple[float, float],
) -> tuple[int, int, tuple[float, float], tuple[float, float]] | None:
    """Return the feature, bin edge and child value bounds of the highest-gain split, if any.

    A constrained split divides the bounds between its children, so later splits stay monotonic.
    """
    histograms = np.array(
        [[np.bincount(bins, stat, BINS) for bins in binned] for stat in grad_stats]
    )
    left = histograms.cumsum(axis=2)
    total = left[:, :, -1:]
    left_value, left_loss = _best_leaf_value(left, bounds)
    right_value, right_loss = _best_leaf_value(total - left, bounds)
    is_valid = (right_value - left_value) * np.array(constraints)[:, None] >= 0
    is_valid &= np.minimum(left[2], total[2] - left[2]) >= MIN_LEAF_ROWS
    gains = np.where(
        is_valid, _best_leaf_value(total, bounds)[1] - left_loss - right_loss, 0
    )
    feature, edge = np.unravel_index(gains.argmax(), gains.shape)
    if gains[feature, edge] <= 1e-9:
        return None
    midpoint = (left_value[feature, edge] + right_value[feature, edge]) / 2
    lower = (bounds[0], midpoint)
    upper = (midpoint, bounds[1])
    child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
        constraints[feature]
    ]
    return feature, edge, *child_bounds
