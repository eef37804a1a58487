"""Gradient-boosted trees for log-odds, with level-wise histogram splitting (Friedman, 2001)."""

from __future__ import annotations

import numpy as np

from appgauge.llm.models.logistic import sigmoid
from appgauge.llm.models.trees import TreeEnsemble

_NUM_BINS = 32
# Rows whose absolute residual is at least this multiple of the mean are always sampled. The
# remaining rows are subsampled and reweighted.
_HARD_ROW = 4


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 100,
    max_depth: int = 8,
    learning_rate: float = 0.25,
    l2: float = 4.0,
    feature_fraction: float = 0.5,
    seed: int = 0,
) -> TreeEnsemble:
    """Fit an ensemble that predicts the log-odds of label 1, one log-loss Newton step per tree.

    Args:
        feature_fraction: Fraction of features sampled for each tree, which keeps the ensemble
            from relying on only a few features.
    """
    rng = np.random.default_rng(seed)
    edges = np.array([_bin_edges(column) for column in features.T])
    bins = np.array(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(edges, features.T)]
    )
    trees = TreeEnsemble.unsplit(num_trees, max_depth)
    log_odds = np.zeros(len(features))
    for tree in range(num_trees):
        probs = sigmoid(log_odds)
        derivatives = np.stack([labels - probs, probs * (1 - probs)])
        abs_residuals = np.abs(derivatives[0]) + 1e-12
        sample_probs = np.minimum(abs_residuals / (_HARD_ROW * abs_residuals.mean()), 1)
        sampled_rows = np.flatnonzero(rng.random(len(features)) < sample_probs)
        sampled_features = rng.permutation(len(bins))[
            : max(round(feature_fraction * len(bins)), 1)
        ]
        sampled_bins = bins[sampled_features].take(sampled_rows, axis=1)
        weighted_derivatives = (derivatives / sample_probs).take(sampled_rows, axis=1)

        node = np.zeros(len(features), np.int64)
        for width in (1 << level for level in range(max_depth)):
            offsets = node[sampled_rows] * _NUM_BINS
            gains = np.hstack(
                [
                    _split_gains(offsets + column, weighted_derivatives, width, l2)
                    for column in sampled_bins
                ]
            )
            best_feature, split_bin = np.divmod(gains.argmax(1), _NUM_BINS)
            feature = sampled_features[best_feature]
            split_bin = np.where(gains.max(1) > 1e-6, split_bin, _NUM_BINS - 1)
            trees.feature[tree, width : 2 * width] = feature
            trees.threshold[tree, width : 2 * width] = edges[feature, split_bin]
            node = 2 * node + (
                bins[feature[node], np.arange(len(features))] > split_bin[node]
            )
        residual_sums, hessian_sums = (
            np.bincount(node, values, 1 << max_depth) for values in derivatives
        )
        trees.leaf_value[tree] = learning_rate * residual_sums / (hessian_sums + l2)
        log_odds += trees.leaf_value[tree, node]
    return trees


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, midway between observed values. The last edge is infinite."""
    values = np.unique(column)
    lower_indices = np.arange(len(values) - 1)
    if len(values) > _NUM_BINS:
        quantiles = np.quantile(
            column, np.arange(1, _NUM_BINS) / _NUM_BINS, method="lower"
        )
        lower_indices = np.unique(
            np.minimum(np.searchsorted(values, quantiles), len(values) - 2)
        )
    edges = (values[lower_indices] + values[lower_indices + 1]) / 2
    return np.concatenate([edges, np.full(_NUM_BINS - len(edges), np.inf)])


def _split_gains(
    histogram_indices: np.ndarray, derivatives: np.ndarray, num_nodes: int, l2: float
) -> np.ndarray:
    """Return the loss reduction from splitting each node at each bin's upper edge."""
    residual_sums, hessian_sums = (
        np.bincount(histogram_indices, values, num_nodes * _NUM_BINS)
        .reshape(num_nodes, _NUM_BINS)
        .cumsum(1)
        for values in derivatives
    )
    left = residual_sums**2 / (hessian_sums + l2)
    right = (residual_sums[:, -1:] - residual_sums) ** 2 / (
        hessian_sums[:, -1:] - hessian_sums + l2
    )
    return left + right - left[:, -1:]
