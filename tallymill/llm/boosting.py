"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Each tree is a complete binary tree in heap layout: node ``n`` has children ``2n + 1`` and
``2n + 2``. This lets all rows traverse all trees with one array operation per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class GradientBoostedTrees:
    """An ensemble storing each tree's split ``features``, ``thresholds`` and leaf values."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of a feature matrix."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.prior + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    *,
    features_per_tree: int,
    trees: int = 120,
    depth: int = 4,
    learning_rate: float = 0.1,
    min_leaf_rows: int = 2,
    seed: int = 0,
) -> GradientBoostedTrees:
    """Fit boosted trees with logistic loss. With no training rows, the model predicts 0.5.

    Each tree uses a seeded random subset of the features. Smaller subsets limit the influence of
    any single feature.
    """
    edges = np.array([_compute_bin_edges(values) for values in samples.T])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )
    model = GradientBoostedTrees(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((trees, 2**depth - 1), np.int64),
        thresholds=np.zeros((trees, 2**depth - 1)),
        leaves=np.zeros((trees, 2**depth)),
    )

    rng = np.random.default_rng(seed)
    margins = np.full(len(labels), model.prior)
    for tree_id in range(trees):
        probs = _sigmoid(margins)
        gradients, hessians = labels - probs, probs * (1 - probs)
        sampled_features = rng.permutation(len(bins))[:features_per_tree]
        sampled_bins, nodes = bins[sampled_features], np.zeros(len(labels), np.int64)
        for level in range(depth):
            best, split_bins = _find_best_splits(
                sampled_bins, nodes, 2**level, gradients, hessians, min_leaf_rows
            )
            features = sampled_features[best]
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree_id, level_slice] = features
            model.thresholds[tree_id, level_slice] = edges[features, split_bins]
            nodes = 2 * nodes + (
                bins[features[nodes], np.arange(len(nodes))] > split_bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, values, 2**depth) for values in (gradients, hessians)
        )
        model.leaves[tree_id] = (
            learning_rate * grad_sum / (hess_sum + _L2_REGULARIZATION)
        )
        margins += model.leaves[tree_id, nodes]
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Place bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    quantiles = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(values), _NUM_BINS * 3 // 4)
    )
    gaps = np.union1d(
        quantiles, np.argsort(-np.diff(distinct), kind="stable")[: _NUM_BINS // 4 - 1]
    )
    gaps = gaps[gaps < len(distinct) - 1]
    midpoints = (distinct[gaps] + distinct[gaps + 1]) / 2
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child.

    If no split has positive gain, all rows go to the left child.
    """
    hist_indices = nodes * _NUM_BINS + bins

    def left_sums(values: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, values, num_nodes * _NUM_BINS)
                for indices in hist_indices
            ]
        )
        return (
            histograms.reshape(len(bins), num_nodes, _NUM_BINS)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + _L2_REGULARIZATION)

    left_grad = left_sums(gradients)
    left_hess = left_sums(hessians)
    left_count = left_sums(None)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    total_count = left_count[..., -1:]
    gains = score_leaf(left_grad, left_hess) + score_leaf(
        total_grad - left_grad, total_hess - left_hess
    )
    gains -= score_leaf(total_grad, total_hess)
    gains[np.minimum(left_count, total_count - left_count) < min_leaf_rows] = 0
    gains = gains.reshape(num_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return features, np.where(gains.max(axis=1) > 0, split_bins, _NUM_BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
