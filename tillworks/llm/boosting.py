"""Gradient-boosted trees for binary classification, small enough to serialise with a task."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tillworks.llm.batches import sigmoid

_BINS = 32
# Added to a node's Hessian sum, which shrinks leaves with few examples towards zero.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, where node ``n`` has children ``2n`` and ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Return each example's raw score: the sum of its leaf values across all trees."""
        tree_indices = np.arange(len(self.leaves))
        num_leaves = self.leaves.shape[1]
        nodes = np.ones((len(examples), len(tree_indices)), np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(
                examples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.thresholds[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - num_leaves].sum(axis=1)

    def probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each example."""
        return sigmoid(self.slope * self.margins(examples) + self.intercept)

    def calibrated(self, examples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated on holdout examples with Platt scaling (Platt, 1999)."""
        num_positive = labels.sum()
        num_negative = (~labels).sum()
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        inputs = np.column_stack([self.margins(examples), np.ones(len(labels))])
        weights = np.zeros(2)
        for _ in range(30):
            probs = sigmoid(inputs @ weights)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
            weights -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
        return replace(self, slope=weights[0], intercept=weights[1])


def fit_trees(
    examples: np.ndarray,
    labels: np.ndarray,
    count: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit ``count`` histogram-based trees, each by a Newton step on the ensemble's log loss."""
    edges = np.array([_bin_edges(values) for values in examples.T])
    bins = np.column_stack(
        [
            feature_edges.searchsorted(values)
            for feature_edges, values in zip(edges, examples.T)
        ]
    )
    features = np.zeros((count, 2**depth), np.intp)
    thresholds, leaves = np.zeros((2, count, 2**depth))
    margins = np.zeros(len(labels))
    rows = np.arange(len(labels))
    for tree in range(count):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(depth):
            feature, split_bin = _best_splits(
                bins, nodes, num_nodes, residuals, hessians
            )
            features[tree, num_nodes : 2 * num_nodes] = feature
            thresholds[tree, num_nodes : 2 * num_nodes] = edges[feature, split_bin]
            nodes = 2 * nodes + (bins[rows, feature[nodes]] > split_bin[nodes])
        residual_sum, hessian_sum = (
            np.bincount(nodes, stat, 2**depth) for stat in (residuals, hessians)
        )
        leaves[tree] = learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION)
        margins += leaves[tree, nodes]
    return BoostedTrees(features, thresholds, leaves)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edge of each bin. The last is infinite so that a node can stay unsplit."""
    return np.append(
        np.quantile(np.unique(values), np.linspace(0, 1, _BINS - 1)), np.inf
    )


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain feature and the left child's last bin for each node in a level."""
    shape = (num_nodes, bins.shape[1], _BINS)
    flat_indices = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * _BINS + bins
    ).ravel()
    residual_sum, hessian_sum = (
        np.bincount(flat_indices, stat.repeat(shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for stat in (residuals, hessians)
    )
    gain = residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
    gain += (residual_sum[..., -1:] - residual_sum) ** 2 / (
        hessian_sum[..., -1:] - hessian_sum + _L2_REGULARIZATION
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), _BINS)
