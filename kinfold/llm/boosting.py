"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np


class BoostingConfig(NamedTuple):
    """Hyperparameters for gradient boosting."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 1.0
    min_leaf_weight: float = 0.25
    feature_share: float = 0.5
    seed: int = 0


class TreeEnsemble(NamedTuple):
    """Complete binary trees, one per array row. The children of node n are 2n + 1 and 2n + 2.

    A sample goes right if its value for the node's feature exceeds the node's threshold. Nodes
    with no positive-gain split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict class 1 probabilities, traversing all trees for all samples level by level."""
        (num_trees, num_internal_nodes), sample_idx = (
            self.features.shape,
            np.arange(len(samples))[:, None],
        )
        tree_idx = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            goes_right = (
                samples[sample_idx, self.features[tree_idx, nodes]]
                > self.thresholds[tree_idx, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return sigmoid(
            self.bias + self.leaves[tree_idx, nodes - num_internal_nodes].sum(axis=1)
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> TreeEnsemble:
    """Fit trees by minimizing logistic loss with Newton steps. With no samples, predict 0.5."""
    num_internal_nodes = 2**config.depth - 1
    num_features = samples.shape[1]
    ensemble = TreeEnsemble(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((config.trees, num_internal_nodes), np.intp),
        thresholds=np.full((config.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((config.trees, num_internal_nodes + 1)),
    )
    edges = np.array([_compute_bin_edges(column, config.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    rng = np.random.default_rng(config.seed)
    margins = np.full(len(samples), ensemble.bias)
    for tree_idx in range(config.trees):
        predictions = sigmoid(margins)
        grad_hess = np.array([predictions - labels, predictions * (1 - predictions)])
        sampled_features = rng.permutation(num_features)[
            : max(round(num_features * config.feature_share), 1)
        ]
        nodes = np.zeros(len(samples), np.intp)
        for num_nodes in 2 ** np.arange(config.depth):
            feature_idx, split_bins = _find_best_splits(
                binned[sampled_features], nodes, num_nodes, grad_hess, config
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            split_features = sampled_features[feature_idx]
            ensemble.features[tree_idx, level] = split_features
            ensemble.thresholds[tree_idx, level] = edges[split_features, split_bins]
            nodes = 2 * nodes + (
                binned[split_features[nodes], np.arange(len(samples))]
                > split_bins[nodes]
            )
        gradient, hessian = (
            np.bincount(nodes, weights, num_internal_nodes + 1) for weights in grad_hess
        )
        ensemble.leaves[tree_idx] = (
            -config.learning_rate * gradient / (hessian + config.ridge)
        )
        margins += ensemble.leaves[tree_idx, nodes]
    return ensemble


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute upper bin edges: half quantiles, half evenly spaced to cover gaps in the data."""
    edges = np.full(num_bins, np.inf)
    if len(values):
        fractions = np.arange(1, num_bins // 2) / (num_bins // 2)
        unique_edges = np.unique(
            [np.quantile(values, fractions), values.min() + fractions * np.ptp(values)]
        )
        edges[: len(unique_edges)] = unique_edges
    return edges


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    grad_hess: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = nodes * config.bins + binned
    histogram_size = num_nodes * config.bins
    histograms = np.array(
        [
            [
                np.bincount(indices, weights, histogram_size)
                for indices in histogram_indices
            ]
            for weights in grad_hess
        ]
    )
    left = (
        histograms.reshape(2, len(binned), num_nodes, config.bins)
        .swapaxes(1, 2)
        .cumsum(axis=3)
    )
    parent = left[..., -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.ridge)

    is_valid_split = np.minimum(left[1], right[1]) >= config.min_leaf_weight
    gains = (
        (score_node(left) + score_node(right) - score_node(parent)) * is_valid_split
    ).reshape(num_nodes, -1)
    feature_idx, split_bins = np.divmod(gains.argmax(axis=1), config.bins)
    return feature_idx, np.where(gains.max(axis=1) > 0, split_bins, config.bins - 1)
