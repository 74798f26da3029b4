"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kerbline.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 120
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    min_leaf_rows: int = 3
    l2: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row, in which node i has children 2i + 1 and 2i + 2.

    A sample goes to the right child if its feature value exceeds the threshold. Nodes without a
    split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's class 1 probability, vectorised over all samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return sigmoid(
            self.bias + self.leaves[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Minimise log loss with Newton boosting. If either class is missing, fit only the bias."""
    num_positives = labels.sum()
    num_trees = settings.trees if 0 < num_positives < len(labels) else 0
    model = BoostedTrees(
        bias=float(np.log((num_positives + 1) / (len(labels) - num_positives + 1))),
        features=np.zeros((num_trees, 2**settings.depth - 1), np.int64),
        thresholds=np.full((num_trees, 2**settings.depth - 1), np.inf),
        leaves=np.zeros((num_trees, 2**settings.depth)),
    )
    if not num_trees:
        return model
    bin_edges = np.array(
        [_compute_bin_edges(column, settings.bins) for column in samples.T]
    )
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    logits = np.full(len(labels), model.bias)
    sample_ids = np.arange(len(labels))
    for tree_id in range(num_trees):
        predicted = sigmoid(logits)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        node_ids = np.zeros(len(labels), np.int64)
        for num_nodes in 2 ** np.arange(settings.depth):
            feature, split_bin = _find_best_splits(
                binned, node_ids, num_nodes, residuals, hessians, settings
            )
            model.features[tree_id, num_nodes - 1 : 2 * num_nodes - 1] = feature
            model.thresholds[tree_id, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                feature, split_bin
            ]
            node_ids = 2 * node_ids + (
                binned[feature[node_ids], sample_ids] > split_bin[node_ids]
            )
        residual_sum, hessian_sum = (
            np.bincount(node_ids, weights, 2**settings.depth)
            for weights in (residuals, hessians)
        )
        model.leaves[tree_id] = (
            settings.learning_rate * residual_sum / (hessian_sum + settings.l2)
        )
        logits += model.leaves[tree_id, node_ids]
    return model


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between values. The last edge is infinite."""
    values = np.append(np.unique(column), np.inf)
    quantiles = np.arange(1, num_bins + 1) / num_bins
    upper_indices = np.searchsorted(
        values, np.quantile(column, quantiles, method="lower")
    )
    return (values[upper_indices] + values[upper_indices + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node of a level."""
    histogram_indices = binned + node_ids * settings.bins

    def compute_child_sums(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, weights, num_nodes * settings.bins)
                for indices in histogram_indices
            ]
        )
        left = (
            histograms.reshape(len(binned), num_nodes, settings.bins)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return np.stack([left, left[:, :, -1:] - left])

    residual_sum, hessian_sum, count = map(
        compute_child_sums, (residuals, hessians, None)
    )
    gain = (residual_sum**2 / (hessian_sum + settings.l2)).sum(0) - residual_sum.sum(
        0
    ) ** 2 / (hessian_sum.sum(0) + settings.l2)
    gain = np.where(count.min(0) >= settings.min_leaf_rows, gain, 0).reshape(
        num_nodes, -1
    )
    feature, split_bin = np.divmod(gain.argmax(axis=1), settings.bins)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, settings.bins - 1)
