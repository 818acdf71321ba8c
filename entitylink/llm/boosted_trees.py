"""Histogram-based gradient-boosted trees for binary classification (Friedman 2001; Ke et al. 2017)."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `min_weight` is the minimum Hessian sum required in each child of a split.

    Each tree is trained on a random fraction `feature_share` of the features. With few labels, many features split
    equally well, and subsampling makes the model use all of them.
    """

    trees: int = 100
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_weight: float = 0.1
    min_gain: float = 0.1
    feature_share: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row of each array. The children of node i are 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the threshold. Nodes that do not split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample. Traversal is vectorised over samples and trees, level by level."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(samples), num_trees), dtype=np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return _logistic(
            self.bias + self.leaves[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit an ensemble by minimising logistic loss on 0/1 `labels`. With no samples, the model always predicts 0.5."""
    if len(samples) == 0:
        return BoostedTrees(
            0.0, np.zeros((0, 0), dtype=np.intp), np.zeros((0, 0)), np.zeros((0, 1))
        )
    bin_edges = np.quantile(
        samples, np.arange(1, params.bins) / params.bins, axis=0, method="midpoint"
    ).T
    bin_edges = np.column_stack([bin_edges, np.full(len(bin_edges), np.inf)])
    binned = np.stack(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, samples.T)]
    )

    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    trees = []
    rng = np.random.default_rng(params.seed)
    for _ in range(params.trees):
        probs = _logistic(margins)
        feature_subset = rng.permutation(len(binned))[
            : math.ceil(params.feature_share * len(binned))
        ]
        features, split_bins, leaf_values, leaf_ids = _grow_tree(
            binned[feature_subset], labels - probs, probs * (1 - probs), params
        )
        margins += leaf_values[leaf_ids]
        trees.append(
            (
                feature_subset[features],
                bin_edges[feature_subset[features], split_bins],
                leaf_values,
            )
        )
    return BoostedTrees(bias, *map(np.stack, zip(*trees)))


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, ...]:
    """Grow one tree and return each internal node's feature and last left bin, the leaf values, and each sample's leaf."""
    sample_ids = np.arange(binned.shape[1])
    node_ids, features, split_bins = np.zeros_like(sample_ids), [], []
    for level in range(params.depth):
        flat_bins = binned + node_ids * params.bins
        shape = (1 << level, params.bins)
        feature, split_bin = _find_best_splits(
            _build_histograms(flat_bins, residuals, shape),
            _build_histograms(flat_bins, hessians, shape),
            params,
        )
        node_ids = 2 * node_ids + (
            binned[feature[node_ids], sample_ids] > split_bin[node_ids]
        )
        features.append(feature)
        split_bins.append(split_bin)
    residual_sum, hessian_sum = (
        np.bincount(node_ids, values, 1 << params.depth)
        for values in (residuals, hessians)
    )
    return (
        np.concatenate(features),
        np.concatenate(split_bins),
        params.learning_rate * residual_sum / (hessian_sum + params.l2),
        node_ids,
    )


def _build_histograms(
    flat_bins: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Sum `values` by node, feature and bin."""
    return np.stack(
        [
            np.bincount(feature_bins, values, shape[0] * shape[1]).reshape(shape)
            for feature_bins in flat_bins
        ],
        axis=1,
    )


def _find_best_splits(
    residual_hist: np.ndarray, hessian_hist: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin with the highest gain for each node. If no split exceeds `min_gain`, all bins go left."""

    def score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + params.l2)

    left_residual = residual_hist.cumsum(axis=2)
    left_hessian = hessian_hist.cumsum(axis=2)
    total_residual = left_residual[..., -1:]
    total_hessian = left_hessian[..., -1:]
    gains = (
        score(left_residual, left_hessian)
        + score(total_residual - left_residual, total_hessian - left_hessian)
        - score(total_residual, total_hessian)
    )
    gains[
        np.minimum(left_hessian, total_hessian - left_hessian) < params.min_weight
    ] = 0
    gains = gains.reshape(len(gains), -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(
        gains.max(axis=1) > params.min_gain, split_bin, params.bins - 1
    )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
