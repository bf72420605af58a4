"""Histogram-based gradient-boosted trees for binary classification, with isotonic calibration.

Both models are fitted on a size-limited feature matrix computed by Spark. Each is stored as a few flat
arrays, small enough to serialize with every task.
"""

import math
from dataclasses import dataclass

import numpy as np

_NO_BOUND = 1e9


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient boosting.

    Each tree samples a ``feature_share`` fraction of the features, to avoid overfitting one feature on a few rows.
    If ``monotone`` is set, increasing a feature value never decreases the margin.
    """

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    min_leaf_rows: int = 2
    l2: float = 1.0
    feature_share: float = 1.0
    monotone: bool = False


@dataclass(frozen=True)
class BoostedTreesModel:
    """Complete binary trees of equal depth in flat arrays; node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A node with no useful split has an infinite threshold, which routes every row to its left child.
    """

    depth: int
    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row. Traversal is vectorized over rows and trees, one level at a time."""
        roots = np.arange(0, len(self.value), _node_count(self.depth))
        node = np.zeros((len(features), len(roots)), np.intp)
        for _ in range(self.depth):
            feature_values = np.take_along_axis(
                features, self.feature[roots + node], axis=1
            )
            node = 2 * node + 1 + (feature_values > self.threshold[roots + node])
        return self.bias + self.value[roots + node].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margin(features))


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise linear mapping from margins to observed positive rates."""

    margins: np.ndarray
    shares: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.shares)


def fit_gradient_boosting(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> BoostedTreesModel:
    """Fit trees with Newton steps on the logistic loss. Fall back to the smoothed base rate if a class is missing."""
    positives = labels.sum()
    bias = float(np.log((positives + 0.5) / (len(labels) - positives + 0.5)))
    shape = (
        config.trees if 0 < positives < len(labels) else 0,
        _node_count(config.depth),
    )
    feature = np.zeros(shape, np.intp)
    threshold = np.full(shape, np.inf)
    value = np.zeros(shape)
    edges = np.array([_compute_bin_edges(column, config.bins) for column in features.T])
    binned = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(edges, features.T, strict=True)]
    )
    row_indices = np.arange(len(labels))
    margin = np.full(len(labels), bias)
    rng = np.random.default_rng(0)
    for tree in range(shape[0]):
        predicted = _sigmoid(margin)
        gradient = labels - predicted
        hessian = predicted * (1 - predicted)
        sampled_features = np.sort(
            rng.permutation(len(edges))[: math.ceil(config.feature_share * len(edges))]
        )
        binned_subset = binned[:, sampled_features]
        node = np.zeros(len(labels), np.intp)
        bounds = np.array([-_NO_BOUND, _NO_BOUND])
        for num_nodes in (2**level for level in range(config.depth)):
            column, last_left_bin, bounds = _find_best_splits(
                binned_subset, node, bounds, gradient, hessian, config
            )
            feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = sampled_features[column]
            threshold[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                sampled_features[column], last_left_bin
            ]
            node = 2 * node + (
                binned_subset[row_indices, column[node]] > last_left_bin[node]
            )
        num_leaves = 2**config.depth
        leaf_values = np.bincount(node, gradient, num_leaves) / (
            np.bincount(node, hessian, num_leaves) + config.l2
        )
        leaf_values = (
            np.clip(leaf_values, bounds[:-1], bounds[1:])
            if config.monotone
            else leaf_values
        )
        value[tree, num_leaves - 1 :] = config.learning_rate * leaf_values
        margin += config.learning_rate * leaf_values[node]
    return BoostedTreesModel(
        config.depth, bias, feature.ravel(), threshold.ravel(), value.ravel()
    )


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
    """Fit a calibrator with the pool adjacent violators algorithm. For empty input, every margin maps to zero."""
    if not len(labels):
        return IsotonicCalibrator(np.zeros(1), np.zeros(1))
    unique_margins, inverse_indices, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, count in zip(
        unique_margins, np.bincount(inverse_indices, labels), counts, strict=True
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, previous_positives, previous_count = pools.pop()
            positives = positives + previous_positives
            count = count + previous_count
        pools.append((low, high, positives, count))
    pool_stats = np.array(pools)
    return IsotonicCalibrator(
        pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
    )


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges at midpoints that divide the distinct values evenly, padded with infinity."""
    distinct = np.unique(column)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= num_bins:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, num_bins - 1).astype(int)
        ]
    return np.concatenate([midpoints, np.full(num_bins - len(midpoints), np.inf)])


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    bounds: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the best split for each node in a tree level using gradient histograms.

    Return each node's split feature and last left bin, along with the bounds for the next level. In a monotone
    tree, all leaf values under node ``n`` lie between ``bounds[n]`` and ``bounds[n + 1]``.
    """
    num_nodes = len(bounds) - 1
    num_features = binned.shape[1]
    num_bins = config.bins
    histogram_index = (
        (node[:, None] * num_features + np.arange(num_features)) * num_bins + binned
    ).ravel()

    def sum_by_child(weights: np.ndarray | None) -> np.ndarray:
        left = (
            np.bincount(histogram_index, weights, num_nodes * num_features * num_bins)
            .reshape(num_nodes, num_features, num_bins)
            .cumsum(axis=2)
        )
        return np.stack([left, left[:, :, -1:] - left]).reshape(2, num_nodes, -1)

    grad_sum = sum_by_child(np.repeat(gradient, num_features))
    hess_sum = sum_by_child(np.repeat(hessian, num_features)) + config.l2
    child_values = grad_sum / hess_sum
    is_valid = sum_by_child(None).min(axis=0) >= config.min_leaf_rows
    if config.monotone:
        child_values = np.clip(child_values, bounds[:-1, None], bounds[1:, None])
        is_valid &= child_values[0] <= child_values[1]
    split_score = (2 * grad_sum * child_values - hess_sum * child_values**2).sum(axis=0)
    gain = np.where(is_valid, split_score - split_score[:, -1:], 0)
    is_split = gain.max(axis=1) > 1e-9
    best_split = np.where(is_split, gain.argmax(axis=1), num_bins - 1)
    midpoints = np.where(
        is_split,
        child_values[:, np.arange(num_nodes), best_split].mean(axis=0),
        bounds[1:],
    )
    return *np.divmod(best_split, num_bins), np.insert(
        bounds, np.arange(1, num_nodes + 1), midpoints
    )


def _node_count(depth: int) -> int:
    return 2 ** (depth + 1) - 1


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margin / 2))
