"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2 = 1.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble whose nodes are stored in parallel arrays.

    A row moves from a node to ``left[node]``, or to ``left[node] + 1`` if its feature exceeds
    the threshold. A leaf has an infinite threshold and is its own left child, so every row can
    take the same number of steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, traversing all trees at once."""
        node = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[node], axis=1)
            node = self.left[node] + (feature_values > self.threshold[node])
        return sigmoid(self.bias + self.value[node].sum(axis=1))


@dataclass
class _Node:
    left: int
    value: float
    feature: int = 0
    threshold: float = np.inf


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    n_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
    min_samples_leaf: int = 2,
) -> Forest:
    """Fit a binary classifier by Newton boosting of the logistic loss on binned features.

    ``constraints`` holds one monotonic constraint per feature: 1 if the probability must be
    non-decreasing in that feature, -1 if non-increasing, and 0 for no constraint. With no training
    rows, the model always predicts 0.5.
    """
    edges = [_bin_edges(column) for column in features.T]
    bins = np.stack(
        [cuts.searchsorted(column) for cuts, column in zip(edges, features.T)], axis=1
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(features), bias)
    nodes: list[_Node] = []
    roots = []
    for _ in range(n_trees):
        predicted = sigmoid(logits)
        grad_stats = np.stack(
            [labels - predicted, predicted * (1 - predicted), np.ones(len(features))]
        )
        roots.append(len(nodes))
        nodes.append(
            _Node(len(nodes), grad_stats[0].sum() / (grad_stats[1].sum() + _L2))
        )
        stack = [(nodes[-1], np.arange(len(features)), (-np.inf, np.inf), max_depth)]
        while stack:
            node, row_ids, bounds, remaining_depth = stack.pop()
            split = remaining_depth and _best_split(
                bins[row_ids],
                grad_stats[:, row_ids],
                constraints,
                bounds,
                min_samples_leaf,
            )
            if not split:
                logits[row_ids] += learning_rate * node.value
                continue
            node.feature, last_bin, values = split
            node.left = len(nodes)
            goes_left = bins[row_ids, node.feature] <= last_bin
            feature_values = features[row_ids, node.feature]
            node.threshold = (
                feature_values[goes_left].max() + feature_values[~goes_left].min()
            ) / 2
            split_bounds = _child_bounds(
                bounds, values.mean(), constraints[node.feature]
            )
            for value, mask, child_bounds in zip(
                values, (goes_left, ~goes_left), split_bounds
            ):
                nodes.append(_Node(len(nodes), value))
                stack.append(
                    (nodes[-1], row_ids[mask], child_bounds, remaining_depth - 1)
                )
    return Forest(
        roots=np.array(roots),
        feature=np.array([node.feature for node in nodes]),
        threshold=np.array([node.threshold for node in nodes]),
        left=np.array([node.left for node in nodes]),
        value=np.array([learning_rate * node.value for node in nodes]),
        depth=max_depth,
        bias=bias,
    )


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return bin edges: half are quantiles, half are evenly spaced to cover gaps in the data."""
    if not len(column):
        return column
    steps = np.linspace(0, 1, _BINS // 2, endpoint=False)[1:]
    return np.unique(
        [np.quantile(column, steps), column.min() + steps * np.ptp(column)]
    )


def _best_split(
    bins: np.ndarray,
    grad_stats: np.ndarray,
    constraints: np.ndarray,
    bounds: tuple[float, float],
    min_samples_leaf: int,
) -> tuple[int, int, np.ndarray] | None:
    """Return the best (feature, last left bin, child values), or None if no split reduces loss."""
    n_features = bins.shape[1]
    flat_bins = (bins + _BINS * np.arange(n_features)).ravel()
    histogram = [
        np.bincount(flat_bins, stat.repeat(n_features), n_features * _BINS)
        for stat in grad_stats
    ]
    left = np.reshape(histogram, (3, n_features, _BINS)).cumsum(axis=2)
    gradient, hessian, count = np.stack([left, left[:, :, -1:] - left], axis=1)
    values = np.clip(gradient / (hessian + _L2), *bounds)
    gain = (2 * gradient * values - (hessian + _L2) * values**2).sum(axis=0)
    is_valid = (count.min(axis=0) >= min_samples_leaf) & (
        constraints[:, None] * (values[1] - values[0]) >= 0
    )
    gain = np.where(is_valid, gain - gain[:, -1:], 0)
    feature, last_bin = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (int(feature), int(last_bin), values[:, feature, last_bin])
        if gain.max() > 0
        else None
    )


def _child_bounds(
    bounds: tuple[float, float], midpoint: float, constraint: int
) -> list[tuple[float, float]]:
    """Return the left and right leaf-value bounds that enforce a split's monotonic constraint."""
    if constraint == 0:
        return [bounds, bounds]
    return [(bounds[0], midpoint), (midpoint, bounds[1])][::constraint]
