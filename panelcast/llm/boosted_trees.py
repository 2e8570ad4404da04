"""A gradient-boosted tree classifier with monotonic constraints, stored as flat node arrays.

MLlib's boosted trees do not support these constraints, so training runs locally on a bounded
sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from panelcast.llm.learning import sigmoid


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. ``penalty`` is the L2 regularization on leaf values."""

    n_trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    n_bins: int = 128
    min_leaf_rows: int = 2
    penalty: float = 1.0


@dataclass(frozen=True)
class Forest:
    """A flattened tree ensemble. Right children are at ``left + 1``; leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, traversing all trees level by level."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (values > self.threshold[nodes])
        return sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: TreeSettings,
) -> Forest:
    """Fit the ensemble with logistic loss. ``labels`` must contain both classes.

    ``constraints`` gives each feature's monotonic constraint on the predicted probability: 1 for
    non-decreasing, -1 for non-increasing and 0 for unconstrained.
    """
    builder = _TreeBuilder(features, np.asarray(constraints), settings)
    prior = float(np.log(labels.mean() / (1 - labels.mean())))
    logits = np.full(len(labels), prior)
    roots = []
    for _ in range(settings.n_trees):
        probs = sigmoid(logits)
        roots.append(builder.add_tree(labels - probs, probs * (1 - probs), logits))
    columns = map(np.array, zip(*builder.nodes))
    return Forest(*columns, np.array(roots), settings.depth, prior)


class _TreeBuilder:
    """Builds trees on binned features, as one list of ``(feature, threshold, left, value)``."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, settings: TreeSettings
    ):
        self.directions = constraints[:, None]
        self.settings = settings
        self.nodes: list[tuple[int, float, int, float] | None] = []
        # Quantile bin edges resolve dense regions, while uniform edges cover sparse ones.
        quantiles = np.linspace(0, 1, settings.n_bins // 2)
        uniform_edges = np.linspace(
            features.min(axis=0), features.max(axis=0), len(quantiles)
        )
        self.edges = np.sort(
            np.vstack([np.quantile(features, quantiles, axis=0), uniform_edges]).T
        )
        self.bins = np.stack(list(map(np.searchsorted, self.edges, features.T)), axis=1)

    def add_tree(
        self, residuals: np.ndarray, hessians: np.ndarray, logits: np.ndarray
    ) -> int:
        """Build one tree, add its predictions to ``logits`` in place and return its root index."""
        root = len(self.nodes)
        self.nodes.append(None)
        stack = [(root, np.arange(len(logits)), self.settings.depth, (-np.inf, np.inf))]
        while stack:
            node, rows, depth, bounds = stack.pop()
            split = depth and self._best_split(
                rows, residuals[rows], hessians[rows], bounds
            )
            if not split:
                leaf_value = self._value(
                    residuals[rows].sum(), hessians[rows].sum(), bounds
                )
                self.nodes[node] = (
                    0,
                    np.inf,
                    node,
                    self.settings.learning_rate * leaf_value,
                )
                logits[rows] += self.settings.learning_rate * leaf_value
                continue
            feature, split_bin, midpoint = split
            left = len(self.nodes)
            left_mask = self.bins[rows, feature] <= split_bin
            self.nodes[node] = (feature, self.edges[feature, split_bin], left, 0.0)
            self.nodes += [None, None]
            # Enforce monotonicity by bounding the two subtrees' leaf values at the midpoint.
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            child_bounds = {1: (lower, upper), 0: (bounds, bounds), -1: (upper, lower)}
            left_bounds, right_bounds = child_bounds[self.directions[feature, 0]]
            stack.append((left, rows[left_mask], depth - 1, left_bounds))
            stack.append((left + 1, rows[~left_mask], depth - 1, right_bounds))
        return root

    def _value(
        self, residual: np.ndarray, hessian: np.ndarray, bounds: tuple
    ) -> np.ndarray:
        return np.clip(residual / (hessian + self.settings.penalty), *bounds)

    def _best_split(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple,
    ) -> tuple[int, int, float] | None:
        n_features, n_bins = self.edges.shape
        flat_bins = (self.bins[rows] + n_bins * np.arange(n_features)).ravel()
        weights = (
            np.repeat(residuals, n_features),
            np.repeat(hessians, n_features),
            None,
        )
        histograms = [
            np.bincount(flat_bins, weight, self.edges.size) for weight in weights
        ]
        left = np.reshape(histograms, (3, n_features, n_bins)).cumsum(axis=2)
        total = left[:, :, -1:]

        def score_leaf(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            value = self._value(stats[0], stats[1], bounds)
            return value, value * (
                2 * stats[0] - (stats[1] + self.settings.penalty) * value
            )

        (left_value, left_gain), (right_value, right_gain) = score_leaf(
            left
        ), score_leaf(total - left)
        is_valid = (
            np.minimum(left[2], total[2] - left[2]) >= self.settings.min_leaf_rows
        )
        is_valid &= self.directions * (right_value - left_value) >= 0
        gains = np.where(is_valid, left_gain + right_gain - score_leaf(total)[1], 0)
        if gains.max() < 1e-6:
            return None
        # Break ties by splitting in the middle of the widest gap (the most tied bins).
        is_best = gains >= gains.max() * (1 - 1e-9)
        feature = int(is_best.sum(axis=1).argmax())
        tied_bins = np.flatnonzero(is_best[feature])
        split_bin = int(tied_bins[len(tied_bins) // 2])
        return (
            feature,
            split_bin,
            (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2,
        )
