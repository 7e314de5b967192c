"""Gradient-boosted trees (Friedman, 2001) that are fitted on a small sample and run as SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEAF_PENALTY = 1.0
_MIN_GAIN = 0.5
_CALIBRATION_STEPS = 100


@dataclass(frozen=True)
class Split:
    """An internal tree node, whose children are further splits or leaf values."""

    feature: int
    limit: float
    at_most: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose sum, times ``slope`` plus ``intercept``, is the calibrated log-odds."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        rounds: int,
        depth: int,
        rate: float = 0.5,
    ) -> "BoostedTrees":
        """Fit the ensemble by minimising logistic loss, with one damped Newton step per tree."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(rounds):
            probs = _sigmoid(margins)
            trees.append(
                _grow_tree(features, labels - probs, probs * (1 - probs), depth, rate)
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated on held-out rows, using the smoothed targets of Platt (1999)."""
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack([self._margins(features), np.ones(len(labels))])
        weights = np.zeros(2)
        for _ in range(_CALIBRATION_STEPS):
            probs = _sigmoid(design @ weights)
            hessian = (
                design.T * probs * (1 - probs)
            ) @ design + _LEAF_PENALTY * np.eye(2)
            weights += np.linalg.solve(hessian, design.T @ (targets - probs))
        return BoostedTrees(self.trees, *weights.tolist())

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        return _sigmoid(self.slope * self._margins(features) + self.intercept)

    def probability(self, features: Sequence[Column]) -> Column:
        """Return the same probability as ``predict``, as a Spark expression."""

        def tree_to_expr(node: Split | float) -> Column:
            if not isinstance(node, Split):
                return lit(node)
            left_branch = when(
                features[node.feature] <= node.limit, tree_to_expr(node.at_most)
            )
            return left_branch.otherwise(tree_to_expr(node.above))

        margin = sum(map(tree_to_expr, self.trees), lit(0.0))
        return 1 / (1 + exp(-self.slope * margin - self.intercept))

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, Split):
        return node
    child_predictions = _predict_tree(node.at_most, features), _predict_tree(
        node.above, features
    )
    return np.where(features[:, node.feature] <= node.limit, *child_predictions)


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    weights: np.ndarray,
    depth: int,
    rate: float,
) -> Split | float:
    """Grow a tree by greedy splitting. Features must be small non-negative integers."""
    residual, weight = residuals.sum(), weights.sum()
    best_gain = residual**2 / (weight + _LEAF_PENALTY) + _MIN_GAIN
    best_split = None
    for feature, values in enumerate(features.T if depth and len(features) else ()):
        left_residual = np.cumsum(np.bincount(values, residuals))
        left_weight = np.cumsum(np.bincount(values, weights))
        gains = left_residual**2 / (left_weight + _LEAF_PENALTY)
        gains += (residual - left_residual) ** 2 / (
            weight - left_weight + _LEAF_PENALTY
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(rate * residual / (weight + _LEAF_PENALTY))
    left_mask = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], residuals[mask], weights[mask], depth - 1, rate)
        for mask in (left_mask, ~left_mask)
    )
    return Split(*best_split, *children)
