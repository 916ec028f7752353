"""Gradient-boosted trees trained on a small sample and evaluated as a Spark expression."""

from __future__ import annotations

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TREES_SCHEMA = (
    "array<struct<features: array<int>, limits: array<int>, leaves: array<double>>>"
)


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees of equal depth.

    Node n has children 2n + 1 and 2n + 2; values above its split threshold go to the latter.
    """

    trees: list[dict[str, list]]
    depth: int

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        count: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit with Newton boosting on logistic loss. Features must be small non-negative integers."""
        margin, trees = np.zeros(len(y)), []
        for _ in range(count):
            probabilities = sigmoid(margin)
            residual, hessian = y - probabilities, probabilities * (1 - probabilities)
            node, features, thresholds = np.zeros(len(y), int), [], []
            for level in range(depth):
                feature, threshold = _find_best_splits(
                    x, node, 1 << level, residual, hessian
                )
                node = 2 * node + (
                    x[np.arange(len(y)), feature[node]] > threshold[node]
                )
                features += feature.tolist()
                thresholds += threshold.tolist()
            leaf_sums = [
                np.bincount(node, values, 1 << depth) for values in (residual, hessian)
            ]
            leaves = learning_rate * leaf_sums[0] / (leaf_sums[1] + 1)
            margin += leaves[node]
            trees.append(
                {"features": features, "limits": thresholds, "leaves": leaves.tolist()}
            )
        return cls(trees, depth)

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of a feature matrix."""
        total = np.zeros(len(x))
        for tree in self.trees:
            features, thresholds, leaves = map(np.array, tree.values())
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = (
                    2 * node
                    + 1
                    + (x[np.arange(len(x)), features[node]] > thresholds[node])
                )
            total += leaves[node - len(features)]
        return total

    def margin(self, features: Column) -> Column:
        """Predict the log-odds for a feature array column. The trees are one query plan literal."""

        def get_leaf_value(tree: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                exceeds_threshold = features[tree.features[node]] > tree.limits[node]
                return 2 * node + 1 + exceeds_threshold.cast("int")

            leaf_node = F.aggregate(
                F.array_repeat(F.lit(0), self.depth), F.lit(0), select_child
            )
            return tree.leaves[leaf_node - F.size(tree.features)]

        trees = F.from_json(F.lit(json.dumps(self.trees)), _TREES_SCHEMA)
        return F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + get_leaf_value(tree)
        )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margin / 2)) / 2


def calibrate(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that calibrate held-out margins as log-odds (Platt scaling)."""
    positives = y.sum()
    target = np.where(
        y, (positives + 1) / (positives + 2), 1 / (len(y) - positives + 2)
    )
    design = np.column_stack([margins, np.ones(len(y))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(design @ coefficients)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (target - probabilities))
    return float(coefficients[0]), float(coefficients[1])


def _find_best_splits(
    x: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a tree level."""
    shape = (num_nodes, x.shape[1], x.max() + 1)
    bins = np.ravel_multi_index(
        (node[:, None], np.arange(x.shape[1]), x), shape
    ).ravel()
    residual_sum, hessian_sum = (
        np.bincount(bins, values.repeat(x.shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residual, hessian)
    )
    gain = residual_sum**2 / (hessian_sum + 1) + (
        residual_sum[..., -1:] - residual_sum
    ) ** 2 / (hessian_sum[..., -1:] - hessian_sum + 1)
    return np.unravel_index(gain.reshape(num_nodes, -1).argmax(axis=1), shape[1:])
