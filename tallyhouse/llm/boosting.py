"""Gradient-boosted trees, fitted on a small labelled sample and evaluated as a SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Added to each leaf's Hessian sum to shrink the values of leaves with few samples towards 0.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Leaves are represented as plain floats."""

    feature: int
    threshold: float
    at_most: SplitNode | float
    above: SplitNode | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of the positive class."""

    trees: tuple[SplitNode | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        max_depth: int = 4,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit the ensemble by minimizing logistic loss with one Newton step per tree."""
        columns = [np.unique(values, return_inverse=True) for values in features.T]
        margins, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            neg_grads = learning_rate * (labels - probs)
            hessians = probs * (1 - probs)
            trees.append(
                _grow_tree(
                    columns, np.arange(len(labels)), neg_grads, hessians, max_depth
                )
            )
            margins += _values(trees[-1], features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row."""
        return sum(_values(tree, features) for tree in self.trees)

    def sql(self, features: Sequence[str]) -> str:
        """Build a SQL expression for the log-odds, given one SQL expression per feature."""

        def to_sql(node: SplitNode | float) -> str:
            if not isinstance(node, SplitNode):
                return f"{node!r}D"
            return f"if({features[node.feature]} <= {node.threshold!r}D, {to_sql(node.at_most)}, {to_sql(node.above)})"

        return " + ".join(map(to_sql, self.trees))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(margins / 2))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ weights)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + 1e-6 * np.eye(
            2
        )
        weights += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(weights[0]), float(weights[1])


def _grow_tree(
    columns: list,
    rows: np.ndarray,
    neg_grads: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
) -> SplitNode | float:
    grad_sum = neg_grads[rows].sum()
    hess_sum = hessians[rows].sum()
    best_score = grad_sum**2 / (hess_sum + _L2_REGULARIZATION) + 1e-4
    best_split = None
    for feature, (values, codes) in enumerate(columns if max_depth else ()):
        left_grad, left_hess = (
            np.bincount(codes[rows], w[rows], len(values)).cumsum()
            for w in (neg_grads, hessians)
        )
        scores = left_grad**2 / (left_hess + _L2_REGULARIZATION) + (
            grad_sum - left_grad
        ) ** 2 / (hess_sum - left_hess + _L2_REGULARIZATION)
        if scores.max() > best_score:
            best_score = scores.max()
            best_split = (feature, scores.argmax())
    if best_split is None:
        return float(grad_sum / (hess_sum + _L2_REGULARIZATION))
    feature, split_code = best_split
    values, codes = columns[feature]
    left = rows[codes[rows] <= split_code]
    right = rows[codes[rows] > split_code]
    threshold = float(values[split_code] + values[codes[right].min()]) / 2
    return SplitNode(
        feature,
        threshold,
        *(
            _grow_tree(columns, child_rows, neg_grads, hessians, max_depth - 1)
            for child_rows in (left, right)
        ),
    )


def _values(node: SplitNode | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(node, SplitNode):
        return np.full(len(features), node)
    is_left = features[:, node.feature] <= node.threshold
    return np.where(
        is_left, _values(node.at_most, features), _values(node.above, features)
    )
