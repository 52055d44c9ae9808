"""Gradient-boosted trees (Friedman, 2001) on small count features, scored as one SQL expression.

Training data is pre-aggregated: one row per distinct feature vector in the sample, with its
positive and total example counts.
"""

from typing import NamedTuple

import numpy as np

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.5


class Split(NamedTuple):
    """A split node. Rows with `feature` <= `bound` go to `low`; a leaf is an additive score."""

    feature: int
    bound: int
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def fit_boosted_trees(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    n_trees: int,
    max_depth: int,
) -> list[Tree]:
    """Fit `n_trees` trees by Newton boosting on the log loss, with a learning rate of 0.5."""
    feature_bins = [np.unique(column, return_inverse=True) for column in features.T]
    trees, logits = [], np.zeros(len(features))
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-logits))
        residuals = positives - totals * probs
        hessians = totals * probs * (1 - probs)
        trees.append(
            _grow_tree(
                feature_bins, np.arange(len(features)), residuals, hessians, max_depth
            )
        )
        logits += evaluate(trees[-1:], features)
    return trees


def evaluate(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the predicted logit for each row of `features`."""

    def predict_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.bound,
            predict_tree(tree.low),
            predict_tree(tree.high),
        )

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def to_sql(trees: list[Tree], features_col: str) -> str:
    """Return a SQL expression that computes the logit from the array column `features_col`."""

    def compile_tree(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        condition = f"{features_col}[{tree.feature}] <= {tree.bound}"
        return f"if({condition}, {compile_tree(tree.low)}, {compile_tree(tree.high)})"

    return f"aggregate(array({', '.join(map(compile_tree, trees))}), 0D, (total, leaf) -> total + leaf)"


def calibrate_threshold(
    logits: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    min_probability: float,
) -> float:
    """Return the logit above which held-out examples are positive with at least `min_probability`.

    This is where their isotonic regression crosses `min_probability`: the cutoff that maximises
    `positives - min_probability * totals` over the examples above it. Returns infinity if no cutoff
    gives a positive surplus.
    """
    neg_logits, bin_indices = np.unique(-logits, return_inverse=True)
    surplus = np.cumsum(np.bincount(bin_indices, positives - min_probability * totals))
    if surplus.max(initial=0) <= 0:
        return float("inf")
    best_idx = surplus.argmax()
    next_lower = (
        -neg_logits[best_idx + 1]
        if best_idx + 1 < len(neg_logits)
        else min(0, -neg_logits[best_idx] - 1)
    )
    return float(next_lower - neg_logits[best_idx]) / 2


def _grow_tree(
    feature_bins: list,
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
) -> Tree:
    residual_sum = residuals[rows].sum()
    hessian_sum = hessians[rows].sum()
    best_gain = residual_sum**2 / (hessian_sum + _L2_PENALTY) + _MIN_SPLIT_GAIN
    best_split = None
    for feature, (_, bin_indices) in enumerate(
        feature_bins if max_depth and len(rows) else []
    ):
        left_residual = np.cumsum(np.bincount(bin_indices[rows], residuals[rows]))
        left_hessian = np.cumsum(np.bincount(bin_indices[rows], hessians[rows]))
        gains = left_residual**2 / (left_hessian + _L2_PENALTY)
        gains += (residual_sum - left_residual) ** 2 / (
            hessian_sum - left_hessian + _L2_PENALTY
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, gains.argmax())
    if best_split is None:
        return float(residual_sum / (hessian_sum + _L2_PENALTY) / 2)

    feature, split_bin = best_split
    bin_values, bin_indices = feature_bins[feature]
    is_left = bin_indices[rows] <= split_bin
    children = (
        _grow_tree(feature_bins, rows[mask], residuals, hessians, max_depth - 1)
        for mask in (is_left, ~is_left)
    )
    return Split(feature, int(bin_values[split_bin]), *children)
