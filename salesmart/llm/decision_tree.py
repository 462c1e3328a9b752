"""Decision tree classifier trained on a small labelled table and applied as a Spark expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """A node that routes rows to ``low`` if ``feature <= threshold``, and to ``high`` otherwise."""

    feature: str
    threshold: float
    low: Tree
    high: Tree


Tree = Split | bool


def grow_tree(
    features: Mapping[str, np.ndarray], labels: np.ndarray, max_depth: int
) -> Tree:
    """Fit a tree by minimising Gini impurity until leaves are pure or reach ``max_depth``.

    Ties are broken by feature order, then by lowest threshold. Evenly split and empty leaves
    predict True.
    """
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    candidates = [
        (name, float(threshold))
        for name, values in features.items()
        for threshold in _midpoints(np.unique(values))
    ]
    if not candidates:
        return majority_label

    def compute_impurity(candidate: tuple[str, float]) -> float:
        is_low = features[candidate[0]] <= candidate[1]
        return sum(
            branch.sum() * (1 - branch.mean())
            for branch in (labels[is_low], labels[~is_low])
        )

    def grow_subtree(mask: np.ndarray) -> Tree:
        subset = {name: values[mask] for name, values in features.items()}
        return grow_tree(subset, labels[mask], max_depth - 1)

    feature, threshold = min(candidates, key=compute_impurity)
    low = grow_subtree(features[feature] <= threshold)
    high = grow_subtree(features[feature] > threshold)
    return low if low == high else Split(feature, threshold, low, high)


def predict_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Build a column expression that evaluates the tree on the given feature columns."""
    if isinstance(tree, bool):
        return F.lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return F.when(is_low, predict_tree(tree.low, features)).otherwise(
        predict_tree(tree.high, features)
    )


def _midpoints(sorted_values: np.ndarray) -> np.ndarray:
    return (sorted_values[:-1] + sorted_values[1:]) / 2
