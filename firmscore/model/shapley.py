"""Exact Shapley values for tree ensemble predictions.

An omitted feature follows both branches of a split, weighted by their fractions of training rows
(Lundberg, Erion and Lee, "Consistent individualized feature attribution for tree ensembles", 2018).
A leaf's contribution to a row depends only on which of the leaf's few conditions the row satisfies.
Contributions are precomputed per leaf, so a batch of rows needs only comparisons and lookups.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, Row
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Condition(NamedTuple):
    """A leaf condition `above < value <= up_to`, with the `share` of training rows following it."""

    above: float = -math.inf
    up_to: float = math.inf
    share: float = 1.0


class _Leaf(NamedTuple):
    """A leaf's weighted value and its conditions, keyed by feature index."""

    value: float
    conditions: Mapping[int, _Condition]


class TreeExplainer:
    """Decomposes each prediction into `base_value` plus one contribution per feature.

    `nodes` are the rows of `ScoringModel.nodes`. Their count is bounded by the model's settings.
    """

    def __init__(self, nodes: Sequence[Row], tree_weights: Sequence[float]):
        nodes_by_id = {(node.tree, node.node): node for node in nodes}
        self._leaves = [
            leaf
            for tree, weight in enumerate(tree_weights)
            for leaf in _iter_leaves(nodes_by_id[tree, 0], nodes_by_id, weight, {})
        ]
        self._tables = [_build_contribution_table(leaf) for leaf in self._leaves]
        self.base_value = sum(
            leaf.value
            * math.prod(condition.share for condition in leaf.conditions.values())
            for leaf in self._leaves
        )

    def contributions(self, features: Column) -> Column:
        """Compute the array of Shapley values for an array column of feature values."""

        @pandas_udf("array<double>")
        def explain(batch: pd.Series) -> pd.Series:
            return pd.Series(list(self._explain(np.stack(batch.to_numpy()))))

        return explain(features)

    def _explain(self, matrix: np.ndarray) -> np.ndarray:
        values = np.ascontiguousarray(matrix.T)
        shap_values = np.zeros_like(values)
        for leaf, table in zip(self._leaves, self._tables, strict=True):
            bitmasks = np.zeros(len(matrix), dtype=np.intp)
            for bit, (feature, (lower, upper, _)) in enumerate(leaf.conditions.items()):
                bitmasks |= (
                    (lower < values[feature]) & (values[feature] <= upper)
                ) << bit
            for feature, contribution_by_mask in zip(
                leaf.conditions, table, strict=True
            ):
                shap_values[feature] += contribution_by_mask[bitmasks]
        return shap_values.T


def _iter_leaves(
    node: Row,
    nodes: Mapping[tuple[int, int], Row],
    weight: float,
    path: Mapping[int, _Condition],
) -> Iterator[_Leaf]:
    if node.feature_index < 0:
        yield _Leaf(weight * node.value, path)
        return
    lower, upper, cover_fraction = path.get(node.feature_index, _Condition())
    for child_id, bounds in (
        (node.left_child, (lower, min(upper, node.threshold))),
        (node.right_child, (max(lower, node.threshold), upper)),
    ):
        child = nodes[node.tree, child_id]
        child_condition = _Condition(*bounds, cover_fraction * child.cover / node.cover)
        yield from _iter_leaves(
            child, nodes, weight, {**path, node.feature_index: child_condition}
        )


def _build_contribution_table(leaf: _Leaf) -> np.ndarray:
    """Precompute the leaf's contribution per feature for each bitmask of satisfied conditions."""
    n_features = len(leaf.conditions)
    cover_fractions = [condition.share for condition in leaf.conditions.values()]
    satisfied = [(np.arange(2**n_features) >> bit) & 1 for bit in range(n_features)]
    table = np.zeros((n_features, 2**n_features))
    for feature in range(n_features):
        other_features = [other for other in range(n_features) if other != feature]
        for subset_size in range(n_features):
            shapley_weight = 1 / (n_features * math.comb(n_features - 1, subset_size))
            for subset in combinations(other_features, subset_size):
                path_prob = math.prod(
                    satisfied[i] if i in subset else cover_fractions[i]
                    for i in other_features
                )
                table[feature] += (
                    shapley_weight
                    * path_prob
                    * (satisfied[feature] - cover_fractions[feature])
                )
    return leaf.value * table
