"""A factorisation machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a latent vector, and each pairwise interaction is weighted by
the dot product of the two vectors. The sum over all pairs is half the difference between the
squared sum and the sum of squares, so a row is scored in time linear in its number of features.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from firmscore.llm.arrays import list_offsets, list_element_positions, reduce_lists
from firmscore.llm.training import sigmoid

_BATCH_ROWS = 64


class SparseRows(NamedTuple):
    """A sparse matrix stored as flat `features` and `values` arrays plus per-row entry `counts`."""

    features: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        counts = self.counts[row_indices]
        flat_indices = np.repeat(
            list_offsets(self.counts)[row_indices], counts
        ) + list_element_positions(counts)
        return SparseRows(
            self.features[flat_indices], self.values[flat_indices], counts
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one row of `parameters` per feature: linear weight, then latent vector."""

    bias: float
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int = 8,
        n_steps: int = 600,
        learning_rate: float = 0.1,
        l2_penalty: float = 1e-3,
    ) -> FactorisationMachine:
        """Minimise the logistic loss using AdaGrad on random mini-batches, with a fixed seed.

        If either class is missing, the model predicts the smoothed positive rate for every row.
        """
        n_positive = int(labels.sum())
        bias = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
        model = cls(bias, np.zeros((n_features, 1 + rank), np.float32))
        if n_positive in (0, len(labels)):
            return model

        rng = np.random.default_rng(0)
        seen_features = np.flatnonzero(np.bincount(rows.features))
        model.parameters[seen_features, 1:] = rng.normal(
            0, 0.01, (len(seen_features), rank)
        )
        squared_gradient_sums = np.full_like(model.parameters, 1e-3)
        for _ in range(n_steps):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            features, gradient = model._gradient(
                rows.take(batch_indices), labels[batch_indices]
            )
            gradient += l2_penalty * model.parameters[features]
            squared_gradient_sums[features] += gradient**2
            model.parameters[features] -= (
                learning_rate * gradient / np.sqrt(squared_gradient_sums[features])
            )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(self._forward(rows)[0])

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, the terms (value times feature parameters) and their per-row sums."""
        terms = self.parameters.take(rows.features, axis=0) * rows.values[:, None]
        sums = reduce_lists(np.add, terms, rows.counts)
        squared_norms = np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:])
        interactions = (
            (sums[:, 1:] ** 2).sum(axis=1)
            - reduce_lists(np.add, squared_norms, rows.counts)
        ) / 2
        return self.bias + sums[:, 0] + interactions, terms, sums

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features present in `rows` and the gradient of the mean loss for each."""
        logits, terms, sums = self._forward(rows)
        partials = np.repeat(sums, rows.counts, axis=0) - terms
        partials[:, 0] = 1
        scaled_errors = (
            np.repeat(sigmoid(logits) - labels, rows.counts) * rows.values / len(labels)
        )
        features, inverse_indices = np.unique(rows.features, return_inverse=True)
        gradient = [
            np.bincount(inverse_indices, partial * scaled_errors)
            for partial in partials.T
        ]
        return features, np.column_stack(gradient)
