"""A support vector machine using a Nystroem approximation of the gap-weighted subsequence kernel.

The kernel (Lodhi et al., 2002) compares two strings by their common three-letter subsequences, with
weights that decay for each skipped letter. An inserted letter therefore weakens a match without
breaking it. Strings are padded with start and end markers, and the kernel is normalised to 1.

Examples are represented by their kernel values against a few landmark strings (Williams and Seeger,
2001), which reduces the problem to a linear SVM. The decision function is a weighted sum of kernels
with the landmarks. It is collapsed into one weight per subsequence, so scoring cost is independent
of the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmscore.llm.arrays import list_offsets

# Decay factor applied to a subsequence's weight for each skipped letter.
DECAY = 0.7

# With this bias, a string that resembles no landmark lies on the margin of the negative class.
BIAS = -1.0

# Kernel alphabet: a-z, 100 hash buckets for all other letters, and the start and end markers.
_START, _END, _SYMBOLS = 126, 127, 128
_STRING_BATCH_SIZE = 1024
_MAX_NEWTON_STEPS = 30


@dataclass(frozen=True)
class KernelMachine:
    """A fitted SVM, stored as `weights` for the `subsequences` that occur in the landmarks."""

    subsequences: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        strings: Sequence[str],
        labels: np.ndarray,
        landmarks: Sequence[str],
        costs: np.ndarray,
    ) -> KernelMachine:
        """Fit on strings labelled 1 or -1, weighting each squared hinge loss by `costs`."""
        if not landmarks:
            return cls(np.empty(0, np.int32), np.empty(0, np.float32))
        subsequences, profiles = _build_subsequence_profiles(pa.array(landmarks))
        eigvals, eigvecs = np.linalg.eigh(
            _kernel_from_profiles(pa.array(landmarks), subsequences, profiles)
        )
        whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        features = (
            _kernel_from_profiles(pa.array(strings), subsequences, profiles) @ whitening
        )
        coefficients = whitening @ _fit_linear_svm(features, labels, costs)
        return cls(subsequences, profiles @ coefficients.astype(np.float32))

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Return each string's decision value. Values above 0 indicate the positive class."""
        weight_lookup = np.zeros(_SYMBOLS**3, np.float32)
        weight_lookup[self.subsequences] = self.weights
        margins = np.full(len(strings), BIAS)
        for rows, subsequences, decay, norms in _enumerate_subsequences(strings):
            margins[rows] += (
                np.einsum("ij,j->i", weight_lookup.take(subsequences), decay) / norms
            )
        return margins


def kernel(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """Compute the normalised kernel matrix between the strings in `left` and `right`."""
    return _kernel_from_profiles(
        pa.array(left), *_build_subsequence_profiles(pa.array(right))
    )


def _enumerate_subsequences(
    strings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, subsequences, decay weights, norms) per batch of equal-length strings."""
    lengths = np.asarray(pc.utf8_length(strings))
    code_points = np.frombuffer(
        "".join(strings.to_numpy(False)).encode("utf-32-le"), np.int32
    )
    is_ascii_lower = (code_points >= ord("a")) & (code_points <= ord("z"))
    symbols = np.where(is_ascii_lower, code_points - ord("a"), 26 + code_points % 100)
    starts = list_offsets(lengths)
    for length in np.unique(lengths[lengths > 0]):
        first, second, third = np.array(list(combinations(range(length + 2), 3))).T
        decay = (DECAY ** (third - first - 2)).astype(np.float32)
        same_length_rows = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            same_length_rows, -(-len(same_length_rows) // _STRING_BATCH_SIZE)
        ):
            letters = symbols[starts[rows, None] + np.arange(length)]
            padded = np.pad(letters, ((0, 0), (1, 1)), constant_values=(_START, _END))
            prefixes = (padded * _SYMBOLS**2).take(first, 1) + (
                padded * _SYMBOLS
            ).take(second, 1)
            yield rows, prefixes + padded.take(third, 1), decay, _kernel_norms(padded)


def _kernel_norms(padded: np.ndarray) -> np.ndarray:
    """Return the square root of each string's kernel value with itself.

    Each pair of matching letters can be the middle of a common subsequence, combined with any
    matching pair before it and any matching pair after it.
    """
    gaps = np.subtract.outer(*[np.arange(padded.shape[1])] * 2) - 1
    decay = np.where(gaps >= 0, DECAY**gaps, 0).astype(np.float32)
    matches = (padded[:, :, None] == padded[:, None, :]).astype(np.float32)
    before = decay @ matches @ decay.T
    after = decay.T @ matches @ decay
    return np.sqrt(np.einsum("nij,nij,nij->n", before, matches, after))


def _build_subsequence_profiles(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the subsequence vocabulary and normalised weight matrix for a small set of strings."""
    batches = list(_enumerate_subsequences(strings))
    vocabulary = np.unique(
        np.concatenate([codes.ravel() for _, codes, _, _ in batches])
    )
    profiles = np.zeros((len(vocabulary), len(strings)), np.float32)
    for rows, codes, decay, norms in batches:
        indices = np.searchsorted(vocabulary, codes), rows[:, None]
        np.add.at(profiles, indices, decay / norms[:, None])
    return vocabulary, profiles


def _kernel_from_profiles(
    strings: pa.Array, vocabulary: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    kernel_matrix = np.zeros((len(strings), profiles.shape[1]))
    for rows, codes, decay, norms in _enumerate_subsequences(strings):
        indices = np.searchsorted(vocabulary, codes) % len(vocabulary)
        for row, index, is_shared, norm in zip(
            rows, indices, vocabulary[indices] == codes, norms
        ):
            kernel_matrix[row] = decay[is_shared] @ profiles[index[is_shared]] / norm
    return kernel_matrix


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise the L2-regularised squared hinge loss with Newton's method (Chapelle, 2007)."""

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - labels * (features @ weights + BIAS))

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + costs @ hinge_losses(weights) ** 2

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        is_support = hinge_losses(weights) > 0
        weighted = features[is_support].T * costs[is_support]
        hessian = np.eye(len(weights)) + weighted @ features[is_support]
        step = (
            np.linalg.solve(hessian, weighted @ (labels[is_support] - BIAS)) - weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(12)), key=objective
        )
        if objective(next_weights) > objective(weights) * (1 - 1e-5):
            break
        weights = next_weights
    return weights
