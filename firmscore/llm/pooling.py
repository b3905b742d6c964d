"""Pooling of term margins into one probability per text, by Platt scaling of the top-k margins.

Max pooling works well when the highest-scoring term is clearly toxic or clearly clean. Terms near
the decision boundary also occur in clean texts, especially long ones, but rarely alongside other
borderline terms. A logistic regression on labelled documents learns the weights of both effects.
"""

from __future__ import annotations

import numpy as np

from firmscore.llm.arrays import list_element_positions, find_runs
from firmscore.llm.string_kernel import BIAS
from firmscore.llm.training import sigmoid

_TOP_K_TERMS = 3

# A term's uncertainty peaks at margin 0 and is zero at or above this margin.
_CONFIDENT_MARGIN = 0.25

# Number of distinct terms used to normalize text length.
_TYPICAL_TERM_COUNT = 200

# Weights that score a text by its maximum margin alone. Fitted weights are regularized towards
# these, the intercept most strongly: the term classifier was trained on the same texts, so it
# scores the clean ones lower than it would unseen clean texts.
MAX_POOLING_WEIGHTS = (4.0, 0.0, 0.0, 0.0, 0.0)
_PENALTIES = np.array([0.2, 0.2, 0.2, 0.2, 1.0])
_NEWTON_STEPS = 25


def pool_term_margins(
    margins: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Build one feature row per text from the `margins` of its distinct terms.

    The features are the maximum margin, the next two margins relative to that of an unknown term,
    the log text length weighted by the top term's uncertainty, and a constant 1 for the intercept.
    Length therefore never dilutes the score of a clearly toxic term.
    """
    candidates = np.flatnonzero(margins > BIAS)
    candidates = candidates[
        np.lexsort((-margins[candidates], text_indices[candidates]))
    ]
    ranks = list_element_positions(find_runs(text_indices[candidates])[1])
    candidates = candidates[ranks < _TOP_K_TERMS]
    ranks = ranks[ranks < _TOP_K_TERMS]
    top_margins = np.full((n_texts, _TOP_K_TERMS), BIAS)
    top_margins[text_indices[candidates], ranks] = margins[candidates]

    uncertainty = np.interp(top_margins[:, 0], [BIAS, 0, _CONFIDENT_MARGIN], [0, 1, 0])
    log_length = np.log(
        (np.bincount(text_indices, minlength=n_texts) + 1) / _TYPICAL_TERM_COUNT
    )
    return np.column_stack(
        [
            top_margins[:, 0],
            top_margins[:, 1:] - BIAS,
            uncertainty * log_length,
            np.ones(n_texts),
        ]
    )


def probabilities(features: np.ndarray, weights: tuple[float, ...]) -> np.ndarray:
    """Return the probability of label 1 for each feature row."""
    return sigmoid((features * weights).sum(axis=1))


def fit_weights(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit weights that minimize the L2-regularized logistic loss.

    Falls back to `MAX_POOLING_WEIGHTS` unless both classes are present.
    """
    if labels.sum() in (0, len(labels)):
        return MAX_POOLING_WEIGHTS

    def objective(weights: np.ndarray) -> float:
        losses = np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
        return losses.sum() + _PENALTIES @ (weights - MAX_POOLING_WEIGHTS) ** 2 / 2

    weights = np.array(MAX_POOLING_WEIGHTS)
    for _ in range(_NEWTON_STEPS):
        scores = sigmoid(features @ weights)
        gradient = features.T @ (scores - labels) + _PENALTIES * (
            weights - MAX_POOLING_WEIGHTS
        )
        hessian = features.T * scores * (1 - scores) @ features + np.diag(_PENALTIES)
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=objective
        )
    return tuple(weights.tolist())
