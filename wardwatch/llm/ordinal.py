"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single score, the weighted sum of a row's features, is compared with each ordered threshold:
``P(grade > k) = sigmoid(score - threshold[k])``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FIT_STEPS = 600
INITIAL_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class SparseRows:
    """A sparse COO matrix whose entry at ``(rows[i], features[i])`` is that row's scale."""

    rows: np.ndarray
    features: np.ndarray
    scales: np.ndarray
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.scales * np.bincount(
            self.rows, weights[self.features], len(self.scales)
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.features, (self.scales * values)[self.rows], self.width)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model in which ``thresholds[k]`` separates ``grades[k]`` from ``grades[k + 1]``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of each grade for each score."""
        prob_at_least = _sigmoid(scores[:, None] - _pad_with_infinity(self.thresholds))
        return prob_at_least[:, :-1] - prob_at_least[:, 1:]


def fit_ordinal(
    examples: SparseRows, labels: np.ndarray, l1: float, l2: float
) -> OrdinalModel:
    """Fit by maximum likelihood with an elastic-net penalty on the weights, using projected Adam.

    Weights are constrained to be non-negative so that features cannot cancel each other out, and
    ``l1`` keeps uninformative weights at 0. With no examples, the model always predicts grade 0.
    """
    grades, label_indices = np.unique(
        labels if len(labels) else [0], return_inverse=True
    )
    num_features = examples.width
    if len(grades) < 2:
        return OrdinalModel(np.zeros(num_features), np.zeros(0), grades)

    # Parameter layout: weights, first threshold, then log gaps between consecutive thresholds.
    params = np.zeros(num_features + len(grades) - 1)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, FIT_STEPS + 1):
        gradient = loss_gradient(examples, label_indices, params)
        gradient[:num_features] += l1 + l2 * params[:num_features]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params -= INITIAL_LEARNING_RATE * (1 - step / FIT_STEPS) * direction
        params[:num_features] = np.maximum(params[:num_features], 0)
    return OrdinalModel(
        params[:num_features], _thresholds_from_spacing(params[num_features:]), grades
    )


def loss_gradient(
    examples: SparseRows, label_indices: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Compute the negative log-likelihood gradient w.r.t. weights, first threshold and log gaps."""
    weights, spacing = np.split(params, [examples.width])
    cutpoints = _pad_with_infinity(_thresholds_from_spacing(spacing))
    scores = examples.times(weights)
    prob_below = _sigmoid(cutpoints[label_indices] - scores)
    prob_above = _sigmoid(scores - cutpoints[label_indices + 1])
    gaps = np.diff(cutpoints)
    gap_term = (np.exp(-gaps) / -np.expm1(-gaps))[label_indices]

    lower_cutpoint_terms = np.bincount(label_indices, prob_below + gap_term, len(gaps))[
        1:
    ]
    upper_cutpoint_terms = np.bincount(label_indices, prob_above + gap_term, len(gaps))[
        :-1
    ]
    spacing_gradient = np.cumsum((lower_cutpoint_terms - upper_cutpoint_terms)[::-1])[
        ::-1
    ]
    spacing_gradient[1:] *= np.exp(spacing[1:])
    return np.concatenate(
        [examples.transposed_times(prob_above - prob_below), spacing_gradient]
    )


def _thresholds_from_spacing(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum([spacing[0], *np.exp(spacing[1:])])


def _pad_with_infinity(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
