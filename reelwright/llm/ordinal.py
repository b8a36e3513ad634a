"""Fit a proportional-odds model (McCullagh, 1980) to a bounded number of sparse examples."""

from typing import NamedTuple

import numpy as np

# L1 drops uninformative features; L2 keeps the weights of perfectly separating features finite.
_L1_PENALTY = 0.1
_L2_PENALTY = 0.01

_NUM_STEPS = 600
_INITIAL_LEARNING_RATE = 0.3


class SparseMatrix(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit(
    features: SparseMatrix, grades: np.ndarray, sample_weight: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-negative weights and ascending thresholds, one per grade except the highest.

    Minimises the penalised negative log-likelihood with projected Adam. Thresholds are
    parameterised as the first threshold plus the logarithms of the gaps, which keeps them ordered.
    Each example's loss is scaled by ``sample_weight``.
    """
    num_features = features.shape[1]
    parameters = np.zeros(num_features + grades.max())
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _NUM_STEPS + 1):
        gradient = compute_gradient(
            features,
            grades,
            parameters[:num_features],
            parameters[num_features:],
            sample_weight,
        )
        gradient[:num_features] += _L1_PENALTY + _L2_PENALTY * parameters[:num_features]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        parameters -= _INITIAL_LEARNING_RATE * (1 - step / _NUM_STEPS) * direction
        parameters[:num_features] = np.maximum(parameters[:num_features], 0)
    return parameters[:num_features], cuts_to_thresholds(parameters[num_features:])


def cuts_to_thresholds(cuts: np.ndarray) -> np.ndarray:
    return np.cumsum([cuts[0], *np.exp(cuts[1:])])


def compute_gradient(
    features: SparseMatrix,
    grades: np.ndarray,
    weights: np.ndarray,
    cuts: np.ndarray,
    sample_weight: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the negative log-likelihood gradient with respect to ``weights``, then ``cuts``."""
    scores = features.times(weights)
    bounds = np.array([-np.inf, *cuts_to_thresholds(cuts), np.inf])
    gap_term = (1 / np.expm1(np.diff(bounds)))[grades]
    grad_lower = sample_weight * (sigmoid(bounds[grades] - scores) + gap_term)
    grad_upper = sample_weight * (-sigmoid(scores - bounds[grades + 1]) - gap_term)
    grad_bounds = np.bincount(grades, grad_lower, len(bounds))
    grad_bounds += np.bincount(grades + 1, grad_upper, len(bounds))
    grad_cuts = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.array([1, *np.exp(cuts[1:])])
    return np.concatenate(
        [features.transposed().times(-grad_lower - grad_upper), grad_cuts]
    )
