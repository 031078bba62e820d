"""Cumulative-link ordinal regression on sparse binary features.

A single weight vector gives each example a score ``s``. Ascending thresholds convert it to
``P(grade >= k) = sigmoid(s - threshold[k])``, which is McCullagh's proportional odds model.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from shelfwright.llm.arrays import RaggedArray

# Select a feature only if some grade's share of its examples differs from the expected share by
# more than this many standard errors.
MIN_EVIDENCE = 3.0
RIDGE = 0.3
FITS, ITERATIONS = 3, 60
NEGLIGIBLE_WEIGHT = 0.001


class OrdinalModel(NamedTuple):
    """A fitted model, with one threshold for each of the ascending ``grades`` except the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def tail_probabilities(self, features: RaggedArray) -> np.ndarray:
        """Return ``P(grade >= k)`` for each example and each ``k`` in ``grades``."""
        scores = features.sums(self.weights[features.values])
        return _sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))

    def expected_grades(self, tail_probabilities: np.ndarray) -> np.ndarray:
        return tail_probabilities @ np.diff(self.grades, prepend=0)


def fit_ordinal(
    features: RaggedArray, grades: np.ndarray, n_features: int
) -> OrdinalModel:
    """Fit by MAP estimation with a Gaussian prior on the weights. Requires at least one example.

    Each weight's initial prior scale grows with its feature's univariate relevance, as in Wang and
    Manning's "Baselines and bigrams" (2012). Each refit derives the scales from the previous
    weights, which approximates a lasso, so the many irrelevant words in a long text add no noise.
    """
    unique_grades, labels = np.unique(grades, return_inverse=True)
    if len(unique_grades) == 1:
        return OrdinalModel(
            np.zeros(n_features, np.float32), np.empty(0), unique_grades
        )
    prior_scales = _feature_relevance(features, labels, n_features)
    for _ in range(FITS):
        weights, thresholds = _fit_with_priors(features, labels, prior_scales)
        prior_scales = np.sqrt(np.abs(weights)) * (np.abs(weights) > NEGLIGIBLE_WEIGHT)
    return OrdinalModel(weights, thresholds, unique_grades)


def _fit_with_priors(
    features: RaggedArray, labels: np.ndarray, prior_scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the MAP weights and thresholds for the given prior scales."""
    n_thresholds = labels.max()
    is_active = prior_scales > 0
    scale = prior_scales[is_active]
    active = features.where(is_active[features.values])
    columns = (np.cumsum(is_active) - 1)[active.values]

    def decode_thresholds(params: np.ndarray) -> np.ndarray:
        """Build thresholds from a free first value and log gaps, which keeps them ordered."""
        return np.cumsum(np.append(params[0], np.exp(params[1:n_thresholds])))

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_weights = params[n_thresholds:]
        scores = active.sums((raw_weights * scale)[columns])
        edges = np.concatenate([[-np.inf], decode_thresholds(params), [np.inf]])
        p_at_least = _sigmoid(scores - edges[labels])
        p_above = _sigmoid(scores - edges[labels + 1])
        p_label = p_at_least - p_above + 1e-12
        lower = p_at_least * (1 - p_at_least) / p_label
        upper = p_above * (1 - p_above) / p_label
        weight_grad = np.bincount(
            columns, np.repeat(upper - lower, active.lengths), len(raw_weights)
        )
        threshold_grad = (
            np.bincount(labels, lower)[1:] - np.bincount(labels, upper)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(params[1:n_thresholds])
        )
        loss = RIDGE * (raw_weights @ raw_weights) / 2 - np.log(p_label).sum()
        return loss, np.concatenate(
            [gap_grad, weight_grad * scale + RIDGE * raw_weights]
        )

    solution = _minimise_lbfgs(loss_and_grad, np.zeros(n_thresholds + len(scale)))
    weights = np.zeros(len(prior_scales), np.float32)
    weights[is_active] = solution[n_thresholds:] * scale
    return weights, decode_thresholds(solution)


def _feature_relevance(
    features: RaggedArray, labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Score how well each feature separates some grade from higher ones, corrected for chance.

    Each comparison excludes lower grades; otherwise the signal for a middle grade would cancel out.
    """
    feature_counts = np.zeros((labels.max() + 1, n_features), np.int32)
    for example, label in enumerate(labels):
        feature_counts[label, features.row(example)] += 1
    relevance = np.zeros(n_features)
    for label in range(labels.max()):
        is_label = labels[labels >= label] == label
        support = feature_counts[label:].sum(axis=0)
        deviation = (
            np.abs(feature_counts[label] - support * is_label.mean()) / is_label.std()
        )
        information = np.maximum(support * (1 - support / len(is_label)), 1)
        excess_deviation = deviation - MIN_EVIDENCE * np.sqrt(information)
        relevance = np.maximum(relevance, excess_deviation / information)
    return relevance


def _minimise_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise the loss using limited-memory BFGS with a backtracking line search."""
    loss, grad = loss_and_grad(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(ITERATIONS):
        if np.linalg.norm(grad) < 1e-4:
            break
        step = -_apply_inverse_hessian(grad, history)
        step /= max(1, np.abs(step).max() / 10)
        while (trial := loss_and_grad(params + step))[0] > loss + 1e-4 * (step @ grad):
            step /= 2
        if step @ (trial[1] - grad) > 1e-10:
            history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / np.linalg.norm(grad)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
