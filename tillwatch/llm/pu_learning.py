"""Train a classifier from positive and unlabelled examples (PU learning).

Uses the risk estimator of Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator" (2017).
The class prior comes from the best-bin estimator of Garg et al., "Mixture proportion estimation and PU
learning: a modern approach" (2021).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_KNOT_QUANTILES = (0.02, 0.25, 0.5, 0.75, 0.98)
_MIN_SPREAD = 0.1
_RAMP_HEIGHT = 0.1
_STEPS = 600
_BATCH_ROWS = 1024
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class Scorer:
    """An additive model with a piecewise function per feature. ``knots`` holds the feature quantiles among positives."""

    knots: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return a score in [0, 1] for each row. Scores of 0.5 or more are classified as positive."""
        return _sigmoid(
            (_expand_features(features, self.knots) * self.weights).sum(axis=1)
        )


def fit_contrast(positives: np.ndarray, unlabelled: np.ndarray) -> Scorer:
    """Fit a positive-vs-unlabelled logistic regression. It needs no class prior, but is only valid for ranking."""
    knots = np.quantile(positives, _KNOT_QUANTILES, axis=0)

    def compute_gradient(
        weights: np.ndarray, batch_p: np.ndarray, batch_u: np.ndarray
    ) -> np.ndarray:
        grad_u = _sigmoid(batch_u @ weights) @ batch_u / len(batch_u)
        return (
            grad_u
            - _sigmoid(-batch_p @ weights) @ batch_p / len(batch_p)
            + weights / len(positives)
        )

    initial_weights = np.zeros(_expand_features(knots, knots).shape[1])
    return Scorer(
        knots,
        _run_adam(
            compute_gradient,
            initial_weights,
            _expand_features(positives, knots),
            _expand_features(unlabelled, knots),
        ),
    )


def minimise_risk(
    base_scorer: Scorer, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> Scorer:
    """Minimise ``prior * R+(P) + max(0, R-(U) - prior * R-(P))`` under the sigmoid loss.

    Warm-starts from ``base_scorer``, the result of ``fit_contrast``. The second term estimates the risk on
    the negatives. An estimate below zero indicates overfitting, so that step does gradient ascent on it instead.
    """

    def compute_gradient(
        weights: np.ndarray, batch_p: np.ndarray, batch_u: np.ndarray
    ) -> np.ndarray:
        (loss_p, grad_p), (loss_u, grad_u) = _sigmoid_loss_and_gradient(
            batch_p, weights
        ), _sigmoid_loss_and_gradient(batch_u, weights)
        negative_risk = loss_u - prior * loss_p
        negative_risk_grad = grad_u - prior * grad_p
        return (
            -negative_risk_grad
            if negative_risk < 0
            else negative_risk_grad - prior * grad_p
        ) + _WEIGHT_DECAY * weights

    # The base logit estimates log(P(positive | x) / prior), so shift the bias to put the boundary at probability 0.5.
    initial_weights = base_scorer.weights.copy()
    knots = base_scorer.knots
    initial_weights[-1] += math.log(2 * max(prior, 1e-6))
    return Scorer(
        knots,
        _run_adam(
            compute_gradient,
            initial_weights,
            _expand_features(positives, knots),
            _expand_features(unlabelled, knots),
        ),
    )


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from two score histograms with ascending bins.

    Above a threshold that no negative reaches, the ratio of the unlabelled to the positive tail probability
    equals the prior. The threshold that minimises the upper confidence bound on this ratio is used. The
    confidence margin is three times the usual one because the scorer was trained on the same positives.
    """
    tail_p, tail_u = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    tail_p, tail_u = tail_p[tail_p > 0], tail_u[tail_p > 0]
    confidence_margin = 3 * sum(
        math.sqrt(math.log(40) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    best_bin = np.argmin((tail_u + confidence_margin) / tail_p)
    return float(min(tail_u[best_bin] / tail_p[best_bin], 1.0))


def _expand_features(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand features into ramps between adjacent knots, log-scaled distances beyond the outer knots, and a bias.

    The ramps are scaled down so that separating values within the positives' typical range takes strong evidence.
    """
    spread = np.maximum(knots[-1] - knots[0], _MIN_SPREAD)
    ramps = [
        ((features - low) / np.maximum(high - low, spread / 10)).clip(0, 1)
        for low, high in zip(knots, knots[1:])
    ]
    tails = [
        np.log1p(distance.clip(min=0) / spread)
        for distance in (features - knots[-1], knots[0] - features)
    ]
    return np.column_stack(
        [
            *(_RAMP_HEIGHT * (ramp - 0.5) for ramp in ramps),
            *tails,
            np.ones(len(features)),
        ]
    )


def _run_adam(
    gradient_fn: Callable[..., np.ndarray], weights: np.ndarray, *datasets: np.ndarray
) -> np.ndarray:
    """Run Adam with linear learning rate decay, using one mini-batch from each dataset per step."""
    rng = np.random.default_rng(0)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        batches = (
            dataset if len(dataset) <= _BATCH_ROWS else rng.choice(dataset, _BATCH_ROWS)
            for dataset in datasets
        )
        grad = gradient_fn(weights, *batches)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.001 * (grad**2 - second_moment)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        weights = weights - step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
    return weights


def _sigmoid_loss_and_gradient(
    inputs: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean sigmoid loss and its gradient, treating every row as a negative example."""
    scores = _sigmoid(inputs @ weights)
    return scores.mean(), scores * (1 - scores) @ inputs / len(inputs)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
