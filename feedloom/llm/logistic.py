"""L2-regularized logistic regression on a bounded training set, with calibration that needs no holdout set."""

from __future__ import annotations

import dataclasses

import numpy as np

_NEWTON_STEPS = 25
_INTERCEPT_PENALTY = 0.1


@dataclasses.dataclass(frozen=True)
class LogisticModel:
    """Linear model that maps features to log-odds."""

    weights: np.ndarray
    intercept: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with an overflow-safe sigmoid."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[LogisticModel, np.ndarray]:
    """Fit with Newton's method. Return the model and each row's leave-one-out log-odds, estimated from leverage."""
    mean = (
        features.mean(axis=0, dtype=np.float64)
        if len(features)
        else np.zeros(features.shape[1])
    )
    design = np.column_stack([features - mean, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], penalty), _INTERCEPT_PENALTY)

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = probability(design @ weights)
        variance = predicted * (1 - predicted)
        weighted_design = design * np.sqrt(variance)[:, None]
        # Avoid ``inv``: its multithreaded LU can hang after the process forks, which happens when Spark starts.
        inverse_hessian = np.linalg.pinv(
            weighted_design.T @ weighted_design + np.diag(penalties), hermitian=True
        )
        step = inverse_hessian @ (
            design.T @ (predicted - targets) + penalties * weights
        )
        if np.abs(step).max() < 1e-3:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss and np.abs(step).max() > 1e-9:
            step /= 2
        weights -= step

    leverage = np.einsum("ij,ij->i", design @ inverse_hessian, design)
    loo_log_odds = design @ weights + (predicted - targets) * leverage / (
        1 - variance * leverage
    )
    return (
        LogisticModel(weights[:-1], float(weights[-1] - mean @ weights[:-1])),
        loo_log_odds,
    )


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Apply Platt's label smoothing so that small or separable datasets never yield probabilities of 0 or 1."""
    n_positive = labels.sum()
    return np.where(
        labels > 0,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
