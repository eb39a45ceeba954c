"""Numerical routines for fitting small models to bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

# Stop Newton's method once the predicted improvement is below this fraction of the loss and not worth another pass.
_CONVERGENCE_TOLERANCE = 0.01


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def minimise_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
    non_negative: Sequence[np.ndarray] = (),
) -> None:
    """Minimise a loss with Adam, updating the parameters in place. The learning rate decays linearly to zero."""
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.95**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, (first_moment, second_moment), gradient in zip(
            parameters, moments, gradient_fn(), strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient * gradient - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        for parameter in non_negative:
            np.maximum(parameter, 0, out=parameter)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float, steps: int = 15
) -> np.ndarray:
    """Fit logistic regression weights for a few dense features with Newton's method. Return zeros for empty input."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        probabilities = sigmoid(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + ridge * weights
        )
    return weights


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the summed binary cross-entropy of the logits against the 0/1 labels."""
    return np.logaddexp(0, np.where(labels, -logits, logits)).sum()


def minimise_newton(
    objective: Callable[[np.ndarray], Sequence],
    n_weights: int,
    ridge: float,
    max_passes: int = 25,
) -> np.ndarray:
    """Minimise a convex loss plus a ridge penalty with few calls to ``objective``, as each may be a full table scan.

    ``objective`` returns the loss, gradient and Hessian. The Hessian may be approximate, since a step that does not
    reduce the loss is halved.
    """
    weights = np.zeros(n_weights)
    step = np.zeros(n_weights)
    best_loss = np.inf
    for _ in range(max_passes):
        candidate = weights + step
        loss, gradient, hessian = objective(candidate)
        loss = loss + ridge * candidate @ candidate / 2
        gradient = gradient + ridge * candidate
        if loss >= best_loss:
            step = step / 2
            continue
        weights = candidate
        best_loss = loss
        step = -np.linalg.solve(hessian + ridge * np.eye(n_weights), gradient)
        if -step @ gradient <= _CONVERGENCE_TOLERANCE * loss:
            break
    return weights
