"""Logistic regression on a small in-memory feature matrix."""

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-8


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit logistic regression coefficients to ``targets`` in [0, 1] using Newton's method.

    ``sample_weights`` gives the number of observations each row represents. ``l2_penalty`` shrinks
    the coefficients towards ``prior``, which is returned if there are no rows.
    """

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + l2_penalty / 2 * np.sum((coefficients - prior) ** 2)

    coef = prior.astype(float)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ coef)
        gradient = features.T @ (sample_weights * (probs - targets)) + l2_penalty * (
            coef - prior
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(prior)), gradient)
        while np.abs(step).max() > _TOLERANCE and loss(coef - step) > loss(coef):
            step /= 2
        coef -= step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return coef
