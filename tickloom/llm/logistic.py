"""Lasso logistic regression on a bounded sample, by coordinate descent (Friedman et al., 2010)."""

import numpy as np

_MAX_STEPS = 50
_MAX_SWEEPS = 100
_TOLERANCE = 1e-4
_ROWS_PER_BLOCK = 4096


def sigmoid(logit: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logit)


def fit_logistic(
    features: np.ndarray, n_positive: np.ndarray, n_rows: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise total log loss plus ``penalty * |weights|``.

    Each row of ``features`` represents ``n_rows`` examples, of which ``n_positive`` have label 1.
    A small pseudocount for each class keeps the intercept finite for any label distribution.
    """
    design = np.zeros((len(features) + 1, features.shape[1] + 1), features.dtype)
    design[:, 0], design[:-1, 1:] = 1, features
    n_positive, n_rows = np.append(n_positive, 0.1), np.append(n_rows, 0.2)
    penalties = np.append(0.0, np.full(features.shape[1], penalty))

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        active_set = np.flatnonzero(weights)
        return design[:, active_set] @ weights[active_set]

    def loss(weights: np.ndarray) -> float:
        logits = compute_logits(weights)
        return (
            n_rows @ np.logaddexp(0, logits)
            - n_positive @ logits
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(compute_logits(weights))
        residual = n_rows * probs - n_positive
        variance = n_rows * (probs * (1 - probs) + 1e-9)
        gradient = np.zeros(len(weights))
        hessian = np.zeros((len(weights), len(weights)))
        for start in range(0, len(design), _ROWS_PER_BLOCK):
            rows = slice(start, start + _ROWS_PER_BLOCK)
            scaled = design[rows] * np.sqrt(variance[rows, None])
            gradient += residual[rows] @ design[rows]
            hessian += scaled.T @ scaled

        step = _run_coordinate_descent(weights, gradient, hessian, penalties) - weights
        prev_loss = loss(weights)
        while loss(weights + step) > prev_loss and np.abs(step).max() > _TOLERANCE:
            step /= 2
        weights = weights + step
        if prev_loss - loss(weights) < _TOLERANCE * prev_loss:
            break
    return float(weights[0]), weights[1:]


def _run_coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the L1-penalised quadratic approximation around ``initial_weights``."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for j in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = weights[j] * hessian[j, j] - gradient[j]
            new_weight = (
                np.sign(rho) * max(abs(rho) - penalties[j], 0.0) / hessian[j, j]
            )
            gradient += hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights
