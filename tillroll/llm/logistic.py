"""Deterministic logistic regression and Platt scaling for a bounded sample."""

from typing import NamedTuple

import numpy as np

from tillroll.llm import arrays


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: non-zero ``values``, their ``columns``, and row offsets in ``bounds``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return arrays.sum_per_text(weights[self.columns] * self.values, self.bounds)

    def transposed_times(self, row_values: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            self.values * arrays.repeat_per_value(row_values, self.bounds),
            size,
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    size: int,
    l2_penalty: float = 0.003,
    num_iterations: int = 60,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept by accelerated gradient descent on the L2-regularized log loss.

    Features are mean-centred, which decouples the intercept from the weights and allows much larger steps.
    """
    if not len(labels):
        return np.zeros(size), 0.0
    feature_means = features.transposed_times(
        np.full(len(labels), 1 / len(labels)), size
    )

    def centred_matvec(weights: np.ndarray) -> np.ndarray:
        return features.times(weights) - feature_means @ weights

    def centred_rmatvec(row_values: np.ndarray) -> np.ndarray:
        return features.transposed_times(row_values - row_values.mean(), size)

    # Estimate the maximum curvature by power iteration to get a safe step size.
    eigenvector = centred_rmatvec(np.cos(np.arange(len(labels))))
    for _ in range(6):
        eigenvector = centred_rmatvec(
            centred_matvec(eigenvector / (np.linalg.norm(eigenvector) or 1))
        )
    step_sizes = np.append(
        np.full(size, 1 / (np.linalg.norm(eigenvector) / 3 + l2_penalty)),
        3 / len(labels),
    )

    params = lookahead = np.zeros(size + 1)
    for iteration in range(num_iterations):
        errors = sigmoid(centred_matvec(lookahead[:-1]) + lookahead[-1]) - labels
        prev_params = params
        params = lookahead - step_sizes * np.append(
            centred_rmatvec(errors) + l2_penalty * lookahead[:-1], errors.sum()
        )
        lookahead = params + iteration / (iteration + 3) * (params - prev_params)
    return params[:-1], float(params[-1] - feature_means @ params[:-1])


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map ``margins`` to the log odds of ``labels`` (Platt, 1999).

    Smoothed targets and a weak prior towards the identity mapping keep the fit stable on small or separable samples.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # Using this upper bound on the Hessian guarantees descent, unlike plain Newton steps.
    inverse_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    params = prior_mean = np.array([1.0, 0.0])
    for _ in range(2_000):
        params = params - inverse_hessian_bound @ (
            inputs.T @ (sigmoid(inputs @ params) - targets) + params - prior_mean
        )
    return float(params[0]), float(params[1])
