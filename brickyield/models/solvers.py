"""Solvers that compute regression weights from a covariance matrix.

``gram`` is the feature covariance matrix, and ``cross_cov`` is each feature's covariance with the
label. Constant features get a weight of 0.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues below this fraction of the largest indicate collinearity.
COLLINEARITY_TOLERANCE = 1e-10
# A variable counts as constant unless its variance exceeds this multiple of its rounding error.
MIN_SIGNAL_TO_NOISE = 100
# The Lasso has converged when all gradient conditions hold within this relative tolerance.
GRADIENT_TOLERANCE = 1e-11
MAX_SWEEPS = 10_000
# Keeps a Newton step finite along a collinear direction.
DAMPING = 1e-12


def denoise_covariance(covariance: np.ndarray, error_bounds: np.ndarray) -> np.ndarray:
    """Zero out the variables and directions whose variance is only rounding error.

    ``error_bounds`` bounds the error of each variance. If retained, such directions can have
    negative variance, leaving the loss unbounded below.
    """
    has_variance = np.diag(covariance) > MIN_SIGNAL_TO_NOISE * error_bounds
    covariance = np.where(np.outer(has_variance, has_variance), covariance, 0.0)
    scale = _inverse_deviations(covariance)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance * np.outer(scale, scale))
    is_noise = (
        eigenvalues
        < (error_bounds * scale**2) @ eigenvectors**2 + COLLINEARITY_TOLERANCE
    )
    noise_basis = np.sqrt(np.diag(covariance))[:, None] * eigenvectors[:, is_noise]
    return covariance - noise_basis * eigenvalues[is_noise] @ noise_basis.T


def compute_whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Compute a matrix that maps centred features to uncorrelated, unit-variance components.

    Constant and collinear directions are dropped, so it can have fewer columns than rows.
    """
    scale = _inverse_deviations(gram)
    eigenvalues, eigenvectors = np.linalg.eigh(gram * np.outer(scale, scale))
    above_tolerance = eigenvalues > COLLINEARITY_TOLERANCE * eigenvalues.max()
    return (
        scale[:, None]
        * eigenvectors[:, above_tolerance]
        / np.sqrt(eigenvalues[above_tolerance])
    )


def least_squares(gram: np.ndarray, cross_cov: np.ndarray) -> np.ndarray:
    """Solve ordinary least squares, breaking ties by the minimum norm of the scaled weights."""
    basis = compute_whitening_matrix(gram)
    return basis @ (basis.T @ cross_cov)


def lasso(gram: np.ndarray, cross_cov: np.ndarray, alpha: float) -> np.ndarray:
    """Solve the Lasso with the penalty on unscaled weights, iterating until the KKT conditions hold.

    Coordinate descent identifies the active set, and Newton steps on that set converge even when
    its features are nearly collinear, as the group means are.
    """
    scale = _inverse_deviations(gram)
    gram = gram * np.outer(scale, scale)
    cross_cov = cross_cov * scale
    penalty = alpha * scale
    weights = np.zeros(len(cross_cov))
    for _ in range(MAX_SWEEPS):
        for j in np.flatnonzero(scale):
            residual_cov = cross_cov[j] - gram[j] @ weights + weights[j]
            weights[j] = np.sign(residual_cov) * max(
                abs(residual_cov) - penalty[j], 0.0
            )
        weights = _optimize_active_set(
            gram, cross_cov - penalty * np.sign(weights), weights
        )

        residual_cov = cross_cov - gram @ weights
        kkt_violation = np.where(
            weights == 0,
            abs(residual_cov) - penalty,
            abs(residual_cov - penalty * np.sign(weights)),
        )
        if kkt_violation.max() <= GRADIENT_TOLERANCE * max(
            abs(cross_cov).max(), abs(weights).max()
        ):
            return np.where(weights == 0, 0.0, weights * scale)
    raise ArithmeticError("The Lasso did not converge")


def _optimize_active_set(
    gram: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Jointly optimise the non-zero weights with Newton steps, dropping any that reach zero."""
    while True:
        active = np.flatnonzero(weights)
        damped_gram = gram[np.ix_(active, active)] + DAMPING * np.eye(len(active))
        step = np.zeros(len(weights))
        step[active] = np.linalg.solve(damped_gram, (target - gram @ weights)[active])
        is_shrinking = weights * step < 0
        zero_crossings = np.divide(
            -weights, step, out=np.full(len(step), np.inf), where=is_shrinking
        )
        if zero_crossings.min() > 1:
            return weights + step
        weights = np.where(
            zero_crossings == zero_crossings.min(),
            0.0,
            weights + zero_crossings.min() * step,
        )


def _inverse_deviations(gram: np.ndarray) -> np.ndarray:
    std_devs = np.sqrt(np.diag(gram))
    return np.divide(1.0, std_devs, out=np.zeros(len(std_devs)), where=std_devs > 0)
