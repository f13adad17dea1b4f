"""Maximum likelihood estimation by Newton's method, typically in about six passes over the data."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_PASSES = 200
# Convergence is quadratic, so the error of the estimate is far smaller than the last step.
STEP_TOLERANCE = 1e-7
FLATNESS = 1e-10


class NotConverged(ArithmeticError):
    """Raised when a solver reaches its iteration limit. A maximum may or may not exist."""


class Score(NamedTuple):
    """A log-likelihood at one point, with its gradient and its negative Hessian."""

    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray

    def flatten(self) -> np.ndarray:
        """Pack all three fields into one vector, so that scores can be summed across partitions."""
        return np.concatenate(
            [[self.log_likelihood], self.gradient, self.information.ravel()]
        )

    @classmethod
    def unflatten(cls, values: np.ndarray, size: int) -> Score:
        """Rebuild a score for ``size`` parameters from the output of :meth:`flatten`."""
        return cls(
            values[0], values[1 : size + 1], values[size + 1 :].reshape(size, size)
        )


class Fit(NamedTuple):
    """Estimated parameters with the inverse of the observed information."""

    estimate: np.ndarray
    covariance: np.ndarray

    @property
    def std_error(self) -> np.ndarray:
        """The standard error of each parameter."""
        return np.sqrt(np.diag(self.covariance))


def invert_information(information: np.ndarray) -> np.ndarray | None:
    """Return the covariance of the estimates, or None if the information matrix is non-finite or near-singular."""
    if not np.isfinite(information).all():
        return None
    eigenvalues = np.linalg.eigvalsh(information)
    return (
        np.linalg.inv(information)
        if eigenvalues[0] > FLATNESS * max(eigenvalues[-1], 1.0)
        else None
    )


def maximise(score_fn: Callable[[np.ndarray], Score], start: np.ndarray) -> Fit | None:
    """Maximise a concave log-likelihood of standardised terms.

    Returns None if there is no unique finite maximum. Collinear terms make the information matrix
    singular immediately; under perfect separation it becomes singular as the estimate diverges.
    """
    theta, score = start, score_fn(start)
    step_size = 1.0
    for _ in range(MAX_PASSES):
        covariance = invert_information(score.information)
        if covariance is None:
            return None
        step = covariance @ score.gradient
        if np.abs(step).max() < STEP_TOLERANCE:
            return Fit(theta + step, covariance)
        new_score = score_fn(theta + step_size * step)
        tolerance = 1e-11 * (1 + abs(score.log_likelihood))
        if (
            np.isfinite(new_score.log_likelihood)
            and new_score.log_likelihood >= score.log_likelihood - tolerance
        ):
            theta = theta + step_size * step
            score = new_score
            step_size = 1.0
        else:
            step_size /= 2
    raise NotConverged(f"Newton's method did not converge in {MAX_PASSES} passes")
