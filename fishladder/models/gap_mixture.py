"""Estimate the gap threshold from an exponential mixture of within-attempt and between-attempt gaps."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishladder.functions.clock import SECOND_US
from fishladder.models.newton import NotConverged, Score
from fishladder.models.passes import Histogram, log_histograms
from fishladder.scratch import create_small_df

N_STARTS = 24
MAX_STEPS = 2_000
# A log-likelihood gain per gap below this is indistinguishable from rounding error.
ROUNDING_TOLERANCE = 1e-14
# Minimum log-likelihood gain per gap for a mixture to be preferred over a single exponential.
MIN_GAIN = 1e-10


class Mixture(NamedTuple):
    """A two-component exponential mixture. The fast component has the smaller mean."""

    fast_weight: float
    fast_mean_s: float
    slow_mean_s: float

    def log_densities(self, gaps: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
        """Return the log of each component's weighted density."""
        return (
            np.log(self.fast_weight / self.fast_mean_s) - gaps / self.fast_mean_s,
            np.log((1 - self.fast_weight) / self.slow_mean_s) - gaps / self.slow_mean_s,
        )

    def log_likelihood(self, gaps: Histogram) -> float:
        """Return the log-likelihood of ``gaps`` under the mixture."""
        return gaps.weights @ np.logaddexp(*self.log_densities(gaps.values))

    def threshold_s(self) -> float:
        """Return the gap length that is equally likely to fall within an attempt or between attempts."""
        log_fast, log_slow = self.log_densities(0.0)
        return float(
            (log_fast - log_slow) / (1 / self.fast_mean_s - 1 / self.slow_mean_s)
        )


def gap_mixture(steps: DataFrame) -> DataFrame:
    """Fit the mixture to all positive same-day gaps. Estimates are null if a single exponential fits as well."""
    same_day = F.col("previous_ts").cast("date") == F.col("ts").cast("date")
    same_day_gaps_df = steps.where(same_day & (F.col("gap_us") > 0))
    gaps = log_histograms(same_day_gaps_df, F.col("gap_us") / SECOND_US, F.lit(1))[()]
    mixture = fit_mixture(gaps)
    estimates = (*mixture, mixture.threshold_s()) if mixture else (None,) * 4
    return create_small_df(
        steps.sparkSession,
        [(round(gaps.weights.sum()), *estimates)],
        "n_gaps bigint, fast_weight double, fast_mean_s double, slow_mean_s double, threshold_s double",
    )


def fit_mixture(gaps: Histogram) -> Mixture | None:
    """Return the best fit from initial splits across the range, or None if a single exponential fits as well."""
    if len(gaps.values) == 0 or np.isclose(
        gaps.values.min(), gaps.values.max(), rtol=1e-6, atol=0
    ):
        return None
    splits = np.geomspace(gaps.values.min(), gaps.values.max(), N_STARTS + 2)[1:-1]
    maxima = (
        _maximise_likelihood(
            _mixture_from_responsibilities(gaps, gaps.values < split), gaps
        )
        for split in splits
    )
    best = max(maxima, key=lambda mixture: mixture.log_likelihood(gaps))
    single_log_likelihood = -np.log(np.average(gaps.values, weights=gaps.weights)) - 1
    return (
        best
        if best.log_likelihood(gaps) / gaps.weights.sum()
        > single_log_likelihood + MIN_GAIN
        else None
    )


def _mixture_from_responsibilities(
    gaps: Histogram, fast_responsibilities: np.ndarray
) -> Mixture:
    fast_weights = gaps.weights * fast_responsibilities
    slow_weights = gaps.weights - fast_weights
    means = (
        float(weights @ gaps.values / weights.sum())
        for weights in (fast_weights, slow_weights)
    )
    return Mixture(float(fast_weights.sum() / gaps.weights.sum()), *means)


def _maximise_likelihood(start: Mixture, gaps: Histogram) -> Mixture:
    """Run Newton's method on the log odds of the weight and the log means until convergence.

    The likelihood is not concave, so absolute eigenvalues are used and each step is halved until it improves the fit.
    """
    theta = np.log(
        [
            start.fast_weight / (1 - start.fast_weight),
            start.fast_mean_s,
            start.slow_mean_s,
        ]
    )
    score, step_size = _score(theta, gaps), 1.0
    for _ in range(MAX_STEPS):
        eigenvalues, eigenvectors = np.linalg.eigh(score.information)
        step = eigenvectors @ (
            score.gradient
            @ eigenvectors
            / np.maximum(np.abs(eigenvalues), ROUNDING_TOLERANCE)
        )
        step *= step_size / max(np.abs(step).max(), 1.0)
        new_score = _score(theta + step, gaps)
        if step @ score.gradient < ROUNDING_TOLERANCE:
            log_odds, *log_means = theta + step * (
                new_score.log_likelihood > score.log_likelihood - ROUNDING_TOLERANCE
            )
            fast_odds = np.exp(log_odds if log_means[0] <= log_means[1] else -log_odds)
            return Mixture(
                float(fast_odds / (1 + fast_odds)), *sorted(np.exp(log_means).tolist())
            )
        if new_score.log_likelihood > score.log_likelihood:
            theta = theta + step
            score = new_score
            step_size = 1.0
        else:
            step_size /= 2
    raise NotConverged(f"the gap mixture did not converge in {MAX_STEPS} steps")


def _score(theta: np.ndarray, gaps: Histogram) -> Score:
    """Return the mean log-likelihood per gap and its derivatives."""
    weight = 1 / (1 + np.exp(-theta[0]))
    means = np.exp(theta[1:])
    log_fast, log_slow = Mixture(weight, *means).log_densities(gaps.values)
    log_density = np.logaddexp(log_fast, log_slow)
    masses = gaps.weights / gaps.weights.sum()
    posteriors = np.exp([log_fast - log_density, log_slow - log_density])
    scaled = gaps.values / means[:, None]
    gradient = np.append(
        masses @ posteriors[0] - weight, posteriors * (scaled - 1) @ masses
    )
    contrast = np.array([np.ones(len(masses)), scaled[0] - 1, 1 - scaled[1]])
    complete_data_info = np.diag(
        np.append(weight * (1 - weight), posteriors * scaled @ masses)
    )
    return Score(
        masses @ log_density,
        gradient,
        complete_data_info - (contrast * masses * posteriors.prod(axis=0)) @ contrast.T,
    )
