"""Estimate each fish's motivation (relative attempt rate) with a gamma-Poisson model per species."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishladder.models.passes import Histogram, log_histograms
from fishladder.scratch import checkpoint, create_small_df

SHAPE_RANGE = (0.001, 1000.0)
SHAPE_GRID_SIZE = 37


def fish_motivation(exposure: DataFrame) -> DataFrame:
    """Estimate each fish's attempt rate relative to its species, shrunk towards 1 when its exposure is low.

    ``species_rate`` and ``species_shape`` maximise the negative binomial likelihood; a small shape
    means high variation between fish. All three estimates are null for a species with no attempts.
    """
    fish_df = checkpoint(
        exposure.select("tag", "species", "n_attempts", "hours_at_risk")
    )
    attempts = F.col("n_attempts")
    hours = F.col("hours_at_risk")
    weights = F.create_map(F.lit("fish"), F.lit(1), F.lit("attempts"), attempts)
    weighted_df = fish_df.select("*", F.explode(weights).alias("per", "weight"))
    histograms = log_histograms(weighted_df, hours, F.col("weight"), ["species", "per"])
    # Safe to collect: a species with N attempts in total has fewer than sqrt(2N) distinct counts.
    frequencies_df = (
        fish_df.where(attempts > 0)
        .groupBy("species", "n_attempts")
        .count()
        .groupBy("species")
        .agg(F.collect_list(F.array("n_attempts", "count")))
    )
    fits = [
        (
            species,
            *_NegativeBinomial(
                histograms[species, "fish"],
                histograms[species, "attempts"],
                frequencies,
            ).fit(),
        )
        for species, frequencies in frequencies_df.collect()
    ]
    fits_df = create_small_df(
        fish_df.sparkSession,
        fits,
        "species string, species_rate double, species_shape double",
    )
    rate = F.col("species_rate")
    shape = F.col("species_shape")
    motivation = (shape + attempts) / (shape + rate * hours)
    return fish_df.join(fits_df, "species", "left").select(
        *fish_df.columns, rate, shape, motivation.alias("motivation")
    )


class _NegativeBinomial:
    """Negative binomial likelihood for one species, from its hours at risk weighted by fish and by attempts."""

    def __init__(
        self, by_fish: Histogram, by_attempts: Histogram, frequencies: list[list[int]]
    ) -> None:
        self._by_fish = by_fish
        self._by_attempts = by_attempts
        n_attempts, n_fish = np.array(frequencies).T
        self._n_fish_above = np.cumsum(np.bincount(n_attempts, n_fish)[:0:-1])[::-1]
        self._counts = np.arange(len(self._n_fish_above))

    def fit(self) -> tuple[float, float]:
        """Return the maximum likelihood rate and shape, comparing the local maxima and both shape bounds."""
        grid = [
            (shape, self._shape_slope(shape))
            for shape in np.geomspace(*SHAPE_RANGE, SHAPE_GRID_SIZE)
        ]
        local_maxima = [
            _bisect_root(self._shape_slope, low, high)
            for (low, slope_before), (high, slope_after) in pairwise(grid)
            if slope_before > 0 >= slope_after
        ]
        shape = max([*SHAPE_RANGE, *local_maxima], key=self._profile)
        return self._best_rate(shape), shape

    def _best_rate(self, shape: float) -> float:
        def compute_slope(rate: float) -> float:
            expected = rate * self._by_fish.values
            observed_term = self._by_attempts.weights @ (
                1 / (shape + rate * self._by_attempts.values)
            )
            return observed_term - self._by_fish.weights @ (
                expected / (shape + expected)
            )

        return _bisect_root(compute_slope, 1e-15, 1e15)

    def _shape_slope(self, shape: float) -> float:
        expected = self._best_rate(shape) * self._by_fish.values
        return self._n_fish_above @ (
            1 / (shape + self._counts)
        ) - self._by_fish.weights @ np.log1p(expected / shape)

    def _profile(self, shape: float) -> float:
        rate = self._best_rate(shape)
        return (
            self._n_fish_above @ np.log(shape + self._counts)
            + self._by_attempts.weights
            @ np.log(rate / (shape + rate * self._by_attempts.values))
            - shape
            * self._by_fish.weights
            @ np.log1p(rate * self._by_fish.values / shape)
        )


def _bisect_root(function: Callable[[float], float], low: float, high: float) -> float:
    """Find where a function changes from positive to negative, using bisection on a log scale."""
    while high > low * (1 + 1e-14):
        middle = np.sqrt(low * high)
        low, high = (middle, high) if function(middle) > 0 else (low, middle)
    return float(low)
