"""Cox regression and diagnostics for repeated attempts, stratified by wait number within the trial."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishladder.config import StudyConfig
from fishladder.models.design import Scaling, common_terms, term_columns, with_terms
from fishladder.models.newton import Fit, Score, invert_information, maximise
from fishladder.models.passes import sum_vectors
from fishladder.models.risk_sets import (
    Batches,
    build_timeline,
    sweep,
    sweep_with_hazards,
)
from fishladder.scratch import checkpoint, create_small_df

# Wait numbers at or above this share one stratum, as they are too rare for separate baseline hazards.
LAST_STRATUM = 5


@dataclass(frozen=True)
class _CoxModel:
    """A Cox model on standardised terms. ``fit`` is None if the likelihood has no unique finite maximum."""

    rows: DataFrame
    scaling: Scaling
    n_events: int
    timeline: DataFrame | None = None
    fit: Fit | None = None

    def per_unit(self, *extra_stats: np.ndarray | None) -> list[list[float | None]]:
        """Return each term's coefficient, standard error and any ``extra_stats`` in its original units."""
        if self.fit is None:
            return [[None] * (2 + len(extra_stats))] * len(self.scaling.columns)
        return (
            np.array([self.fit.estimate, self.fit.std_error, *extra_stats])
            / self.scaling.spread
        ).T.tolist()


def attempt_terms(config: StudyConfig) -> dict[str, Column]:
    """Return the covariates of the attempt rate model."""
    return common_terms(config) | {"holding_days": F.col("holding_days")}


def prepare_model_rows(waits: DataFrame, terms: dict[str, Column]) -> DataFrame:
    """Keep the waits whose terms are all finite and assign each a ``stratum``."""
    stratum = (
        F.least("trial_interval", F.lit(LAST_STRATUM)).cast("int").alias("stratum")
    )
    return checkpoint(
        with_terms(
            waits, terms, "tag", "trial", stratum, "start_us", "stop_us", "event"
        )
    )


def to_gap_time(waits: DataFrame) -> DataFrame:
    """Convert waits to gap time, so that each starts at 0."""
    return waits.withColumns(
        {
            "start_us": F.lit(0).cast("bigint"),
            "stop_us": F.col("stop_us") - F.col("start_us"),
        }
    )


def cox_model(waits: DataFrame, terms: dict[str, Column]) -> DataFrame:
    """Estimate the log hazard ratio per unit of each term, using Breslow's method for ties.

    Coefficients and standard errors are null if the likelihood has no unique finite maximum.
    """
    model = _fit(waits, terms)
    counts = (model.scaling.n_rows, model.n_events)
    return create_small_df(
        waits.sparkSession,
        [
            (term, *estimates, *counts)
            for term, estimates in zip(terms, model.per_unit(), strict=True)
        ],
        "term string, coefficient double, std_error double, n_rows bigint, n_events bigint",
    )


def robust_errors(waits: DataFrame, terms: dict[str, Column]) -> DataFrame:
    """Return :func:`cox_model` estimates with sandwich standard errors clustered by fish (Lin and Wei, 1989)."""
    model, robust_std_errors = _fit(waits, terms), None
    if model.fit:
        robust_covariance = (
            model.fit.covariance
            @ _clustered_score_covariance(model)
            @ model.fit.covariance
        )
        robust_std_errors = np.sqrt(np.diag(robust_covariance).clip(0))
    counts = (
        model.scaling.n_rows,
        model.n_events,
        model.rows.select("tag").distinct().count(),
    )
    return create_small_df(
        waits.sparkSession,
        [
            (term, *estimates, *counts)
            for term, estimates in zip(
                terms, model.per_unit(robust_std_errors), strict=True
            )
        ],
        "term string, coefficient double, std_error double, robust_std_error double, "
        "n_rows bigint, n_events bigint, n_fish bigint",
    )


def proportionality_test(waits: DataFrame, terms: dict[str, Column]) -> DataFrame:
    """Check proportional hazards with score tests for linear time interactions, per term and jointly (``global``).

    ``chi_square`` is null if the fit failed or an interaction is collinear with the main effects.
    """
    model, n_terms = _fit(waits, terms), len(terms)
    score = _score_with_time_interactions(model) if model.fit else None

    def compute_chi_square(term_indices: Sequence[int]) -> float | None:
        param_indices = [
            *range(n_terms),
            *(n_terms + term_index for term_index in term_indices),
        ]
        covariance = (
            invert_information(score.information[np.ix_(param_indices, param_indices)])
            if score
            else None
        )
        return (
            None
            if covariance is None
            else float(
                score.gradient[param_indices]
                @ covariance
                @ score.gradient[param_indices]
            )
        )

    tests = {term: [index] for index, term in enumerate(terms)} | {
        "global": range(n_terms)
    }
    return create_small_df(
        waits.sparkSession,
        [
            (term, len(term_indices), compute_chi_square(term_indices), model.n_events)
            for term, term_indices in tests.items()
        ],
        "term string, degrees int, chi_square double, n_events bigint",
    )


def _fit(waits: DataFrame, terms: dict[str, Column]) -> _CoxModel:
    model_df = prepare_model_rows(waits, terms)
    scaling = Scaling.of(model_df, term_columns(len(terms)))
    n_events = model_df.where(F.col("event") == 1).count()
    if not (n_events and scaling.all_vary):
        return _CoxModel(model_df, scaling, n_events)
    timeline = build_timeline(scaling.apply(model_df), scaling.columns)

    def score_at(beta: np.ndarray) -> Score:
        iter_chunks = sweep(timeline, beta)

        def compute_scores(batches: Batches) -> Iterator[np.ndarray]:
            for chunk in iter_chunks(batches):
                log_likelihood = (
                    chunk.terms[chunk.is_event] @ beta - np.log(chunk.total_risk)
                ).sum()
                yield Score(
                    log_likelihood,
                    chunk.surprises().sum(axis=0),
                    chunk.covariances.sum(axis=0),
                ).flatten()

        return Score.unflatten(sum_vectors(timeline, compute_scores), len(beta))

    return _CoxModel(
        model_df, scaling, n_events, timeline, maximise(score_at, np.zeros(len(terms)))
    )


def _clustered_score_covariance(model: _CoxModel) -> np.ndarray:
    """Aggregate score residuals per fish and return the sum of their outer products."""
    columns = model.scaling.columns
    iter_with_hazards = sweep_with_hazards(model.timeline, model.fit.estimate)

    def compute_residuals(batches: Batches) -> Batches:
        for chunk, hazards in iter_with_hazards(batches):
            residuals = chunk.risks[:, None] * (
                hazards[:, 1:] - chunk.terms * hazards[:, :1]
            )
            residuals[chunk.is_event] = chunk.surprises()
            yield pa.record_batch(
                {
                    "tag": chunk.rows["tag"],
                    **dict(zip(columns, residuals.T, strict=True)),
                }
            )

    residuals = model.timeline.mapInArrow(
        compute_residuals,
        ", ".join(["tag bigint", *(f"{name} double" for name in columns)]),
    )
    residuals_by_fish = residuals.groupBy("tag").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    cross_products = residuals_by_fish.agg(
        *(
            F.sum(F.col(left) * F.col(right))
            for left, right in product(columns, repeat=2)
        )
    ).first()
    return np.reshape(tuple(cross_products), (len(columns), -1))


def _score_with_time_interactions(model: _CoxModel) -> Score:
    """Compute the score for the main effects, followed by their interactions with standardised time.

    It is evaluated at the fitted coefficients, with the interaction coefficients set to zero.
    """
    time_scaling = Scaling.of(model.rows.where(F.col("event") == 1), ["stop_us"])
    iter_chunks = sweep(model.timeline, model.fit.estimate)

    def compute_scores(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches):
            times = (
                chunk.rows["time_us"].to_numpy()[chunk.is_event] - time_scaling.mean
            ) / (time_scaling.spread[0] or np.inf)
            powers = np.vander(times, 2, increasing=True)
            information = np.einsum(
                "na,nb,nij->aibj", powers, powers, chunk.covariances
            )
            yield Score(
                0.0, (powers.T @ chunk.surprises()).ravel(), information
            ).flatten()

    return Score.unflatten(
        sum_vectors(model.timeline, compute_scores), 2 * len(model.fit.estimate)
    )
