"""Regression models for a fish's ascent distance in a trial.

Both models depend on a row only through one linear predictor, so each Newton step is a single
aggregation in the JVM. Unlike MLlib's solvers, this distinguishes a true maximum from a divergent fit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishladder.config import StudyConfig
from fishladder.models.design import (
    Scaling,
    common_terms,
    indicator,
    term_columns,
    with_terms,
)
from fishladder.models.newton import Score, maximise
from fishladder.scratch import checkpoint, collect_bounded, create_small_df

_PREDICTOR = "predictor"


def fit_weibull_model(
    ascents: DataFrame, terms: dict[str, Column], top_antenna: int | None
) -> DataFrame:
    """Fit a Weibull model of ascent distance whose log scale is linear in the terms.

    Fish that reached ``top_antenna`` could have gone further, so they are right-censored there.
    Estimates are null if the likelihood has no unique finite maximum.
    """
    stopped = indicator(F.col("max_antenna") != F.lit(top_antenna)).alias("stopped")
    model_df = checkpoint(
        with_terms(ascents, terms | {"log_distance": F.log("distance")}, stopped)
    )
    scaling = Scaling.of(model_df, term_columns(len(terms) + 1))
    n_uncensored = model_df.where(F.col("stopped") == 1).count()

    # With the log cumulative hazard as the predictor, the log-likelihood is concave,
    # and the coefficient of the log distance is the shape parameter.
    predictor = F.col(_PREDICTOR)
    hazard = F.exp(predictor)
    base_score_at = _build_score_function(
        scaling.apply(model_df),
        scaling.columns,
        F.col("stopped") * predictor - hazard,
        F.col("stopped") - hazard,
        hazard,
    )
    shape_unit_vector = np.eye(len(terms) + 2)[-1]

    def score_at(theta: np.ndarray) -> Score:
        shape = theta[-1]
        if shape <= 0:
            return Score(-np.inf, theta, np.diag(theta))
        score = base_score_at(theta)
        return Score(
            score.log_likelihood + n_uncensored * np.log(shape),
            score.gradient + shape_unit_vector * n_uncensored / shape,
            score.information + np.diag(shape_unit_vector) * n_uncensored / shape**2,
        )

    names = ["intercept", *terms, "shape"]
    estimates = [None] * len(names)
    if (
        n_uncensored
        and scaling.all_vary
        and (fit := maximise(score_at, shape_unit_vector))
    ):
        *coefficients, shape = scaling.unscale(fit.estimate).tolist()
        estimates = [*(-coefficient / shape for coefficient in coefficients), shape]
    return create_small_df(
        ascents.sparkSession,
        [
            (*result, scaling.n_rows, scaling.n_rows - n_uncensored)
            for result in zip(names, estimates, strict=True)
        ],
        "term string, estimate double, n_rows bigint, n_censored bigint",
    )


def passage_terms(config: StudyConfig) -> dict[str, Column]:
    """Return the covariates used to predict flume passage."""
    return common_terms(config) | {
        "hiding_places": indicator(
            F.col("configuration").isin(*config.hold_configurations)
        )
    }


def build_passage_examples(
    ascents: DataFrame, terms: dict[str, Column], goal_antenna: int, n_folds: int = 5
) -> DataFrame:
    """Build examples from ascents, with the model terms and a ``passed`` label for reaching ``goal_antenna``.

    One fold of tags is marked ``held_out``. The split is by fish because ascents of the same fish are correlated.
    """
    held_out = (F.col("tag") % n_folds == 0).alias("held_out")
    passed = (F.col("max_antenna") >= goal_antenna).alias("passed")
    return checkpoint(with_terms(ascents, terms, "tag", "trial", held_out, passed))


def fit_passage_model(examples: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Fit a logistic regression on the training split and return a table of coefficients.

    Coefficients are null if the likelihood has no unique finite maximum.
    """
    train_df = examples.where(~F.col("held_out"))
    scaling = Scaling.of(train_df, term_columns(len(terms)))
    predictor = F.col(_PREDICTOR)
    passed = F.col("passed").cast("double")
    probability = _logistic(predictor)
    log_likelihood = (
        passed * predictor
        - F.greatest(predictor, F.lit(0.0))
        - F.log1p(F.exp(-F.abs(predictor)))
    )
    score_at = _build_score_function(
        scaling.apply(train_df),
        scaling.columns,
        log_likelihood,
        passed - probability,
        probability * (1 - probability),
    )
    names = ["intercept", *terms]
    fit = maximise(score_at, np.zeros(len(names))) if scaling.all_vary else None
    coefficients = (
        scaling.unscale(fit.estimate).tolist() if fit else [None] * len(names)
    )
    return create_small_df(
        examples.sparkSession,
        list(zip(names, coefficients, strict=True)),
        "term string, coefficient double",
    )


def predict_passage(
    examples: DataFrame, model: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Score examples with the coefficients from :func:`fit_passage_model`."""
    coefficients = dict(collect_bounded(model, len(terms) + 1, "coefficients"))
    columns = term_columns(len(terms))
    predictor = _linear_predictor(
        [coefficients[name] for name in ("intercept", *terms)], columns
    )
    return examples.withColumn("probability", _logistic(predictor)).drop(*columns)


def _logistic(predictor: Column) -> Column:
    return 1 / (1 + F.exp(-predictor))


def _linear_predictor(
    coefficients: Sequence[float | None], columns: Sequence[str]
) -> Column:
    intercept, *slopes = (
        F.lit(coefficient).cast("double") for coefficient in coefficients
    )
    return sum(
        (slope * F.col(name) for slope, name in zip(slopes, columns, strict=True)),
        intercept,
    )


def _build_score_function(
    df: DataFrame,
    columns: Sequence[str],
    log_likelihood: Column,
    gradient: Column,
    curvature: Column,
) -> Callable[[np.ndarray], Score]:
    """Build the score function from the per-row log-likelihood and its derivatives.

    ``gradient`` is the first derivative with respect to the predictor, and ``curvature`` the negated second.
    """
    terms = ["1", *columns]
    agg_exprs = [
        "sum(log_likelihood)",
        *(f"sum(slope * {term})" for term in terms),
        *(
            f"sum(curvature * {min(left, right)} * {max(left, right)})"
            for left in terms
            for right in terms
        ),
    ]
    row_exprs = {
        "log_likelihood": log_likelihood,
        "slope": gradient,
        "curvature": curvature,
    }

    def score_at(coefficients: np.ndarray) -> Score:
        with_predictor = df.withColumn(
            _PREDICTOR, _linear_predictor(coefficients.tolist(), columns)
        )
        totals = with_predictor.withColumns(row_exprs).selectExpr(*agg_exprs).first()
        return Score.unflatten(np.array(totals), len(terms))

    return score_at
