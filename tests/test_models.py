"""Test fitted models against brute-force likelihoods and the known parameters of simulated data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fishladder.models import ascent, cox, frailty, gap_mixture, newton, passes
from fishladder.models.gap_mixture import fit_mixture
from fishladder.models.motivation import fish_motivation
from fishladder.models.shapes import cluster_attempts
from fishladder.plans import models, named_queries, sql
from fishladder.scratch import create_small_df
from tests.support import (
    assert_same_rows,
    run_checks_concurrently,
    rows_of,
    fetch_sql_records,
)

WAITS_SCHEMA = "tag bigint, trial bigint, trial_interval bigint, start_us bigint, stop_us bigint, event int, x double"


def estimate_derivatives(func, point, step_sizes):
    """Estimate the gradient and Hessian using central differences."""
    offsets = np.diag(step_sizes)

    def gradient(x):
        return np.array([func(x + dx) - func(x - dx) for dx in offsets]) / (
            2 * step_sizes
        )

    return gradient(point), np.array(
        [gradient(point + dx) - gradient(point - dx) for dx in offsets]
    ) / (2 * step_sizes[:, None])


def assert_is_maximum(func, point, step_sizes):
    """Assert that ``point`` is within 0.001 standard errors of a maximum, and return the standard errors."""
    gradient, hessian = estimate_derivatives(
        func, np.array(point), np.array(step_sizes)
    )
    assert np.linalg.eigvalsh(hessian).max() < 0
    std_errors = np.sqrt(np.diag(np.linalg.inv(-hessian)))
    assert np.abs(np.linalg.solve(hessian, gradient) / std_errors).max() < 1e-3
    return std_errors


def drop_incomplete_records(records, *columns):
    return [
        row for row in records if all(row[column] is not None for column in columns)
    ]


def to_column_arrays(records, *columns):
    return [np.array([row[column] for row in records]) for column in columns]


def get_common_covariates(row):
    return [
        row["flow"] == "150",
        row["species"] == "K",
        row["temp"],
        row["fork_length"],
    ]


@pytest.fixture
def scattered(spark, monkeypatch):
    """Return a session that splits even small inputs across many partitions and Arrow batches."""
    monkeypatch.setattr(passes, "FAN_IN", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    return session


def build_risk_sets(study_dir: str, use_gap_time: bool):
    """Return the waits, covariates and event indicators of a Cox model, plus each event's time and risk set."""
    rows = drop_incomplete_records(
        fetch_sql_records(study_dir, "trial_waits"),
        "temp",
        "fork_length",
        "holding_days",
    )
    covariates = np.array(
        [[*get_common_covariates(row), row["holding_days"]] for row in rows],
        dtype=float,
    )
    start, stop, event, wait_no = to_column_arrays(
        rows, "start_us", "stop_us", "event", "wait_no"
    )
    if use_gap_time:
        start, stop = 0 * start, stop - start
    stratum = np.minimum(wait_no, 5)
    times = stop[event == 1, None]
    return (
        rows,
        covariates,
        event,
        times,
        (stratum == stratum[event == 1, None]) & (start < times) & (times <= stop),
    )


def test_proportionality_statistic_is_null_when_all_event_times_are_tied(spark):
    waits_df = create_small_df(
        spark,
        [(tag, 1, 1, 0, 9, tag % 2, float(tag % 3)) for tag in range(9)],
        WAITS_SCHEMA,
    )
    assert rows_of(cox.proportionality_test(waits_df, {"x": F.col("x")})) == [
        ("global", 1, None, 4),
        ("x", 1, None, 4),
    ]


def test_solvers_raise_at_iteration_limit(spark, monkeypatch):
    for module, limit_name in (
        (newton, "MAX_PASSES"),
        (frailty, "MAX_PASSES"),
        (gap_mixture, "MAX_STEPS"),
    ):
        monkeypatch.setattr(module, limit_name, 1)
    waits_df = create_small_df(
        spark,
        [(tag, 1, 1, 0, 1 + tag, 1, float(tag % 3)) for tag in range(9)],
        WAITS_SCHEMA,
    )
    for model in (cox.cox_model, frailty.mixed_effects_model):
        with pytest.raises(newton.NotConverged):
            model(waits_df, {"x": F.col("x")})
    with pytest.raises(newton.NotConverged):
        fit_mixture(passes.Histogram(np.array([1.0, 2.0, 90.0]), np.ones(3)))


@pytest.mark.parametrize(
    "terms", [["x"], ["tag", "2 * tag"], ["1"]], ids=["runaway", "repeated", "constant"]
)
def test_cox_estimates_are_null_without_a_unique_maximum(spark, terms):
    waits_df = create_small_df(
        spark,
        [(time % 3, 1, 1, 0, time, 1, float(time < 4)) for time in range(1, 8)],
        WAITS_SCHEMA,
    )
    fit_df = cox.cox_model(
        waits_df, {term: F.expr(term).cast("double") for term in terms}
    )
    assert set(rows_of(fit_df, "coefficient", "std_error", "n_rows")) == {
        (None, None, 7)
    }


def simulate_waits(rng, fish_effects, trial_effects, get_trials) -> list[tuple]:
    """Simulate Poisson attempts per fish and trial with a coefficient of 0.5 for ``x``, plus one invalid (NaN) wait."""
    waits, duration_us = [], 3 * 3600 * 10**6
    for tag, fish_effect in enumerate(fish_effects):
        for trial in get_trials(tag):
            x, start, wait_no = float(rng.integers(2)), 0, 1
            while start < duration_us:
                stop = (
                    start
                    + 1
                    + int(
                        rng.exponential(
                            duration_us
                            / 2
                            / math.exp(0.5 * x + fish_effect + trial_effects[trial])
                        )
                    )
                )
                waits.append(
                    (
                        tag,
                        trial,
                        wait_no,
                        start,
                        min(stop, duration_us),
                        int(stop < duration_us),
                        x,
                    )
                )
                start, wait_no = stop, wait_no + 1
    return [*waits, (0, 0, 1, 0, duration_us, 1, math.nan)]


def test_mixed_model_with_many_trials_and_negligible_variances_matches_cox_model(spark):
    rng = np.random.default_rng(6)
    rows = simulate_waits(
        rng, np.zeros(700), np.zeros(2101), lambda tag: range(3 * tag, 3 * tag + 4)
    )
    waits_df = create_small_df(spark, rows, WAITS_SCHEMA)
    terms = {"x": F.col("x")}
    mixed_df = frailty.mixed_effects_model(waits_df, terms, variances=(1e-10, 1e-10))
    assert mixed_df.where("component = 'random' AND term = 'trial'").count() == 2101
    mixed_row = mixed_df.first()
    cox_row = cox.cox_model(waits_df, terms).first()
    assert mixed_row.estimate == pytest.approx(cox_row.coefficient, abs=1e-4)
    assert mixed_row.std_error == pytest.approx(cox_row.std_error, rel=0.03)


def test_mixed_model_recovers_simulated_effects(scattered):
    rng = np.random.default_rng(5)
    fish_effects = rng.normal(0, 0.7, 300)
    trial_effects = rng.normal(0, 0.4, 40)
    waits = simulate_waits(
        rng,
        fish_effects,
        trial_effects,
        lambda _: rng.choice(40, 8, replace=False).tolist(),
    )

    estimates = defaultdict(list)
    for row in rows_of(
        frailty.mixed_effects_model(
            create_small_df(scattered, waits, WAITS_SCHEMA), {"x": F.col("x")}
        )
    ):
        estimates[row[:2]].append(row[3])
    assert estimates["fixed", "x"] == pytest.approx([0.5], abs=0.08)
    assert estimates["variance", "fish"] == pytest.approx([fish_effects.var()], rel=0.2)
    assert estimates["variance", "trial"] == pytest.approx(
        [trial_effects.var()], rel=0.2
    )
    assert np.corrcoef(estimates["random", "fish"], fish_effects)[0, 1] > 0.9
    assert np.corrcoef(estimates["random", "trial"], trial_effects)[0, 1] > 0.9


def test_passage_predictions_are_null_under_perfect_separation(spark):
    ascents_df = create_small_df(
        spark,
        [(tag, 1, tag) for tag in range(1, 12)],
        "tag bigint, trial bigint, max_antenna int",
    )
    examples_df = ascent.build_passage_examples(
        ascents_df, {"size": F.col("tag").cast("double")}, goal_antenna=6
    )
    predictions_df = ascent.predict_passage(
        examples_df, ascent.fit_passage_model(examples_df, ["size"]), ["size"]
    )
    assert rows_of(predictions_df, "probability") == [(None,)] * 11


def test_motivation_maximises_the_negative_binomial_likelihood(spark):
    rng = np.random.default_rng(7)
    hours = rng.uniform(0.01, 20, 3000)
    counts = rng.poisson(0.4 * hours * rng.gamma(1.5, 1 / 1.5, 3000))
    counts[0] = 400
    rows = [(tag, "R", int(counts[tag]), hours[tag]) for tag in range(3000)]
    rows += [(-1, "idle", 0, 5.0), (-2, "alike", 2, 1.0), (-3, "alike", 4, 2.0)]
    exposure_df = create_small_df(
        spark,
        rows,
        "tag bigint, species string, n_attempts bigint, hours_at_risk double",
    )
    equal_rate_row, _, no_attempts_row, outlier_row, *_ = rows_of(
        fish_motivation(exposure_df)
    )

    def log_likelihood(theta):
        mu, shape = theta[0] * hours, theta[1]
        log_gamma_sum = sum(
            math.lgamma(shape + count) - math.lgamma(shape) for count in counts
        )
        return (
            log_gamma_sum
            + counts @ np.log(mu / (shape + mu))
            + shape * np.log(shape / (shape + mu)).sum()
        )

    rate, shape, motivation = outlier_row[4:]
    assert_is_maximum(log_likelihood, [rate, shape], [1e-4, 1e-4])
    assert motivation == pytest.approx((shape + 400) / (shape + rate * hours[0]))
    assert equal_rate_row[4:] == pytest.approx((2, 1000, 1))
    assert no_attempts_row[4:] == (None, None, None)


def test_gap_mixture_matches_best_em_fit_on_raw_gaps(spark, awkward_study):
    steps = fetch_sql_records(awkward_study, "steps")
    gaps = np.array(
        [
            row["gap_s"]
            for row in steps
            if row["gap_s"] and row["ts"].date() == row["previous_ts"].date()
        ]
    )

    def densities(weight, fast_mean, slow_mean, gap=gaps):
        return weight / fast_mean * np.exp(-gap / fast_mean), (
            1 - weight
        ) / slow_mean * np.exp(-gap / slow_mean)

    def fit_em(initial_fast_mean):
        mixture = (0.5, initial_fast_mean, gaps.mean())
        for _ in range(1500):
            posterior = densities(*mixture)[0] / sum(densities(*mixture))
            mixture = (
                posterior.mean(),
                np.average(gaps, weights=posterior),
                np.average(gaps, weights=1 - posterior),
            )
        return mixture

    best = max(
        map(fit_em, np.geomspace(1e-6, 100, 9)),
        key=lambda mixture: np.log(sum(densities(*mixture))).sum(),
    )
    ((n_gaps, *mixture, threshold),) = rows_of(
        models.gap_mixture_threshold(spark, awkward_study)
    )
    assert n_gaps == len(gaps)
    assert mixture == pytest.approx(best, rel=1e-7)
    assert np.divide(*densities(*mixture, threshold)) == pytest.approx(1)


def test_fit_mixture_recovers_components_with_close_means():
    gaps = np.geomspace(1e-12, 60, 4000)
    weights = gaps * (0.5 * np.exp(-gaps) + 0.5 / 1.2 * np.exp(-gaps / 1.2))
    assert fit_mixture(passes.Histogram(gaps, weights)) == pytest.approx(
        (0.5, 1, 1.2), rel=1e-4
    )


@pytest.mark.parametrize(
    "gaps", [[], [3.0, 3.0], [1.0, 2.0, 3.0, 4.0]], ids=["none", "equal", "even"]
)
def test_fit_mixture_returns_none_when_single_exponential_fits_equally_well(gaps):
    assert fit_mixture(passes.Histogram(np.array(gaps), np.ones(len(gaps)))) is None


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    rows = [(tag, 1, 2 + (tag > 2), 1, 0.0, 0.0) for tag in range(5)]
    schema = "tag bigint, presence bigint, max_antenna int, last_antenna int, duration_s double, time_to_max_s double"
    clustered_df = cluster_attempts(create_small_df(spark, rows, schema)).attempts
    assert [row[-1] for row in rows_of(clustered_df)] == [1, 1, 1, 2, 2]


def test_passage_probabilities_match_iterating_the_markov_chain(spark, awkward_study):
    visits = sorted(
        fetch_sql_records(awkward_study, "antenna_visits"),
        key=itemgetter("tag", "run", "visit"),
    )
    states = [(visit["antenna"], visit["direction"]) for visit in visits]
    n_visits = Counter(states)
    transition_counts = Counter(
        pair for pair in pairwise(states) if pair[1][1] != "first"
    )
    probabilities = dict.fromkeys(n_visits, 0.0)
    for _ in range(500):
        next_probabilities = dict.fromkeys(n_visits, 0.0)
        for (state, next_state), count in transition_counts.items():
            next_probabilities[state] += (
                count / n_visits[state] * probabilities[next_state]
            )
        probabilities = {
            state: 1.0 if state[0] == 12 else next_probabilities[state]
            for state in n_visits
        }

    expected = [
        (*state, count, probabilities[state]) for state, count in n_visits.items()
    ]
    assert_same_rows(rows_of(models.passage_chances(spark, awkward_study)), expected)


def test_empty_study_produces_no_estimates(spark, empty_study):
    def collect_non_string_values(query):
        # Drop the degrees of freedom: they depend on the model's terms, not on the data.
        rows = rows_of(query(spark, empty_study).drop("degrees"))
        return {value for row in rows for value in row if not isinstance(value, str)}

    non_sql_queries = {
        name: query
        for name, query in named_queries().items()
        if not (sql.SQL_DIR / f"{name}.sql").exists()
    }
    for name, future in run_checks_concurrently(
        {
            name: partial(collect_non_string_values, query)
            for name, query in non_sql_queries.items()
        }
    ).items():
        assert future.result() <= {None, 0}, name


def test_mixed_model_entries_grow_only_by_trial_pairs_per_additional_fish():
    parameters = frailty._Parameters(
        np.arange(2), np.zeros(1 + cox.LAST_STRATUM + 2), 0.5, 0.05
    )
    cells = [
        {
            "trial": i % 2,
            "stratum": 1 + i // 2,
            "events": 1,
            "exposure": 0.5,
            "terms": [1.0],
        }
        for i in range(4)
    ]

    def count_entries(n_fish: int) -> int:
        entries = frailty._entries(
            pa.record_batch({"cells": [cells] * n_fish}), parameters
        )
        return sum(np.size(values) for _, values in entries)

    assert count_entries(101) - count_entries(1) == 100 * 2 * 2
