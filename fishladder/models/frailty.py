"""Cox model with crossed random effects for fish and trial, fitted by penalised partial likelihood.

The log attempt rate is the sum of a stratum baseline, the fixed effects, and normal random effects for
the fish and the trial. Fitting alternates between two steps. Given all effects, the exact risk sets yield
the Breslow baseline hazard and each fish's exposure. Given the exposures, the model is a Poisson regression.

There is one effect per fish, so fish effects stay on the executors: each task solves for its own fish
and profiles them out of the information matrix. The entry for two trials is nonzero only if they share
a fish, and tasks emit only those entries. Both variances use Schall's update ("Estimation in
generalized linear models with random effects", 1991).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishladder.models.cox import LAST_STRATUM, prepare_model_rows
from fishladder.models.design import Scaling, term_columns
from fishladder.models.newton import Fit, NotConverged, invert_information
from fishladder.models.risk_sets import Batches, build_timeline, sweep_with_hazards
from fishladder.operators.skew import broadcast_if_small
from fishladder.scratch import checkpoint, create_small_df

SCHEMA = (
    "component string, term string, level bigint, estimate double, std_error double"
)
MAX_PASSES = 500
TOLERANCE = 1e-3
MIN_VARIANCE = 1e-4
# Maximum number of Newton steps before the baseline hazard is recomputed.
STEPS_PER_BASELINE = 5


@dataclass(frozen=True)
class _Parameters:
    """Model parameters. ``shared`` holds the fixed effects, per-stratum baseline offsets and ``trials`` effects."""

    trials: np.ndarray
    shared: np.ndarray
    fish_variance: float
    trial_variance: float

    @property
    def n_fixed(self) -> int:
        return len(self.shared) - len(self.trials)


def mixed_effects_model(
    waits: DataFrame,
    terms: dict[str, Column],
    variances: tuple[float, float] | None = None,
) -> DataFrame:
    """Fit the model and return its estimates on the log attempt rate scale.

    ``component`` is ``fixed`` for the terms, ``variance`` for the between-fish and between-trial
    variances, and ``random`` for each individual fish or trial, whose tag or number is the ``level``.
    If there is no unique finite fit, only the fixed and variance rows are returned, with null estimates.

    Args:
        variances: Known fish and trial variances. They are estimated if omitted.
    """
    spark = waits.sparkSession
    model_df = prepare_model_rows(waits, terms)
    scaling = Scaling.of(model_df, term_columns(len(terms)))
    trials = np.sort(model_df.select("trial").distinct().toArrow()["trial"].to_numpy())
    initial = _Parameters(
        trials,
        np.zeros(len(terms) + LAST_STRATUM + len(trials)),
        *variances or (0.5, 0.05),
    )
    solution = (
        _fit_until_converged(scaling.apply(model_df), initial, variances is None)
        if scaling.all_vary
        else None
    )
    if solution is None:
        row_keys = [("fixed", term) for term in terms] + [
            ("variance", "fish"),
            ("variance", "trial"),
        ]
        return create_small_df(
            spark, [(*key, None, None, None) for key in row_keys], SCHEMA
        )

    fish, parameters, fit = solution
    results = np.column_stack([fit.estimate, fit.std_error])
    fixed = (results[: len(terms)] / scaling.spread[:, None]).tolist()
    by_trial = results[initial.n_fixed :].tolist()
    rows = [
        ("fixed", term, None, *result)
        for term, result in zip(terms, fixed, strict=True)
    ]
    rows += [("variance", "fish", None, parameters.fish_variance, None)]
    rows += [("variance", "trial", None, parameters.trial_variance, None)]
    rows += [
        ("random", "trial", trial, *result)
        for trial, result in zip(trials.tolist(), by_trial, strict=True)
    ]
    effects_df = _estimate_fish_effects(fish, parameters).select(
        F.lit("random"), F.lit("fish"), "*"
    )
    return create_small_df(spark, rows, SCHEMA).union(effects_df)


def _fit_until_converged(
    df: DataFrame, current: _Parameters, fit_variances: bool
) -> tuple[DataFrame, _Parameters, Fit] | None:
    """Alternate Newton steps and baseline updates until the first step on a new baseline is within tolerance."""
    fish = _aggregate_by_fish(df.withColumn("estimate", F.lit(0.0)), current)
    n_steps = 0
    for _ in range(MAX_PASSES):
        step_result = _newton_step(fish, current, fit_variances)
        if step_result is None:
            return None
        prev, (current, fit), n_steps = current, step_result, n_steps + 1
        variance_changes = [
            current.fish_variance - prev.fish_variance,
            current.trial_variance - prev.trial_variance,
        ]
        converged = (
            np.abs([*(current.shared - prev.shared), *variance_changes]).max()
            < TOLERANCE
        )
        if converged and n_steps == 1:
            return fish, current, fit
        if converged or n_steps == STEPS_PER_BASELINE:
            effects_df = checkpoint(_estimate_fish_effects(fish, current))
            # The study duration bounds the number of waits per tag, so this join needs no salting.
            fish = _aggregate_by_fish(
                df.join(
                    broadcast_if_small(effects_df.select("tag", "estimate")), "tag"
                ),
                current,
            )
            shared = current.shared.copy()
            shared[current.n_fixed - LAST_STRATUM : current.n_fixed] = 0
            current = replace(current, shared=shared)
            n_steps = 0
    raise NotConverged(f"the mixed model did not converge in {MAX_PASSES} passes")


def _aggregate_by_fish(df: DataFrame, parameters: _Parameters) -> DataFrame:
    """Return one row per fish, with a cell of ``events`` and baseline ``exposure`` per trial and stratum.

    ``df`` holds the fish effect in ``estimate``. Adding the trial and fixed effects gives the log risk. The baseline
    depends on nothing else, so the sweeps use the log risk as their only term and pass the original terms through.
    """
    n_terms = parameters.n_fixed - LAST_STRATUM
    columns, (log_risk, *passthrough) = term_columns(n_terms), term_columns(n_terms + 1)
    by_trial = zip(
        parameters.trials.tolist(),
        parameters.shared[parameters.n_fixed :].tolist(),
        strict=True,
    )
    trial_effects_df = F.broadcast(
        create_small_df(df.sparkSession, list(by_trial), "trial bigint, luck double")
    )
    fixed = sum(
        F.col(name) * beta
        for name, beta in zip(
            columns, parameters.shared[:n_terms].tolist(), strict=True
        )
    )
    terms = dict(zip(passthrough, map(F.col, columns), strict=True)) | {
        log_risk: fixed + F.col("estimate") + F.col("luck")
    }
    timeline = build_timeline(
        df.join(trial_effects_df, "trial").withColumns(terms), [log_risk, *passthrough]
    )
    iter_chunks_with_hazards = sweep_with_hazards(timeline, np.ones(1))

    def add_exposure(batches: Batches) -> Batches:
        for chunk, hazards in iter_chunks_with_hazards(batches):
            yield chunk.rows.append_column(
                "exposure", pa.array(chunk.rows["joins"].to_numpy() * hazards[:, 0])
            )

    cell = F.struct(
        "trial", "stratum", "events", "exposure", F.array(*passthrough).alias("terms")
    )
    return checkpoint(
        timeline.mapInArrow(add_exposure, f"{timeline.schema.toDDL()}, exposure double")
        .groupBy("tag", "trial", "stratum", *passthrough)
        .agg(
            F.sum("n_events").alias("events"),
            F.greatest(F.sum("exposure"), F.lit(0.0)).alias("exposure"),
        )
        .groupBy("tag")
        .agg(F.collect_list(cell).alias("cells"))
    )


def _newton_step(
    fish: DataFrame, current: _Parameters, fit_variances: bool
) -> tuple[_Parameters, Fit] | None:
    size = len(current.shared)
    n_fixed = current.n_fixed
    sums_df = (
        fish.mapInArrow(partial(_profile_score, current), "index long, value double")
        .groupBy("index")
        .sum("value")
    )
    sums = np.bincount(
        *(column.to_numpy() for column in sums_df.toArrow().columns),
        size * (size + 1) + 2,
    )
    information, gradient, (fish_sum_squares, fish_dof) = np.split(
        sums, [size**2, size * (size + 1)]
    )
    penalty = (np.arange(size) >= n_fixed) / current.trial_variance
    covariance = _invert(information.reshape(size, size) + np.diag(penalty), n_fixed)
    if covariance is None:
        return None
    step = covariance @ (gradient - penalty * current.shared)
    current = replace(
        current, shared=current.shared + step / max(np.abs(step).max(), 1.0)
    )
    if fit_variances:
        trial_effects = current.shared[n_fixed:]
        trial_dof = len(current.trials) - penalty @ np.diag(covariance)
        current = replace(
            current,
            fish_variance=max(float(fish_sum_squares / fish_dof), MIN_VARIANCE),
            trial_variance=max(
                float(trial_effects @ trial_effects / max(trial_dof, MIN_VARIANCE)),
                MIN_VARIANCE,
            ),
        )
    return current, Fit(current.shared, covariance)


def _invert(information: np.ndarray, n_fixed: int) -> np.ndarray | None:
    """Return the covariance, or None if singular. Trial effects are penalised, so only the fixed block is checked."""
    # A stratum without attempts has no baseline offset to estimate.
    unused = [
        idx
        for idx in range(n_fixed - LAST_STRATUM, n_fixed)
        if information[idx, idx] == 0
    ]
    information[unused, unused] = 1.0
    return (
        None
        if invert_information(information[:n_fixed, :n_fixed]) is None
        else np.linalg.inv(information)
    )


class _FishBatch:
    """The cells of a batch of fish, with each fish's estimated effect given the shared parameters."""

    def __init__(self, batch: pa.RecordBatch, parameters: _Parameters) -> None:
        cells = batch["cells"].flatten()
        terms = cells.field("terms").flatten().to_numpy().reshape(len(cells), -1)
        self.owner = np.repeat(
            np.arange(batch.num_rows), batch["cells"].value_lengths().to_numpy()
        )
        self.fixed = np.column_stack(
            [terms, np.eye(LAST_STRATUM)[cells.field("stratum").to_numpy() - 1]]
        )
        self.trial = parameters.n_fixed + np.searchsorted(
            parameters.trials, cells.field("trial").to_numpy()
        )
        self.events = cells.field("events").to_numpy()

        log_rate = (
            self.fixed @ parameters.shared[: parameters.n_fixed]
            + parameters.shared[self.trial]
        )
        base_expected = cells.field("exposure").to_numpy() * np.exp(log_rate)
        fish_observed = np.bincount(self.owner, self.events)
        fish_expected = np.bincount(self.owner, base_expected)
        self.effect = _shrunken_log_ratio(
            fish_observed, fish_expected, parameters.fish_variance
        )
        self.precision = (
            fish_expected * np.exp(self.effect) + 1 / parameters.fish_variance
        )
        self.expected = base_expected * np.exp(self.effect)[self.owner]


def _shrunken_log_ratio(
    observed: np.ndarray, expected: np.ndarray, variance: float
) -> np.ndarray:
    """Solve ``observed - expected * exp(u) = u / variance``. Newton's method cannot overshoot from above the root."""
    effect = np.log(
        np.divide(
            observed, expected, out=np.ones(len(expected)), where=observed > expected
        )
    )
    step = np.inf
    while np.abs(step).max() > 1e-10:
        fitted = expected * np.exp(effect)
        step = (observed - fitted - effect / variance) / (fitted + 1 / variance)
        effect += step
    return effect


def _profile_score(parameters: _Parameters, batches: Batches) -> Batches:
    """Yield sparse vector entries: shared information and gradient, then fish sum of squares and degrees of freedom."""
    for batch in batches:
        indices, values = (
            np.concatenate(parts, axis=None)
            for parts in zip(*_entries(batch, parameters), strict=True)
        )
        unique_indices, inverse = np.unique(indices, return_inverse=True)
        yield pa.record_batch(
            {"index": unique_indices, "value": np.bincount(inverse, values)}
        )


def _entries(
    batch: pa.RecordBatch, parameters: _Parameters
) -> Iterator[tuple[Sequence, Sequence]]:
    fish_batch = _FishBatch(batch, parameters)
    size = len(parameters.shared)
    fixed_idx = np.arange(parameters.n_fixed)
    weighted = fish_batch.fixed * fish_batch.expected[:, None]
    by_fish = np.column_stack(
        [np.bincount(fish_batch.owner, column) for column in weighted.T]
    )
    # Each cell's weighted fixed terms after profiling out the fish effect.
    profiled = (
        weighted
        - fish_batch.expected[:, None]
        * (by_fish / fish_batch.precision[:, None])[fish_batch.owner]
    )
    yield fixed_idx[:, None] * size + fixed_idx, fish_batch.fixed.T @ profiled
    trial_idx = np.flatnonzero(np.bincount(fish_batch.trial))
    by_trial = np.column_stack(
        [np.bincount(fish_batch.trial, column)[trial_idx] for column in profiled.T]
    )
    yield trial_idx[:, None] * size + fixed_idx, by_trial
    yield trial_idx[:, None] + fixed_idx * size, by_trial
    yield trial_idx * (size + 1), np.bincount(fish_batch.trial, fish_batch.expected)[
        trial_idx
    ]

    fish_trial_keys, inverse = np.unique(
        fish_batch.owner * size + fish_batch.trial, return_inverse=True
    )
    (fish, trial), expected = np.divmod(fish_trial_keys, size), np.bincount(
        inverse, fish_batch.expected
    )
    n_trials = np.bincount(fish)[fish]
    left = np.repeat(np.arange(len(fish_trial_keys)), n_trials)
    right = (
        np.arange(len(left))
        + (np.searchsorted(fish, fish) - np.cumsum(n_trials) + n_trials)[left]
    )
    yield trial[left] * size + trial[right], -expected[left] * expected[
        right
    ] / fish_batch.precision[fish[left]]

    residuals = fish_batch.events - fish_batch.expected
    yield size**2 + fixed_idx, residuals @ fish_batch.fixed
    yield size**2 + trial_idx, np.bincount(fish_batch.trial, residuals)[trial_idx]
    fish_dof = (1 - 1 / (fish_batch.precision * parameters.fish_variance)).sum()
    yield size * (size + 1) + np.arange(2), [
        fish_batch.effect @ fish_batch.effect,
        fish_dof,
    ]


def _estimate_fish_effects(fish: DataFrame, parameters: _Parameters) -> DataFrame:
    def compute_effects(batches: Batches) -> Batches:
        for batch in batches:
            fish_batch = _FishBatch(batch, parameters)
            yield pa.record_batch(
                {
                    "tag": batch["tag"],
                    "estimate": fish_batch.effect,
                    "std_error": fish_batch.precision**-0.5,
                }
            )

    return fish.mapInArrow(
        compute_effects, "tag bigint, estimate double, std_error double"
    )
