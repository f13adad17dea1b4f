"""Sample a corpus to target token shares using iterative proportional fitting (Deming and Stephan, 1940).

Spark aggregates token counts per *cell*, one for each combination of source, language and topic.
The cell weights are then raked: scaled to the targets of each margin in turn until they converge.
A cell's weight, capped at 1, is the sampling probability of each of its documents, so the sample
matches all margins simultaneously in expectation and is drawn without replacement.

Every category has its own target, however rare it is. A small cell table is raked on the driver
and a large one in Spark, using the same algorithm and producing the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishladder.llm.documents import key_columns, only
from fishladder.llm.topics import describe_documents
from fishladder.operators.skew import lookup
from fishladder.scratch import Workspace, spool

# Raking has converged when a sweep reallocates less than this fraction of the token budget.
TOLERANCE = 1e-7
MAX_SWEEPS = 100_000
# Conflicting margins would make their scaling factors diverge, so factors are clipped to this bound.
MAX_FACTOR = 1e6


@dataclass(frozen=True)
class Margin:
    """Target token shares for the values of one column. Values are compared as strings.

    Attributes:
        weights: Relative weight of each value. The key None covers null and all unlisted values,
            which are excluded if that key is missing.
        exponent: Without ``weights``, a value's weight is its token count raised to this power:
            1 preserves the original distribution and 0 makes it uniform. Null is its own category.
    """

    column: str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if not all(0 <= weight < np.inf for weight in (self.weights or {}).values()):
            raise ValueError(f"margin {self.column}: weights must not be negative")


# Large sources are downsampled more aggressively than large languages and topics.
BALANCED_MARGINS = (
    Margin("source", exponent=0.5),
    Margin("lang", exponent=0.7),
    Margin("topic", exponent=0.7),
)


def mix(
    docs: DataFrame,
    margins: Sequence[Margin] = BALANCED_MARGINS,
    token_share: float = 0.5,
    seed: int = 0,
    max_cells: int = 500_000,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Add a calibrated sampling ``probability``, a ``selected`` flag and ``margin_error`` to each document.

    ``docs`` must contain ``n_tokens`` and the margin columns. A category with fewer tokens than its target is
    kept in full, and the shortfall is redistributed to the others. If margins conflict, the first takes
    precedence; ``margin_error`` is then the largest deviation from any target, as a fraction of the token budget.

    A document with a zero or null token count has probability 0. The random draw depends only on the seed,
    id and text, so duplicate rows are all counted and are selected or dropped together. Other columns pass
    through, and empty input produces empty output.

    Args:
        token_share: Fraction of tokens to sample, not counting those excluded by a weight of 0.
        max_cells: Maximum number of cells to rake on the driver. Larger tables are raked in Spark, which is slower.
        identity: Columns to hash for the random draw instead of the id and text.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    margin_cols = [f"margin_{i}" for i in range(len(margins))]
    rows = docs.select(
        F.struct("*").alias("document"),
        F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("tokens"),
        (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), *(identity or key_columns())), 11
            )
            / 2.0**53
        ).alias("draw"),
        *(
            _category_key(margin).alias(name)
            for name, margin in zip(margin_cols, margins, strict=True)
        ),
    )
    with Workspace(docs.sparkSession, "mixing") as workspace:
        cells = workspace.spool(
            rows.groupBy(*margin_cols)
            .agg(F.sum("tokens").alias("tokens"))
            .where(F.col("tokens") > 0)
        )
        calibrate = _calibrate if cells.count() <= max_cells else _calibrate_in_spark
        calibrated, error = calibrate(
            cells, dict(zip(margin_cols, margins, strict=True)), token_share
        )

    joined = lookup(rows, calibrated, margin_cols, ["draw"], "left")
    probability = F.when(F.col("tokens") > 0, F.col("probability")).otherwise(0.0)
    new_cols = {
        "probability": probability,
        "selected": F.col("draw") < probability,
        "margin_error": F.lit(error),
    }
    passthrough_cols = [
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_cols
    ]
    return joined.select(
        *passthrough_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def sample_mixture(
    docs: DataFrame,
    margins: Sequence[Margin] = BALANCED_MARGINS,
    token_share: float = 0.5,
) -> DataFrame:
    """Return the documents selected by :func:`mix`, unchanged, from a corpus without token counts or topics.

    Both are computed by :func:`fishladder.llm.topics.describe_documents`, the only step that tokenizes the text.
    """
    metadata = describe_documents(
        docs, [margin.column for margin in margins if margin.column != "topic"]
    )
    selected = mix(metadata, margins, token_share, identity=["identity"]).where(
        "selected"
    )
    return only(docs, spool(selected.select("identity.*"), "selected"))


def rake(
    tokens: np.ndarray, categories: Sequence[np.ndarray], targets: Sequence[np.ndarray]
) -> np.ndarray:
    """Fit cell probabilities to ``targets``. Each is the product of one factor per margin, capped at 1.

    The first margin is raked last, and its factors can outweigh all the others combined.
    """
    weights = np.ones(len(tokens))
    factors = [np.ones(len(target)) for target in targets]
    margins = list(
        zip(categories, targets, factors, _factor_bounds(len(targets)), strict=True)
    )[::-1]
    for _ in range(MAX_SWEEPS):
        prev_probabilities = np.minimum(weights, 1)
        for category, target, factor, bound in margins:
            capped = np.bincount(category, tokens * (weights >= 1), len(target))
            uncapped = np.bincount(
                category, tokens * weights * (weights < 1), len(target)
            )
            # Cells capped at probability 1 cannot grow, so only uncapped cells absorb a shortfall.
            fixed = np.where(target > capped + uncapped, capped, 0)
            adjustable = capped - fixed + uncapped
            scale = np.divide(
                target - fixed,
                adjustable,
                out=np.ones(len(target)),
                where=adjustable > 0,
            )
            scale = np.clip(factor * scale, 1 / bound, bound) / factor
            factor *= scale
            weights *= scale[category]
        if (
            tokens @ np.abs(np.minimum(weights, 1) - prev_probabilities)
            <= TOLERANCE * targets[0].sum()
        ):
            return np.minimum(weights, 1)
    raise ArithmeticError(f"raking did not settle in {MAX_SWEEPS} sweeps")


def _factor_bounds(n_margins: int) -> list[float]:
    return [MAX_FACTOR**n_margins, *[MAX_FACTOR] * (n_margins - 1)]


def _category_key(margin: Margin) -> Column:
    """Build a null-safe join key: the value prefixed with "=", or an empty string for null and unlisted values."""
    key = F.concat(F.lit("="), F.col(margin.column).cast("string"))
    if margin.weights is not None:
        key = F.when(key.isin(list(_category_weights(margin))), key)
    return F.coalesce(key, F.lit(""))


def _category_weights(margin: Margin) -> dict[str, float]:
    return {"": 0.0} | {
        "" if value is None else f"={value}": float(weight)
        for value, weight in margin.weights.items()
    }


def _calibrate(
    cells: DataFrame, margins: Mapping[str, Margin], token_share: float
) -> tuple[DataFrame, float]:
    """Calibrate on the driver, returning the materialized ``probability`` per cell and the maximum margin error."""
    table = cells.toArrow().sort_by([(name, "ascending") for name in margins])
    probabilities, error = _fit_cell_probabilities(table, margins, token_share)
    fitted = table.select(list(margins)).append_column(
        "probability", pa.array(probabilities)
    )
    return spool(cells.sparkSession.createDataFrame(fitted), "mixture"), error


def _fit_cell_probabilities(
    cells: pa.Table, margins: Mapping[str, Margin], token_share: float
) -> tuple[np.ndarray, float]:
    tokens = cells["tokens"].to_numpy()
    columns = [cells[name].combine_chunks().dictionary_encode() for name in margins]
    categories = [column.indices.to_numpy().astype(np.int64) for column in columns]
    target_weights = [
        (
            np.bincount(category, tokens) ** margin.exponent
            if margin.weights is None
            else np.fromiter(
                map(_category_weights(margin).get, column.dictionary.to_pylist()), float
            )
        )
        for margin, category, column in zip(
            margins.values(), categories, columns, strict=True
        )
    ]
    eligible = np.all(
        [
            weights[category] > 0
            for weights, category in zip(target_weights, categories, strict=True)
        ],
        axis=0,
    )
    available = tokens * eligible.astype(float)
    budget = token_share * available.sum()
    if not budget:
        return np.zeros(len(cells)), 0.0
    targets = [
        _allocate_budget(
            budget, weights, np.bincount(category, available, len(weights))
        )
        for weights, category in zip(target_weights, categories, strict=True)
    ]
    probabilities = rake(available, categories, targets) * eligible
    errors = (
        np.abs(
            np.bincount(category, available * probabilities, len(target)) - target
        ).max()
        for category, target in zip(categories, targets, strict=True)
    )
    return probabilities, float(max(errors) / budget)


def _allocate_budget(
    budget: float, weights: np.ndarray, available: np.ndarray
) -> np.ndarray:
    """Allocate the budget in proportion to ``weights``, redistributing any excess over a category's available tokens."""
    targets = np.zeros(len(weights))
    nonempty = np.flatnonzero(available)
    allocation_order = nonempty[np.argsort(available[nonempty] / weights[nonempty])]
    for i, remaining_weight in zip(
        allocation_order, np.cumsum(weights[allocation_order][::-1])[::-1], strict=True
    ):
        targets[i] = min(available[i], budget * weights[i] / remaining_weight)
        budget -= targets[i]
    return targets


def _calibrate_in_spark(
    cells: DataFrame, margins: Mapping[str, Margin], token_share: float
) -> tuple[DataFrame, float]:
    """Distributed version of :func:`_calibrate` for any number of cells and categories. Only aggregates are collected."""
    margin_cols = list(margins)
    conditions = [
        _target_weight(name, margin) > 0
        for name, margin in margins.items()
        if margin.weights is not None
    ]
    cells = cells.withColumn(
        "supply",
        F.col("tokens").cast("double") * prod(cond.cast("int") for cond in conditions),
    )
    budget = token_share * (cells.agg(F.sum("supply")).first()[0] or 0.0)
    if not budget:
        return (
            spool(
                cells.select(*margin_cols, F.lit(0.0).alias("probability")), "mixture"
            ),
            0.0,
        )

    with Workspace(cells.sparkSession, "calibration") as workspace:
        for name, margin in margins.items():
            category_stats = cells.groupBy(name).agg(
                F.sum("tokens").alias("tokens"), F.sum("supply").alias("supply")
            )
            category_stats = workspace.spool(
                category_stats.withColumn("wish", _target_weight(name, margin))
            )
            targets = category_stats.select(
                name,
                _allocate_budget_in_spark(budget, category_stats).alias(
                    f"{name}_target"
                ),
            )
            cells = workspace.spool(lookup(cells, targets, [name], margin_cols))
        raked = _rake_in_spark(cells, margin_cols, budget, workspace)
        expected_tokens = F.sum(F.col("supply") * F.col("probability"))
        errors = []
        for name in margin_cols:
            category_stats = raked.groupBy(name).agg(
                F.abs(expected_tokens - F.max(f"{name}_target")).alias("miss")
            )
            errors.append(category_stats.agg(F.max("miss")).first()[0])
        return (
            spool(raked.select(*margin_cols, "probability"), "mixture"),
            max(errors) / budget,
        )


def _target_weight(name: str, margin: Margin) -> Column:
    """Return a category's relative weight, given its aggregated ``tokens``."""
    if margin.weights is None:
        return F.pow("tokens", float(margin.exponent))
    return F.create_map(
        *(F.lit(item) for pair in _category_weights(margin).items() for item in pair)
    )[F.col(name)]


def _allocate_budget_in_spark(budget: float, category_stats: DataFrame) -> Column:
    """Distributed version of :func:`_allocate_budget`: raise tokens per unit weight until no more categories are capped."""
    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("supply") <= tokens_per_weight * F.col("wish")
        allocated, remaining_weight = category_stats.agg(
            F.sum(F.when(is_capped, F.col("supply")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("wish"))),
        ).first()
        if (
            not remaining_weight
            or (budget - allocated) / remaining_weight <= tokens_per_weight
        ):
            return F.least("supply", tokens_per_weight * F.col("wish"))
        tokens_per_weight = (budget - allocated) / remaining_weight


def _rake_in_spark(
    cells: DataFrame, margin_cols: Sequence[str], budget: float, workspace: Workspace
) -> DataFrame:
    """Distributed version of :func:`rake`: add ``probability`` to cells that have ``supply`` and target columns."""
    weight = prod(F.col(f"{name}_factor") for name in margin_cols)
    probability = F.least(weight, F.lit(1.0))
    cells = cells.withColumns({f"{name}_factor": F.lit(1.0) for name in margin_cols})
    margins = list(zip(margin_cols, _factor_bounds(len(margin_cols)), strict=True))[
        ::-1
    ]
    with ExitStack() as stack:
        for _ in range(MAX_SWEEPS):
            # Drop each sweep's tables once the next sweep is materialized, to keep storage use constant.
            with stack.pop_all():
                sweep_workspace = stack.enter_context(
                    Workspace(cells.sparkSession, "raking")
                )
                cells = cells.withColumn("before", probability)
                for name, bound in margins:
                    factors = sweep_workspace.spool(
                        _update_factors(cells, name, weight, bound)
                    )
                    cells = sweep_workspace.spool(
                        lookup(
                            cells.drop(f"{name}_factor"), factors, [name], margin_cols
                        )
                    )
            delta = cells.agg(
                F.sum(F.col("supply") * F.abs(probability - F.col("before")))
            ).first()[0]
            if delta <= TOLERANCE * budget:
                final_probability = F.when(F.col("supply") > 0, probability).otherwise(
                    0.0
                )
                return workspace.spool(
                    cells.withColumn("probability", final_probability)
                )
    raise ArithmeticError(f"raking did not settle in {MAX_SWEEPS} sweeps")


def _update_factors(
    cells: DataFrame, name: str, weight: Column, bound: float
) -> DataFrame:
    """Return the scaling factor of each category in one margin after a single :func:`rake` step."""
    totals = cells.groupBy(name).agg(
        F.sum(F.when(weight >= 1, F.col("supply")).otherwise(0.0)).alias("full"),
        F.sum(F.when(weight < 1, F.col("supply") * weight).otherwise(0.0)).alias(
            "partial"
        ),
        F.max(f"{name}_target").alias("target"),
        F.max(f"{name}_factor").alias("factor"),
    )
    capped, uncapped, target, factor = map(
        F.col, ("full", "partial", "target", "factor")
    )
    fixed = F.when(target > capped + uncapped, capped).otherwise(0.0)
    adjustable = capped - fixed + uncapped
    scaled = factor * F.when(adjustable > 0, (target - fixed) / adjustable).otherwise(
        1.0
    )
    return totals.select(
        name,
        F.least(F.greatest(scaled, F.lit(1 / bound)), F.lit(bound)).alias(
            f"{name}_factor"
        ),
    )
