"""Term definitions and feature standardisation for the regression models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishladder.config import StudyConfig
from fishladder.functions.numbers import is_finite, is_true


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return is_true(condition).cast("double")


def common_terms(config: StudyConfig) -> dict[str, Column]:
    """Return the terms shared by all models: higher-flow and second-species indicators, temperature and length."""
    flow = config.trial_flows[-1]
    species = config.species[-1]
    return {
        f"flow_{flow}": indicator(F.col("flow") == flow),
        f"species_{species.lower()}": indicator(F.col("species") == species),
        "temp": F.col("temp"),
        "fork_length": F.col("fork_length"),
    }


def term_columns(n_terms: int) -> list[str]:
    """Return the column names that :func:`with_terms` uses for ``n_terms`` terms."""
    return [f"x{index}" for index in range(n_terms)]


def with_terms(
    df: DataFrame, terms: Mapping[str, Column], *keep_cols: Column | str
) -> DataFrame:
    """Select ``keep_cols`` and the evaluated terms, keeping only rows where every term is finite."""
    names = term_columns(len(terms))
    evaluated = df.select(
        *keep_cols,
        *(term.alias(name) for name, term in zip(names, terms.values(), strict=True)),
    )
    return evaluated.where(reduce(and_, map(is_finite, names)))


@dataclass(frozen=True)
class Scaling:
    """Column means and standard deviations (``spread``) for standardisation. Constant columns have a spread of 0."""

    columns: Sequence[str]
    n_rows: int
    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Scaling:
        """Compute the column statistics in a single pass."""
        stddev_exprs = (
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
            for name in columns
        )
        n_rows, means, stddevs = df.agg(
            F.count("*"), F.array(*map(F.avg, columns)), F.array(*stddev_exprs)
        ).first()
        return cls(columns, n_rows, np.array(means, dtype=float), np.array(stddevs))

    @property
    def all_vary(self) -> bool:
        """Whether every column has non-zero variance, which is required to estimate the effects."""
        return bool((self.spread > 0).all())

    def apply(self, df: DataFrame) -> DataFrame:
        """Standardise the columns to zero mean and unit variance. Constant columns become 0."""
        scaled = {
            name: (F.col(name) - float(mean)) / float(stddev) if stddev else F.lit(0.0)
            for name, mean, stddev in zip(
                self.columns, self.mean, self.spread, strict=True
            )
        }
        return df.withColumns(scaled)

    def unscale(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert an intercept and slopes fitted on standardised columns back to the original scale."""
        slopes = coefficients[1:] / self.spread
        return np.concatenate([[coefficients[0] - slopes @ self.mean], slopes])
