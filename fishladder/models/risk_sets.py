"""Exact risk set sums at every attempt, for use in Cox models.

In reverse time order, a wait enters the risk set at its stop and exits at its start, so the sums are
running totals. The changes are range-partitioned and sorted once. Each calculation then needs only
shuffle-free passes: one to total each partition, and one to accumulate from the preceding totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishladder.models.design import term_columns
from fishladder.scratch import checkpoint

# (stratum, partition ID): identifies the rows of one stratum within one partition.
Segment = tuple[int, int]
Batches = Iterator[pa.RecordBatch]


class TimelineChunk(NamedTuple):
    """Consecutive rows of one timeline segment.

    Attributes:
        terms, risks: Each row's terms and signed risk, which is negative for an exit and 0 for an event.
        is_event: Mask of the event rows. The fields below have one entry per event.
        total_risk, means, covariances: The total risk of the risk set and the risk-weighted moments of its terms.
    """

    segment: Segment
    rows: pa.RecordBatch
    terms: np.ndarray
    risks: np.ndarray
    is_event: np.ndarray
    total_risk: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def surprises(self) -> np.ndarray:
        """Return the Schoenfeld residuals: the terms of each attempting fish minus the risk set means."""
        return self.terms[self.is_event] - self.means

    def hazards(self) -> np.ndarray:
        """Return each row's Breslow baseline hazard increment, followed by that increment times the mean terms."""
        increments = np.zeros((len(self.risks), 1 + self.terms.shape[1]))
        increments[self.is_event] = (
            np.insert(self.means, 0, 1.0, axis=1) / self.total_risk[:, None]
        )
        return increments


def build_timeline(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return risk set changes in descending time order, with each time's changes followed by one row per event.

    The sort key includes the tag to avoid skew: waits that all end with their trial are still spread
    over many partitions. No events occur at time zero, so exits at that time are dropped.
    """
    changes_df = df.select(
        "stratum",
        F.explode(F.create_map("stop_us", F.lit(1), "start_us", F.lit(-1))).alias(
            "time_us", "joins"
        ),
        "tag",
        "trial",
        *columns,
    ).where(F.col("time_us") > 0)
    events_df = df.where(F.col("event") == 1).select(
        "stratum",
        F.col("stop_us").alias("time_us"),
        "tag",
        "trial",
        F.lit(1).alias("n_events"),
        *columns,
    )
    return checkpoint(
        changes_df.unionByName(events_df, allowMissingColumns=True)
        .fillna(0)
        .orderBy("stratum", F.desc("time_us"), "n_events", "tag")
        .withColumn("part", F.spark_partition_id())
    )


def sweep(
    timeline: DataFrame, beta: np.ndarray
) -> Callable[[Batches], Iterator[TimelineChunk]]:
    """Return an executor-side function that maps a timeline partition to chunks under the coefficients ``beta``."""

    def compute_moments(batches: Batches) -> Iterator[tuple[Segment, np.ndarray]]:
        return (
            (segment, (terms.T * risks) @ terms)
            for segment, _, terms, risks in _split_by_stratum(beta, batches)
        )

    offsets, _ = _running_totals(timeline, len(beta), compute_moments)

    def iter_chunks(batches: Batches) -> Iterator[TimelineChunk]:
        running_sums = dict(offsets)
        for segment, rows, terms, risks in _split_by_stratum(beta, batches):
            changes = np.einsum("n,ni,nj->nij", risks, terms, terms)
            sums = running_sums[segment].reshape(changes.shape[1:]) + np.cumsum(
                changes, axis=0
            )
            running_sums[segment] = sums[-1]
            is_event = rows["n_events"].to_numpy() > 0
            total_risk = sums[is_event, 0, 0]
            means = sums[is_event, 0, 1:] / total_risk[:, None]
            covariances = (
                sums[is_event, 1:, 1:] / total_risk[:, None, None]
                - means[:, :, None] * means[:, None, :]
            )
            yield TimelineChunk(
                segment,
                rows,
                terms[:, 1:],
                risks,
                is_event,
                total_risk,
                means,
                covariances,
            )

    return iter_chunks


def sweep_with_hazards(
    timeline: DataFrame, beta: np.ndarray
) -> Callable[[Batches], Iterator[tuple[TimelineChunk, np.ndarray]]]:
    """Like :func:`sweep`, but also yield the sum of :meth:`TimelineChunk.hazards` from time zero up to each change."""
    iter_chunks = sweep(timeline, beta)
    offsets, totals = _running_totals(
        timeline,
        len(beta),
        lambda batches: (
            (chunk.segment, chunk.hazards().sum(axis=0))
            for chunk in iter_chunks(batches)
        ),
    )

    def iter_chunks_with_hazards(
        batches: Batches,
    ) -> Iterator[tuple[TimelineChunk, np.ndarray]]:
        remaining = {
            segment: totals[segment[0]] - offset for segment, offset in offsets.items()
        }
        for chunk in iter_chunks(batches):
            cumulative_hazards = remaining[chunk.segment] - np.cumsum(
                chunk.hazards(), axis=0
            )
            remaining[chunk.segment] = cumulative_hazards[-1]
            yield chunk, cumulative_hazards

    return iter_chunks_with_hazards


def _split_by_stratum(
    beta: np.ndarray, batches: Batches
) -> Iterator[tuple[Segment, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split batches by stratum and yield each slice's segment, rows, terms with a leading 1, and signed risks."""
    for batch in batches:
        strata = batch["stratum"].to_numpy()
        for stratum, start, count in zip(
            *np.unique(strata, return_index=True, return_counts=True), strict=True
        ):
            rows = batch.slice(start, count)
            terms = np.column_stack(
                [rows[name].to_numpy() for name in term_columns(len(beta))]
            )
            with np.errstate(over="ignore", invalid="ignore"):
                risks = rows["joins"].to_numpy() * np.exp(terms @ beta)
            yield (int(stratum), rows["part"][0].as_py()), rows, np.insert(
                terms, 0, 1.0, axis=1
            ), risks


def _running_totals(
    timeline: DataFrame,
    n_terms: int,
    partition_fn: Callable[[Batches], Iterator[tuple[Segment, np.ndarray]]],
) -> tuple[dict[Segment, np.ndarray], dict[int, np.ndarray]]:
    """Sum the output of ``partition_fn`` by stratum, returning each segment's exclusive prefix sum and the totals."""

    def sum_by_segment(batches: Batches) -> Batches:
        sums: dict[Segment, np.ndarray] = {}
        for segment, summand in partition_fn(batches):
            sums[segment] = sums.get(segment, 0.0) + summand.ravel()
        for (stratum, partition_id), total in sums.items():
            yield pa.record_batch(
                {
                    "stratum": np.int32([stratum]),
                    "part": np.int32([partition_id]),
                    "total": [total],
                }
            )

    offsets, totals = {}, {}
    projected_df = timeline.select(
        "stratum", "part", "joins", "n_events", *term_columns(n_terms)
    )
    segment_totals_df = projected_df.mapInArrow(
        sum_by_segment, "stratum int, part int, total array<double>"
    )
    for stratum, partition_id, total in sorted(segment_totals_df.collect()):
        offsets[stratum, partition_id] = totals.get(stratum, np.zeros(len(total)))
        totals[stratum] = offsets[stratum, partition_id] + total
    return offsets, totals
