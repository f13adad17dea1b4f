"""Estimate each run's true peak with a hidden Markov model that accounts for missed detections.

A fish enters at the lowest antenna heading up. After each visit it keeps its heading or turns, and it always turns
at the top; below the lowest antenna it exits the flume. Detection probabilities are estimated per antenna from the
run's download, so a missing detection at a dead antenna is only weak evidence that the fish did not reach it.

All paths from one detection to the next are summed into a 2x2 transition matrix over headings, one for each
*ceiling* (the highest position a path may reach). A route's likelihood under a ceiling is the product of its
matrices, and the likelihoods over all ceilings give the distribution of the true peak. Matrices are multiplied
within each leg first, so the per-run aggregation shuffles only one product per leg.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.operators.blocks import full_frame
from fishladder.operators.skew import salted_join, task_count
from fishladder.scratch import Workspace

KEEP_HEADING_PROBABILITY = 0.8
# Prior detection probability of an antenna, weighted as one pseudo-observation.
PRIOR_DETECTION = 0.9
# Probabilities within this rounding tolerance are treated as tied.
TIE = 1e-12

_RUN_KEY = ["tag", "run"]
_UP, _DOWN = 0, 1


def estimate_peaks(
    legs: DataFrame,
    antennas: Sequence[int],
    workspace: Workspace,
    keep_prob: float = KEEP_HEADING_PROBABILITY,
) -> DataFrame:
    """Return each run's ``seen_peak``, the mode and mean of its true peak, and the probability that the peaks match.

    Args:
        legs: The output of :func:`fishladder.operators.tracks.build_route_legs`.
        antennas: The flume's antennas. Visits to other antennas are ignored, as are runs with no remaining visits.
        keep_prob: The probability that a fish keeps its heading.
    """
    if not 0 < keep_prob < 1:
        raise ValueError(
            f"the chance of keeping the heading must lie between 0 and 1, got {keep_prob}"
        )
    sorted_antennas = F.lit(sorted(antennas)).cast("array<int>")
    positions = F.transform(
        "route",
        lambda antenna: F.array_position(sorted_antennas, antenna).cast("int") - 1,
    )
    indexed_df = workspace.spool(
        legs.select(
            *_RUN_KEY,
            "leg",
            "source_file",
            F.array_remove(positions, -1).alias("places"),
        )
    )
    links_df = workspace.spool(_link_legs(indexed_df, outside=len(antennas)))
    detection_df = _estimate_detection_probabilities(links_df, len(antennas))

    # Range partitioning keeps a download's legs together to reuse its matrices, while still splitting large downloads.
    joined_df = salted_join(links_df, detection_df, ["source_file"], ["leg"]).join(
        indexed_df.drop("source_file"), [*_RUN_KEY, "leg"]
    )
    partitioned_df = joined_df.repartitionByRange(
        task_count(legs.sparkSession), "source_file", *_RUN_KEY, "leg"
    )
    products_df = partitioned_df.sortWithinPartitions("source_file").withColumn(
        "product", _leg_product(keep_prob)
    )
    runs_df = products_df.groupBy(*_RUN_KEY).agg(
        F.max(F.array_max("seen")).alias("highest"),
        _peak_probabilities(
            F.sort_array(F.collect_list(F.struct("leg", "product")))["product"]
        ).alias("peak_chances"),
    )

    peak_probs = F.col("peak_chances")
    max_position = F.col("highest")
    is_mode = F.transform(
        peak_probs, lambda prob: prob >= F.array_max(peak_probs) - TIE
    )
    weighted = F.zip_with(
        sorted_antennas, peak_probs, lambda antenna, prob: antenna * prob
    )
    return runs_df.select(
        *_RUN_KEY,
        sorted_antennas[max_position].alias("seen_peak"),
        sorted_antennas[F.array_position(is_mode, True) - 1].alias("likely_peak"),
        F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x).alias(
            "expected_peak"
        ),
        peak_probs[max_position].alias("seen_chance"),
    )


def _link_legs(indexed_df: DataFrame, outside: int) -> DataFrame:
    """Return non-empty legs without their routes, with the run's download, previous position and last-leg flag."""
    window = Window.partitionBy(*_RUN_KEY).orderBy("leg")
    seen = F.array_distinct("places").alias("seen")
    last = F.try_element_at("places", F.lit(-1)).alias("last")
    return (
        indexed_df.select(*_RUN_KEY, "leg", "source_file", seen, last)
        .withColumn("source_file", F.first("source_file").over(full_frame(window)))
        .where(F.isnotnull("last"))
        .withColumns(
            {
                "before": F.lag("last", 1, outside).over(window),
                "is_last": F.lead("last").over(window).isNull(),
            }
        )
    )


def _estimate_detection_probabilities(
    links_df: DataFrame, n_positions: int
) -> DataFrame:
    """Estimate each antenna's detection probability per download, from the runs detected on both sides of it."""

    def estimate_prob(position: int) -> Column:
        passed = (F.array_min("seen") < position) & (position < F.array_max("seen"))
        return (
            F.count_if(passed & F.array_contains("seen", position)) + PRIOR_DETECTION
        ) / (F.count_if(passed) + 1)

    runs_df = links_df.groupBy(*_RUN_KEY, "source_file").agg(
        F.array_distinct(F.flatten(F.collect_set("seen"))).alias("seen")
    )
    return runs_df.groupBy("source_file").agg(
        F.array(*map(estimate_prob, range(max(n_positions, 1)))).alias("chances")
    )


def _leg_product(keep_prob: float) -> Column:
    """Multiply a leg's transition matrices. The result has one row on flume entry and one column on exit."""

    @F.arrow_udf("array<array<double>>")
    def multiply(
        detection_probs: pa.Array,
        previous: pa.Array,
        positions: pa.Array,
        is_last: pa.Array,
    ) -> pa.Array:
        get_matrices = lru_cache(1)(
            lambda download_probs: _transition_matrices(
                np.array(download_probs), keep_prob
            )
        )

        @lru_cache(256)
        def multiply_path(
            download_probs: tuple[float, ...], path: tuple[int, ...]
        ) -> list[list[float]]:
            n_rows, n_columns = (
                1 if position == len(download_probs) else 2
                for position in (path[0], path[-1])
            )
            product = _scaled_matrix_product(
                get_matrices(download_probs)[path[:-1], path[1:]]
            )
            return product[:, :n_rows, :n_columns].reshape(len(product), -1).tolist()

        legs = zip(
            *(
                column.to_pylist()
                for column in (detection_probs, previous, positions, is_last)
            ),
            strict=True,
        )
        products = [
            multiply_path(tuple(probs), (start, *route, *[len(probs)] * ends_run))
            for probs, start, route, ends_run in legs
        ]
        return pa.array(products, pa.list_(pa.list_(pa.float64())))

    return multiply("chances", "before", "places", "is_last")


def _peak_probabilities(products: Column) -> Column:
    """Compute the probability that each position is a run's peak from its ordered leg products."""

    @F.arrow_udf("array<double>")
    def compute_posterior(runs: pa.Array) -> pa.Array:
        likelihoods = np.array(
            [
                legs[0] if len(legs) == 1 else _multiply_leg_matrices(legs)
                for legs in runs.to_pylist()
            ]
        )[..., 0]
        peak_probs = np.diff(likelihoods / likelihoods[:, -1:], prepend=0).clip(0, 1)
        return pa.array(list(peak_probs), pa.list_(pa.float64()))

    return compute_posterior(products)


def _transition_matrices(detection_probs: np.ndarray, keep_prob: float) -> np.ndarray:
    """Return transition probabilities by detected position, next distinct detected position, ceiling and both headings.

    One extra position represents being outside the flume, a state that is always observed.
    """
    outside = len(detection_probs)
    one_step = np.zeros((outside + 1, 2, outside + 1, 2))
    one_step[outside, _UP, 0, _UP] = 1
    for position in range(outside):
        up_probs = np.array([keep_prob, 1 - keep_prob]) * (position + 1 < outside)
        one_step[position, :, position + 1, _UP] += up_probs
        one_step[position, :, position - 1, _DOWN if position else _UP] += 1 - up_probs

    state_positions = np.arange(outside + 1).repeat(2)
    is_allowed = (state_positions <= np.arange(outside)[:, None]) | (
        state_positions == outside
    )
    under_ceiling = one_step.reshape(len(state_positions), -1) * is_allowed[:, None, :]
    emission = np.append(detection_probs, 1)[state_positions]
    to_detection = np.linalg.solve(
        np.eye(len(emission)) - under_ceiling * (1 - emission), under_ceiling * emission
    )
    transitions = (
        to_detection.reshape(outside, outside + 1, 2, outside + 1, 2)
        .transpose(1, 3, 0, 2, 4)
        .copy()
    )

    # Collapse any number of consecutive detections at the same position into the first.
    inside = np.arange(outside)
    transitions[:outside] = (
        np.linalg.inv(np.eye(2) - transitions[inside, inside])[:, None]
        @ transitions[:outside]
    )
    transitions[inside, inside] = np.eye(2)
    return transitions


def _scaled_matrix_product(matrices: np.ndarray) -> np.ndarray:
    """Multiply matrices along the first axis, rescaling all ceilings by a common factor to prevent underflow."""
    while len(matrices) > 1:
        matrices = np.concatenate(
            [matrices[:-1:2] @ matrices[1::2], matrices[len(matrices) // 2 * 2 :]]
        )
        matrices /= matrices.max(axis=(1, 2, 3), keepdims=True)
    return matrices[0]


def _multiply_leg_matrices(legs: list[list[list[float]]]) -> np.ndarray:
    first, *middle, last = map(np.array, legs)
    middle_product = (
        _scaled_matrix_product(np.reshape(middle, (len(middle), -1, 2, 2)))
        if middle
        else np.eye(2)
    )
    return (first[:, None, :] @ middle_product @ last[:, :, None])[:, 0]
