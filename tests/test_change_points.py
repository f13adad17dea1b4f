"""Test proposed period boundaries against a brute-force search over all segmentations of a day."""

from __future__ import annotations

import math
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fishladder.models import change_points
from fishladder.plans.diagnostics import proposed_period_edges
from tests.support import (
    DAY,
    at_time,
    make_detections,
    make_period,
    rows_of,
    make_reads,
    write_study,
)


def brute_force_change_points(counts: list[int], tie_tolerance: float) -> list[int]:
    def segment_cost(start: int, stop: int) -> float:
        n_runs = sum(counts[start:stop])
        return math.log(1 + sum(counts)) - (
            n_runs and n_runs * math.log(n_runs / (stop - start))
        )

    split_points = range(1, len(counts))
    segmentations = [
        (0, *edges, len(counts))
        for n_edges in range(len(counts))
        for edges in combinations(split_points, n_edges)
    ]
    costs = {
        edges: sum(segment_cost(*segment) for segment in pairwise(edges))
        for edges in segmentations
    }
    max_cost = min(costs.values()) + tie_tolerance
    return list(
        min(
            (edges for edges in segmentations if costs[edges] <= max_cost),
            key=lambda edges: edges[::-1],
        )
    )


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 9, 30]), max_size=8),
    st.sampled_from([1e-7, 2.5]),
)
def test_boundaries_minimize_cost_and_ties_prefer_longer_last_segments(
    inner_counts, tie_tolerance
):
    counts = [9, *inner_counts, 9]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(change_points, "TIE", tie_tolerance)
        assert change_points.find_optimal_boundaries(
            np.array(counts)
        ) == brute_force_change_points(counts, tie_tolerance)


def test_proposes_only_change_points_in_calendar_gaps(spark, tmp_path, empty_study):
    rates = [1] * 60 + [8] * 60 + [0] * 60 + [8] * 60
    starts = [
        at_time("08:00:30") + timedelta(minutes=minute)
        for minute, rate in enumerate(rates)
        for _ in range(rate)
    ]
    single_read_day = date(2022, 8, 5)
    rows = make_detections(
        [(tag, 1, ts, "R1") for tag, ts in enumerate(starts)],
        make_reads(0, "23:59:59@1", single_read_day),
    )
    periods = [
        make_period(11, "100", "09:00", "10:00"),
        make_period(13, "150", "11:00", "12:00", calendar="two_hour"),
    ]
    assert rows_of(
        proposed_period_edges(
            spark, write_study(tmp_path, detections=rows, periods=periods)
        )
    ) == [
        (DAY, at_time("08:00"), at_time("09:00"), 60, False),
        (DAY, at_time("09:00"), at_time("10:00"), 480, False),
        (DAY, at_time("10:00"), at_time("11:00"), 0, False),
        (DAY, at_time("11:00"), at_time("12:00"), 480, True),
        (
            single_read_day,
            at_time("23:59", single_read_day),
            at_time("00:00", date(2022, 8, 6)),
            1,
            False,
        ),
    ]
    assert proposed_period_edges(spark, empty_study).isEmpty()
