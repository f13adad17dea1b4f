"""Tests for route similarity search, checked against brute-force dynamic time warping (DTW)."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta
from functools import cache
from itertools import groupby, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fishladder.analysis import similar_routes
from fishladder.plans.movement import similar_attempts
from tests.support import (
    at_time,
    make_detections,
    rows_of,
    get_sample_study_dir,
    fetch_sql_records,
    make_reads,
    write_study,
)

ROUTES = st.lists(st.integers(-1, 8), min_size=1, max_size=12).map(
    lambda antennas: collapse_consecutive_duplicates(antennas)
)


def collapse_consecutive_duplicates(antennas: list[int]) -> tuple[int, ...]:
    return tuple(antenna for antenna, _ in groupby(antennas))


@cache
def warp(one: tuple[int, ...], other: tuple[int, ...]) -> int:
    row = [0] + [math.inf] * len(other)
    for antenna in one:
        prev_row, row = row, [math.inf]
        for j, other_antenna in enumerate(other):
            row.append(
                abs(antenna - other_antenna)
                + min(prev_row[j], prev_row[j + 1], row[-1])
            )
    return row[-1]


def brute_force_dtw_neighbors(study_dir: str, sample_modulus: int = 1) -> list[tuple]:
    tracks = defaultdict(list)
    for read in sorted(
        fetch_sql_records(study_dir, "reads"),
        key=lambda read: (read["ts"], read["seq"]),
    ):
        track_runs = tracks[read["tag"], read["source_file"].split("_")[0]]
        if not track_runs or read["ts"] - track_runs[-1][-1]["ts"] > timedelta(
            seconds=40
        ):
            track_runs.append([])
        track_runs[-1].append(read)
    raw_runs = (run for track_runs in tracks.values() for run in track_runs)
    runs = [
        (
            run[0]["seq"],
            run[0]["tag"],
            collapse_consecutive_duplicates([read["antenna"] for read in run]),
        )
        for run in raw_runs
    ]
    neighbors = []
    for seq, tag, route in (run for run in runs if run[0] % sample_modulus == 0):
        ranked = sorted(
            (warp(route, other[2]), *other[:2]) for other in runs if other[0] != seq
        )[:3]
        neighbors += [
            (seq, tag, rank, *other, distance)
            for rank, (distance, *other) in enumerate(ranked, start=1)
        ]
    return sorted(neighbors)


def make_route_table(routes: list[tuple[int, ...]]) -> pa.Table:
    rows = (
        {"id": route_id, "route": route, "radius": 10**6}
        for route_id, route in enumerate(routes)
    )
    return pa.Table.from_pylist(
        [
            row | similar_routes._counts(np.array(row["route"]), range(1, 7))
            for row in rows
        ]
    )


def with_radius(table: pa.Table, radius: int) -> pa.Table:
    return table.set_column(
        table.column_names.index("radius"), "radius", [[radius] * len(table)]
    )


def generate_ascents(rng: random.Random, n_routes: int) -> list[tuple[int, ...]]:
    routes = []
    for _ in range(n_routes):
        antennas, direction = [1], 1
        while antennas[-1] + direction > 0:
            antennas.append(antennas[-1] + direction)
            direction = (
                -1
                if antennas[-1] == 6
                else rng.choice([direction, direction, -direction])
            )
        routes.append(
            collapse_consecutive_duplicates(
                [1, *(antenna for antenna in antennas if rng.random() < 0.9)]
            )
        )
    return routes


@settings(deadline=None, max_examples=200)
@given(st.lists(ROUTES, min_size=1, max_size=6))
def test_dtw_distances_are_exact_and_respect_lower_bounds(routes):
    table = make_route_table(routes)
    expected = np.array([[warp(left, right) for right in routes] for left in routes])
    left_indices, right_indices = np.indices(expected.shape).reshape(2, -1)
    assert list(
        similar_routes._warp_distances(
            similar_routes._PackedRoutes.of(table), left_indices, right_indices
        )
    ) == list(expected.flat)
    assert np.all(similar_routes._lower_bounds(table, table) <= expected)


def test_lower_bounds_prune_most_dtw_computations(monkeypatch):
    table = make_route_table(sorted(set(generate_ascents(random.Random(9), 800))))
    evaluated = []
    original_warp_distances = similar_routes._warp_distances
    monkeypatch.setattr(
        similar_routes,
        "_warp_distances",
        lambda *args: evaluated.extend(args[1]) or original_warp_distances(*args),
    )
    similar_routes._top_k_within_radius(table, table, top=3)
    assert len(evaluated) < len(table) ** 2 / 5


def test_prunes_routes_that_would_lose_tie_break(monkeypatch):
    # The routes are permutations of the same back-and-forth segments, so their lower bounds are equal.
    segment_orders = sorted(
        set(permutations([(2, 3), (2, 3), (2, 3), (4, 3), (4, 3), (4, 3)]))
    )
    query_route, *permuted_routes = [sum(order, (3,)) for order in segment_orders]
    table = make_route_table(
        [
            query_route,
            (2, *query_route),
            (4, *query_route),
            (*query_route, 2),
            *((*route, 4) for route in permuted_routes),
        ]
    )
    original_warp_distances = similar_routes._warp_distances
    evaluated = []
    monkeypatch.setattr(
        similar_routes,
        "_warp_distances",
        lambda *args: evaluated.extend(args[1]) or original_warp_distances(*args),
    )
    neighbors = similar_routes._top_k_within_radius(
        with_radius(table[:1], 1), table, top=3, last_ids=3
    )
    assert neighbors.T.tolist() == [[0, 1, 1], [0, 2, 1], [0, 3, 1]]
    assert len(evaluated) == 3


@settings(deadline=None, max_examples=200)
@given(
    st.lists(ROUTES, min_size=2, max_size=12, unique=True),
    st.integers(0, 30),
    st.integers(0, 12),
)
def test_top_k_within_radius_matches_brute_force(routes, radius, last_id):
    table = with_radius(make_route_table(routes), radius)
    query_ids = range(0, len(routes), 2)
    candidate_ids = range(len(routes) - 1, 0, -1)
    expected = []
    for query_id in query_ids:
        ranked = sorted(
            (warp(routes[query_id], routes[candidate_id]), candidate_id)
            for candidate_id in candidate_ids
            if candidate_id != query_id
        )
        expected += [
            (query_id, candidate_id, distance)
            for distance, candidate_id in ranked[:3]
            if (distance, candidate_id) <= (radius, last_id)
        ]
    neighbors = similar_routes._top_k_within_radius(
        table.take(list(query_ids)), table.take(list(candidate_ids)), 3, last_id
    )
    assert [
        (query_ids[i], candidate_ids[j], distance) for i, j, distance in neighbors.T
    ] == expected


@pytest.mark.parametrize("spacing", [1, 2, 300, 2**24, 2**27])
def test_batched_dtw_is_exact_for_any_antenna_spacing(spacing):
    rng = random.Random(11)
    base_routes = [
        collapse_consecutive_duplicates(rng.choices(range(-8, 9), k=rng.randint(1, 20)))
        for _ in range(30)
    ]
    routes = [
        tuple(spacing * antenna for antenna in route)
        for route in [*base_routes, (-8, -7) * 7, (7, 8) * 7]
    ]
    expected = [warp(left, right) for left in routes for right in routes]
    left_indices, right_indices = np.tile(
        np.indices((len(routes), len(routes))).reshape(2, -1), 100
    )
    distances = similar_routes._warp_distances(
        similar_routes._PackedRoutes.of(make_route_table(routes)),
        left_indices,
        right_indices,
    )
    assert distances.tolist() == expected * 100


def test_finds_neighbors_across_many_tiles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(similar_routes, "ROUTES_PER_TILE", 16)
    rng = random.Random(10)
    routes = [
        *generate_ascents(rng, 200),
        *[(1,)] * 100,
        (14,),
        (-3, 2**31 - 1),
        (2, 3) * 150,
        (1, 4) * 140,
        *[(9, 12)] * 3,
    ]
    reads = [
        (
            index % 50,
            antenna,
            at_time("09:00") + timedelta(seconds=9 * step),
            f"R{index // 50}_{step % 2}",
        )
        for index, route in enumerate(rng.sample(routes, len(routes)))
        for step, antenna in enumerate(route)
    ]
    study_dir = write_study(tmp_path, detections=make_detections(reads))
    assert rows_of(similar_attempts(spark, study_dir)) == brute_force_dtw_neighbors(
        study_dir
    )


def test_neighbors_match_brute_force_on_sample_study_subset(spark):
    study_dir = get_sample_study_dir("sf0.01")
    assert rows_of(
        similar_attempts(spark, study_dir).where("first_seq % 20 = 0")
    ) == brute_force_dtw_neighbors(study_dir, 20)


@pytest.mark.parametrize("track", ["", "09:00@1 10:00@3"])
def test_returns_fewer_neighbors_when_too_few_runs(spark, tmp_path, track):
    study_dir = write_study(tmp_path, detections=make_detections(make_reads(1, track)))
    assert rows_of(similar_attempts(spark, study_dir)) == brute_force_dtw_neighbors(
        study_dir
    )
