"""Test peak estimates against brute-force enumeration of all walks consistent with an observed route."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest

from fishladder.operators import blocks
from fishladder.plans.models import likely_peaks
from tests.support import (
    assert_same_rows,
    at_time,
    make_detections,
    rows_of,
    write_study,
)


def brute_force_walks(route: list[int], detection_probs: dict[int, float]) -> tuple:
    """Compute peak statistics by extending walks one visit at a time, summing the weights of walks in the same state."""
    antennas = sorted(detection_probs)
    peak_weights = Counter()
    frontier = Counter({(0, 1, 0, 0): 1.0})
    while frontier.total() > 1e-14 * peak_weights.total():
        next_frontier = Counter()
        for (position, direction, n_matched, peak), weight in frontier.items():
            antenna, peak = antennas[position], max(peak, position)
            match_lengths = [
                n
                for n in (n_matched, n_matched + 1)
                if n and route[n - 1 : n] == [antenna]
            ]
            emissions = [
                (n_matched, 1 - detection_probs[antenna]),
                *((n, detection_probs[antenna]) for n in match_lengths),
            ]
            transitions = (
                [(-1, 1.0)]
                if antenna == antennas[-1]
                else [(direction, 0.8), (-direction, 0.2)]
            )
            for next_matched, emission_prob in emissions:
                for step, transition_prob in transitions:
                    if position + step >= 0:
                        next_frontier[position + step, step, next_matched, peak] += (
                            weight * emission_prob * transition_prob
                        )
                    elif next_matched == len(route):
                        peak_weights[antennas[peak]] += (
                            weight * emission_prob * transition_prob
                        )
        frontier = next_frontier
    expected_peak = (
        sum(antenna * weight for antenna, weight in peak_weights.items())
        / peak_weights.total()
    )
    return (
        max(route),
        max(sorted(peak_weights), key=peak_weights.get),
        expected_peak,
        peak_weights[max(route)] / peak_weights.total(),
    )


def write_study_from_runs(
    folder, runs: list[tuple[str, list[int]]], antenna_line: list[int]
) -> str:
    """Write a study with one tag per run. Only a run's first read is guaranteed to be in the named source file."""
    reads = [
        (
            tag,
            antenna,
            at_time("09:00") + timedelta(seconds=15 * step),
            "later" if step > 2 else source_file,
        )
        for tag, (source_file, antennas) in enumerate(runs)
        for step, antenna in enumerate(antennas)
    ]
    return write_study(
        folder,
        detections=make_detections(reads),
        antennas=[(antenna, float(antenna)) for antenna in antenna_line],
    )


@pytest.mark.parametrize(
    ("line", "block_size"), [([2, 3, 5, 6], 4), ([2, 3, 5, 6], 100_000), ([3], 2)]
)
def test_peaks_match_brute_force(spark, tmp_path, monkeypatch, line, block_size):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", block_size)
    rng = random.Random(7)
    antennas_by_file = {
        "sound": [2, 2, 3, 3, 5, 6, 14],
        "dead": [2, 2, 2, 5, 14],
        "low": [2, 3],
    }
    runs = [
        (name, rng.choices(antennas_by_file[name], k=rng.randint(1, 9)))
        for name in rng.choices(list(antennas_by_file), k=40)
    ]
    runs += [("sound", [14]), ("dead", [14, 15] * 5 + [2] + [14, 15] * 5 + [2, 3])]

    routes = [
        (name, [antenna for antenna, _ in groupby(a for a in antennas if a in line)])
        for name, antennas in runs
    ]
    expected = []
    for tag, (name, route) in enumerate(routes):
        file_routes = [
            other for other_name, other in routes if other_name == name and other
        ]
        passes = {
            antenna: [
                antenna in other
                for other in file_routes
                if min(other) < antenna < max(other)
            ]
            for antenna in line
        }
        detection_probs = {
            antenna: (sum(detected) + 0.9) / (len(detected) + 1)
            for antenna, detected in passes.items()
        }
        expected += (
            [(tag, 1, *brute_force_walks(route, detection_probs))] if route else []
        )
    assert_same_rows(
        rows_of(likely_peaks(spark, write_study_from_runs(tmp_path, runs, line))),
        expected,
    )


def test_dead_antenna_raises_expected_peak_and_long_route_does_not_underflow(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 3000)
    runs = [("dead", [1, 2, 1]), ("sound", [1, 2, 1]), ("dead", [1, 2] * 10_000)]
    runs += [("dead", [1, 2, 5])] * 30 + [("sound", [1, 2, 3, 4, 5])] * 30
    outage_run, healthy_run, long_run = (
        likely_peaks(spark, write_study_from_runs(tmp_path, runs, [1, 2, 3, 4, 5]))
        .orderBy("tag")
        .take(3)
    )
    assert (
        healthy_run.seen_chance > 0.99
        and outage_run.seen_chance < 0.5
        and outage_run.expected_peak > 2.5
    )
    # With this many trips past two dead antennas, the fish almost certainly reached the top antenna undetected.
    assert (long_run.seen_peak, long_run.likely_peak, long_run.expected_peak) == (
        2,
        5,
        pytest.approx(5),
    )


def test_study_without_antennas_or_reads_has_no_peaks(spark, tmp_path, empty_study):
    assert likely_peaks(
        spark, write_study_from_runs(tmp_path, [("any", [1, 2])], [])
    ).isEmpty()
    assert likely_peaks(spark, empty_study).isEmpty()
