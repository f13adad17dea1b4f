"""Tests for splitting a shared tag into individual fish, checked against a brute-force assignment."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from fishladder.analysis import shared_tags
from fishladder.cli import main
from fishladder.plans.diagnostics import separate_shared_tags, split_shared_tag
from tests.support import (
    DAY,
    assert_same_rows,
    at_time,
    make_detections,
    read_parquet_rows,
    rows_of,
    get_sample_study_dir,
    fetch_sql_records,
    make_reads,
    write_study,
)


def split_into_segments(reads: list[tuple]) -> list[list[tuple]]:
    """Split one reader's ``detections`` rows at gaps over 40 seconds or jumps of more than two antennas."""
    segments = []
    for read in sorted(reads, key=lambda read: (read[3], read[0])):
        prev_read = segments[-1][-1] if segments else None
        if (
            not prev_read
            or read[3] - prev_read[3] > timedelta(seconds=40)
            or abs(read[2] - prev_read[2]) > 2
        ):
            segments.append([])
        segments[-1].append(read)
    return segments


def link_cost(prev_segment: list[tuple], next_segment: list[tuple]) -> float:
    step = abs(next_segment[0][2] - prev_segment[-1][2])
    return (
        step + math.log1p((next_segment[0][3] - prev_segment[-1][3]).total_seconds())
        if step <= 2
        else math.inf
    )


def brute_force_assignment(segments: list[list[tuple]]) -> tuple[int, float]:
    @cache
    def solve(index: int, tails: frozenset) -> tuple[int, float]:
        if index == len(segments):
            return len(tails), 0.0
        candidates = [solve(index + 1, tails | {index})]
        for tail in tails:
            if (cost := link_cost(segments[tail], segments[index])) < math.inf:
                n_fish, remaining_cost = solve(index + 1, tails - {tail} | {index})
                candidates.append((n_fish, cost + remaining_cost))
        return min(candidates)

    return solve(0, frozenset())


def test_assignment_minimizes_fish_count_then_cost(spark, tmp_path):
    rng, reads = random.Random(4), []
    for reader in range(60):
        ts = at_time("09:00")
        for _ in range(rng.randint(1, 17)):
            ts += timedelta(seconds=rng.choice([0, 1, 40, 40.000001, 100, 5000, 10**6]))
            reads.append(
                (
                    7,
                    rng.randint(1, 9),
                    ts,
                    rng.choice([f"R{reader}_A.txt", f"R{reader}_B_2", f"R{reader}"]),
                )
            )
    rows = make_detections(reads, make_reads(8, "09:00@1 09:00@12"))
    result = split_shared_tag(
        spark, write_study(tmp_path, detections=rows), output_dir=f"{tmp_path}/fish"
    ).collect()
    rows_by_first_seq = {row.first_seq: row for row in result}
    labels = []

    for reader in (f"R{number}" for number in range(60)):
        segments, chains = split_into_segments(
            [row for row in rows if row[1] == 7 and row[4].split("_")[0] == reader]
        ), defaultdict(list)
        n_fish, cost = brute_force_assignment(segments)
        for segment in segments:
            row = rows_by_first_seq.pop(segment[0][0])
            assert row[1:] == (
                7,
                reader,
                segment[0][3],
                segment[-1][3],
                len(segment),
                row.fish,
                n_fish,
                pytest.approx(cost),
            )
            chains[row.fish].append(segment)
            labels += [(read[0], reader, row.fish) for read in segment]
        assert list(chains) == list(range(1, n_fish + 1))
        assert sum(
            link_cost(*link) for chain in chains.values() for link in pairwise(chain)
        ) == pytest.approx(cost)
    assert not rows_by_first_seq and read_parquet_rows(
        tmp_path / "fish", "seq", "reader", "fish"
    ) == sorted(labels)


@pytest.mark.parametrize("seed", range(6))
def test_matching_is_optimal_for_many_segments(seed):
    """A matching is optimal if its residual graph has no negative-cost cycle; check this with Floyd-Warshall."""
    rng, n_segments = np.random.default_rng(seed), 200
    times = np.cumsum(
        rng.lognormal(15, 3, 2 * n_segments).astype(np.int64)
        * rng.integers(0, 2, 2 * n_segments)
    )
    starts, stops, (first_antennas, last_antennas) = (
        times[::2],
        times[1::2],
        rng.integers(1, 6 + 2 * seed, (2, n_segments)),
    )
    segments = {
        "piece_start": starts,
        "piece_stop": stops,
        "first_antenna": first_antennas,
        "last_antenna": last_antennas,
    }
    fish_ids = shared_tags._assign_fish_ids(pa.table(segments), max_step=2)[
        "fish"
    ].to_numpy()

    is_matched = np.zeros((n_segments, n_segments), bool)
    for chain in (np.flatnonzero(fish_ids == fish_id) for fish_id in set(fish_ids)):
        is_matched[chain[:-1], chain[1:]] = True
    steps = abs(last_antennas[:, None] - first_antennas)
    costs = np.where(
        np.triu(steps <= 2, 1),
        steps + np.log1p(abs(starts - stops[:, None]) / 1e6) - 1e4,
        np.inf,
    )
    assert np.isfinite(costs[is_matched]).all()

    end_nodes = slice(0, n_segments)
    start_nodes = slice(n_segments, -1)
    dummy_node = -1
    residual = np.full((2 * n_segments + 1, 2 * n_segments + 1), np.inf)
    residual[end_nodes, start_nodes] = np.where(is_matched, np.inf, costs)
    residual[start_nodes, end_nodes] = np.where(is_matched, -costs, np.inf).T
    residual[end_nodes, dummy_node], residual[dummy_node, end_nodes] = np.where(
        [is_matched.any(axis=1), ~is_matched.any(axis=1)], 0, np.inf
    )
    residual[dummy_node, start_nodes], residual[start_nodes, dummy_node] = np.where(
        [is_matched.any(axis=0), ~is_matched.any(axis=0)], 0, np.inf
    )
    residual += 1e-9
    for via in range(len(residual)):
        residual = np.minimum(residual, residual[:, via, None] + residual[via])
    assert residual.diagonal().min() >= 0


def test_prefers_fewer_fish_over_cheapest_link(spark, tmp_path):
    study_dir = write_study(
        tmp_path,
        detections=make_detections(make_reads(7, "09:00@1 09:10@5 09:11@3 09:20@7")),
    )
    assert rows_of(split_shared_tag(spark, study_dir), "first_seq", "fish") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
    ]


def test_separates_stationary_fish_with_interleaved_reads(spark, tmp_path):
    reads = [
        (
            7,
            (2, 6, 11)[step % 3],
            at_time("09:00") + timedelta(seconds=step),
            "R1_A.txt",
        )
        for step in range(3000)
    ]
    split_shared_tag(
        spark,
        write_study(tmp_path, detections=make_detections(reads)),
        output_dir=f"{tmp_path}/fish",
    )
    assert Counter(read_parquet_rows(tmp_path / "fish", "antenna", "fish")) == {
        (2, 1): 1000,
        (6, 2): 1000,
        (11, 3): 1000,
    }


def test_tag_is_selected_by_read_count_unless_specified(spark, tmp_path, empty_study):
    rows = make_detections(
        make_reads(99, "09:00@1 09:01@1 09:02@1"),
        make_reads(5, "09:00@1 09:01@1"),
        make_reads(4, "09:00@1 09:00@9"),
    )
    study_dir = write_study(tmp_path, detections=rows, excluded_tags=[(99, "test")])
    assert (
        rows_of(split_shared_tag(spark, study_dir), "tag", "n_fish", "total_cost")
        == [(4, 2, 0.0)] * 2
    )
    main(["query", "split_shared_tag", study_dir, f"{tmp_path}/out", "--set", "tag=5"])
    assert read_parquet_rows(tmp_path / "out/result", "tag", "n_fish") == [(5, 1)] * 2
    assert split_shared_tag(spark, empty_study).isEmpty()


def test_separates_shared_tags_into_per_fish_runs(spark, tmp_path):
    """Each track is keyed by the tag its fish is expected to be assigned."""
    next_day = DAY + timedelta(days=1)
    tracks = {
        -4: make_reads(7, "09:00:00@1 09:00:10@2 09:00:20@3 09:30:00@2"),
        -5: make_reads(7, "09:00:05@10 09:00:15@11 09:00:25@12"),
        -6: make_reads(7, "09:00:00@1 09:00:30@2", next_day, "R2_A.txt"),
        -7: make_reads(8, "10:00:00@4"),
        -8: make_reads(8, "10:00:01@9 10:00:01@9", next_day),
        9: make_reads(9, "09:00:00@1 09:00:05@12"),
        -3: make_reads(-3, "09:00:00@1"),
    }
    expected_detections = make_detections(
        *(
            [(expected_tag, *read[1:]) for read in reads]
            for expected_tag, reads in tracks.items()
        )
    )
    study_dir = write_study(tmp_path, detections=make_detections(*tracks.values()))
    runs = separate_shared_tags(
        spark, study_dir, max_days=1, output_dir=f"{tmp_path}/out"
    )

    assert (
        read_parquet_rows(
            tmp_path / "out", "seq", "tag", "antenna", "ts", "source_file"
        )
        == expected_detections
    )
    expected_runs = fetch_sql_records(
        write_study(tmp_path / "truth", detections=expected_detections),
        "plain_attempts",
    )
    assert_same_rows(
        rows_of(runs, *expected_runs[0]), [run.values() for run in expected_runs]
    )
    lineage_by_tag = {
        tag: rest for tag, *rest in rows_of(runs, "tag", "shared_tag", "reader", "fish")
    }
    assert (lineage_by_tag[-5], lineage_by_tag[-6], lineage_by_tag[9]) == (
        [7, "R1", 2],
        [7, "R2", 1],
        [None] * 3,
    )


def test_separating_sample_study_preserves_reads_and_changes_only_factory_tag(spark):
    study_dir = get_sample_study_dir("sf0.01")
    read_counts = Counter()
    original_runs = fetch_sql_records(study_dir, "plain_attempts")
    for run in original_runs:
        read_counts[run["tag"]] += run["n_reads"]
    ((factory_tag, n_shared),) = read_counts.most_common(1)

    runs = separate_shared_tags(spark, study_dir)
    unchanged_runs = [
        run.values() for run in original_runs if run["tag"] != factory_tag
    ]
    assert_same_rows(
        rows_of(runs.where("shared_tag IS NULL"), *original_runs[0]), unchanged_runs
    )
    assigned_tags, run_sizes = zip(
        *rows_of(runs.where("shared_tag IS NOT NULL"), "tag", "n_reads"), strict=True
    )
    assert sum(run_sizes) == n_shared and len(set(assigned_tags)) > 3


def test_separating_empty_study_returns_no_runs(spark, empty_study):
    assert separate_shared_tags(spark, empty_study).isEmpty()
