"""Test blockwise clock repair against an exact single-pass isotonic regression of each file."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from fractions import Fraction

import pytest

from fishladder.operators import blocks, clock_repair
from fishladder.plans.logs import repair_log_clocks
from fishladder.scratch import Workspace, create_small_df
from tests.support import (
    at_time,
    make_log_lines,
    read_parquet_rows,
    rows_of,
    to_serial_date,
    write_study,
)

MICROSECOND = timedelta(microseconds=1)
MILLENNIUM_US = 365_000 * 86_400_000_000


def reference_isotonic_regression(times: list[int]) -> list[int]:
    pools = []
    for time in times:
        pools.append((Fraction(time), 1))
        while len(pools) > 1 and pools[-2][0] > pools[-1][0]:
            (right_mean, n_right), (left_mean, n_left) = pools.pop(), pools.pop()
            pools.append(
                (
                    (right_mean * n_right + left_mean * n_left) / (n_right + n_left),
                    n_right + n_left,
                )
            )
    return [
        math.floor(mean + Fraction(1, 2)) for mean, size in pools for _ in range(size)
    ]


def assert_repaired(spark, times_by_file: dict[str, list[int]]) -> None:
    def make_rows(name: str, *columns: list[int]) -> list[tuple]:
        lines = enumerate(zip(*columns, strict=True))
        return [
            (
                name,
                line + line // 9,
                *(at_time("09:00") + offset * MICROSECOND for offset in times),
            )
            for line, times in lines
        ]

    input_rows = [
        row for name, times in times_by_file.items() for row in make_rows(name, times)
    ]
    expected = [
        row
        for name, times in times_by_file.items()
        for row in make_rows(name, times, reference_isotonic_regression(times))
    ]
    with Workspace(spark, "test") as workspace:
        reads_df = create_small_df(
            spark, input_rows, "source_file string, line_no long, ts timestamp_ntz"
        )
        repaired = rows_of(clock_repair.repair_clocks(reads_df, workspace))
    assert repaired == sorted(
        (*row, (row[3] - row[2]) // MICROSECOND) for row in expected
    )


@pytest.mark.parametrize("block_size", [3, 50, 100_000])
def test_fit_is_independent_of_block_size(spark, monkeypatch, block_size):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", block_size)
    rng = random.Random(6)
    monotonic_times = list(range(0, 3000, 10))
    times_by_file = {
        "in order": monotonic_times,
        "standing": [5] * 120,
        "backwards": monotonic_times[::-1],
        "reset twice": monotonic_times * 3,
        "wild start": [7 * MILLENNIUM_US, *monotonic_times],
        "wild middle": [*monotonic_times, -MILLENNIUM_US, *monotonic_times],
        "all wild": [7 * MILLENNIUM_US - time for time in monotonic_times],
        "halves": [1, 0, 4, 3],
        "before 1970": [-MILLENNIUM_US, -MILLENNIUM_US - 1],
        "single": [3],
    }
    for i in range(30):
        max_jitter = rng.choice([5, 50, 500, 5000])
        times_by_file[f"noisy {i}"] = [
            time + rng.randint(-max_jitter, max_jitter) * (rng.random() < 0.3)
            for time in monotonic_times
        ]
    assert_repaired(spark, times_by_file)


def test_pool_spanning_many_blocks_converges_in_few_passes_with_bounded_state(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 5000)
    state_sizes, original_spool = [], Workspace.spool

    def spool_spy(workspace, df):
        spooled_df = original_spool(workspace, df)
        if "parts" in df.columns:
            state_sizes.append(spooled_df.selectExpr("sum(size(parts))").first()[0])
        return spooled_df

    monkeypatch.setattr(Workspace, "spool", spool_spy)
    assert_repaired(
        spark, {"reset": [*range(0, 10**8, 5003), *range(3 * 10**7, 10**8, 3001)]}
    )
    assert 2 <= len(state_sizes) <= 6 and max(state_sizes) < 500


def test_repair_log_clocks_writes_reads_and_audit(spark, tmp_path):
    lines = [
        f'1,"{7:014d}",{to_serial_date(at_time(time))}'
        for time in ("09:00", "10:30", "09:00", "12:00")
    ]
    study_dir = write_study(tmp_path, log_lines=make_log_lines("R1_A.txt", *lines))
    repaired_df = repair_log_clocks(spark, study_dir, output_dir=f"{tmp_path}/out")

    expected = [(at_time(time),) for time in ("09:00", "09:45", "09:45", "12:00")]
    assert (
        rows_of(repaired_df, "repaired_ts")
        == read_parquet_rows(tmp_path / "out/reads", "repaired_ts")
        == expected
    )
    audit = read_parquet_rows(tmp_path / "out/audit", "line_no", "ts", "shift_us")
    assert audit == [
        (2, at_time("10:30"), -2700 * 10**6),
        (3, at_time("09:00"), 2700 * 10**6),
    ]
