"""Test a 27-read study that covers every presence category against hand-computed results."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fishladder import Study
from fishladder.config import StudyConfig
from fishladder.functions.rules import classify_presence
from tests.support import (
    DAY,
    assert_same_rows,
    at_time,
    make_detections,
    make_period,
    rows_of,
    make_reads,
    write_study,
)

NEXT_DAY = DAY + timedelta(days=1)


@pytest.fixture(scope="module")
def study_dir(tmp_path_factory):
    periods = [
        row
        for calendar in ("full", "two_hour")
        for row in (
            make_period(
                10, "SDB", "08:00", "09:00", calendar=calendar, configuration=500
            ),
            make_period(
                11, "100", "09:00", "12:00", calendar=calendar, configuration=500
            ),
            make_period(
                12,
                "MDB",
                "12:00",
                "13:00",
                calendar=calendar,
                configuration=500,
                risk_origin=at_time("09:00"),
            ),
            make_period(
                13, "150", "13:00", "16:00", calendar=calendar, configuration=500
            ),
            make_period(
                14,
                "EDB",
                "16:00",
                "17:00",
                calendar=calendar,
                configuration=500,
                risk_origin=at_time("13:00"),
            ),
            make_period(
                21,
                "100",
                "09:00",
                "12:00",
                NEXT_DAY,
                calendar=calendar,
                configuration=212,
            ),
        )
    ]
    detections = make_detections(
        make_reads(
            1, "09:10:00@1 09:10:05@3 09:10:45@1 09:30:00@1 09:30:06@2 09:40:00@3"
        ),
        make_reads(1, "09:05:00@2 09:05:02@4 09:05:09@1", NEXT_DAY),
        make_reads(2, "11:59:00@1 11:59:10@5 12:30:00@4 13:06:00@3 13:30:00@1"),
        make_reads(3, "08:10:00@1 15:59:48@1 16:00:00@6 16:30:00@1"),
        make_reads(
            5,
            "08:59:48@1 09:00:12@2 11:59:54@1 12:00:06@2 12:20:00@1 12:59:48@1 13:00:12@2",
        ),
        make_reads(6, "10:00:00@1"),
        make_reads(9, "10:00:00@1"),
    )
    capture_ts = at_time("00:00", DAY - timedelta(days=10))
    return write_study(
        tmp_path_factory.mktemp("worked"),
        periods=periods,
        detections=detections,
        subjects=[
            (tag, species, 150.0, 40.0, capture_ts)
            for tag, species in enumerate("RKRRKX", start=1)
        ],
        roster=[
            (1, 11),
            (1, 13),
            (1, 21),
            (2, 11),
            (2, 13),
            (3, 11),
            (3, 13),
            (4, 11),
            (5, 11),
            (5, 13),
            (6, 11),
        ],
        cameras=[(11, at_time("09:00")), (21, at_time("08:59:59.5", NEXT_DAY))],
        antennas=[(antenna, 0.5 * (antenna - 1)) for antenna in range(1, 13)],
    )


def test_attempts(spark, study_dir):
    columns = (
        "tag",
        "presence",
        "category",
        "trial",
        "max_antenna",
        "duration_s",
        "time_to_max_s",
    )
    assert rows_of(Study.open(spark, study_dir).attempts(), *columns) == [
        (1, 1, 0, 11, 3, 45, 5),
        (1, 2, 0, 11, 3, 600, 600),
        (1, 3, 0, 21, 4, 9, -7),
        (2, 1, 6, 11, 5, 4020, 10),
        (2, 2, 0, 13, 1, 0, 0),
        (3, 2, 7, 13, 6, 12, 12),
        (5, 1, 2, 10, 2, 24, 24),
        (5, 2, 3, 11, 2, 12, 12),
        (5, 3, 4, 12, 1, 0, 0),
        (5, 4, 5, 12, 2, 24, 24),
        (6, 1, 0, 11, 1, 0, 0),
        (9, 1, 0, 11, 1, 0, 0),
    ]


def test_attempt_rate(spark, study_dir):
    columns = (
        "tag",
        "trial",
        "presence",
        "category",
        "trial_attempt",
        "day_attempt",
        "event",
    )
    time_columns = ("start_min", "stop_min", "day_interval")
    intervals = Study.open(spark, study_dir).attempt_rate().collect()
    assert_same_rows(
        [[row[name] for name in (*columns, *time_columns)] for row in intervals],
        [
            (1, 11, 1, 0, 1, 1, 1, 0, 10, 1),
            (1, 11, 2, 0, 2, 2, 1, 10.75, 30, 2),
            (1, 11, None, 0, None, None, 0, 40, 180, 3),
            (1, 13, None, None, None, None, 0, 0, 180, 4),
            (1, 21, 3, 0, 1, 1, 1, 0, 5, 1),
            (1, 21, None, 0, None, None, 0, 5.15, 180, 2),
            (2, 11, 1, 6, 1, 1, 1, 0, 179, 1),
            (2, 13, 2, 0, 1, 2, 1, 6, 30, 2),
            (2, 13, None, 0, None, None, 0, 30, 180, 3),
            (3, 11, None, None, None, None, 0, 0, 180, 1),
            (3, 13, 2, 7, 1, 1, 1, 0, 179.8, 2),
            (4, 11, None, None, None, None, 0, 0, 180, 1),
            (5, 10, 1, 2, 1, 1, 1, 0, -0.2, 1),
            (5, 11, 2, 3, 1, 2, 1, 0, 179.9, 2),
            (5, 12, 3, 4, 1, 3, 1, 0, 20, 3),
            (5, 12, 4, 5, 2, 4, 1, -40, -0.2, 4),
            (5, 13, None, None, None, None, 0, 0, 180, 5),
        ],
    )
    assert {(row.tag, row.presence) for row in intervals if not row.valid_interval} == {
        (5, 1),
        (5, 4),
    }
    assert {row.holding_days for row in intervals if row.trial in (11, 21)} == {
        10.375,
        11.375,
    }


def test_max_ascent(spark, study_dir):
    ascents_df = Study.open(spark, study_dir).max_ascent()
    assert rows_of(
        ascents_df, "tag", "trial", "presence", "max_antenna", "distance"
    ) == [
        (1, 11, 1, 3, 1.0),
        (1, 21, 3, 4, 1.5),
        (2, 11, 1, 5, 2.0),
        (2, 13, 2, 1, 0.0),
        (3, 13, 2, 1, 0.0),
        (5, 10, 1, 2, 0.5),
        (5, 11, 2, 1, 0.0),
        (5, 13, 4, 2, 0.5),
    ]


def test_clip_offsets_round_half_to_even(spark, study_dir):
    clips_df = Study.open(spark, study_dir).video_clips()
    assert rows_of(clips_df, "tag", "trial", "clip_start_s", "clip_end_s") == [
        (1, 21, 300, 310)
    ]


@pytest.mark.parametrize(
    ("settings", "tag", "expected"),
    [
        ({"station_holding": False}, 1, [(1, 0, 45), (2, 0, 6), (3, 0, 0), (4, 0, 9)]),
        ({"categories": False}, 3, [(1, 0, 0), (2, 0, 12), (3, 0, 0)]),
        ({"gap_s": 39.5}, 1, [(1, 0, 5), (2, 0, 0), (3, 0, 600), (4, 0, 9)]),
        ({"gap_s": 7200}, 1, [(1, 0, 1800), (2, 0, 9)]),
        (
            {"stitch_when": "flow = '100' AND gap_s < 1200"},
            1,
            [(1, 0, 1800), (2, 0, 9)],
        ),
        ({"drop_when": "antenna = 3"}, 1, [(1, 0, 45), (2, 0, 6), (3, 0, 9)]),
    ],
    ids=str,
)
def test_attempts_respect_config_overrides(spark, study_dir, settings, tag, expected):
    attempts_df = (
        Study.open(spark, study_dir, **settings).attempts().where(F.col("tag") == tag)
    )
    assert rows_of(attempts_df, "presence", "category", "duration_s") == expected


def test_classify_presence_for_all_flow_pairs(spark):
    flows = ["SDB", "100", "150", "MDB", "EDB", "125"]
    categories = [
        [1, 2, 2, 2, 2, 2],
        [None, 0, 6, 3, 7, None],
        [None, 6, 0, 3, 7, None],
        [None, 5, 5, 4, None, None],
        [None, None, None, None, 8, None],
        [None, None, None, None, None, 0],
    ]
    expected = [
        (first, last, categories[i][j])
        for i, first in enumerate(flows)
        for j, last in enumerate(flows)
    ]
    expected.append((None, None, None))
    flow_pairs_df = spark.createDataFrame(
        [row[:2] for row in expected], "first string, last string"
    )
    classified_df = flow_pairs_df.withColumn(
        "category", classify_presence(F.col("first"), F.col("last"), StudyConfig())
    )
    assert_same_rows(rows_of(classified_df), expected)
