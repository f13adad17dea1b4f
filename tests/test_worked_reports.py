"""Test diagnostic and statistical reports on two small studies against hand-computed results."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest

from fishladder.plans import named_queries
from tests.support import (
    DAY,
    assert_same_rows,
    at_time,
    run_checks_concurrently,
    make_log_lines,
    make_detections,
    make_period,
    rows_of,
    to_serial_date,
    make_reads,
    write_study,
)

# Three one-hour trials, shortened to 30 minutes in the two_hour calendar. Fish 1 and 2 make their first
# attempts at the same timestamp, on a ten-minute bin boundary. Fish 1 has a gap of exactly 40 seconds and a
# station-holding episode in the last trial. Fish 3 makes no attempts. Tag 12 is unregistered and is read
# in a buffer period and in a calendar gap. Tag 99 is an excluded test tag.
SEASON_TABLES = {
    "periods": [
        make_period(11, "100", "09:00", "10:00"),
        make_period(12, "MDB", "10:00", "11:00"),
        make_period(13, "150", "11:00", "12:00"),
        make_period(15, "100", "13:00", "14:00", configuration=500),
        make_period(11, "100", "09:00", "09:30", calendar="two_hour"),
        make_period(12, "MDB", "09:30", "11:00", calendar="two_hour"),
        make_period(13, "150", "11:00", "11:30", calendar="two_hour"),
        make_period(
            15, "100", "13:00", "13:30", calendar="two_hour", configuration=500
        ),
    ],
    "subjects": [
        (1, "R", 100.0, 10.0, None),
        (2, "R", 119.0, None, None),
        (3, "R", 120.0, None, None),
    ],
    "roster": [
        (1, 11),
        (1, 11),
        (2, 11),
        (3, 11),
        (1, 13),
        (2, 13),
        (1, 15),
        (2, 15),
        (4, 77),
    ],
    "antennas": [(1, 1.0), (2, 2.0), (3, 4.0), (4, 8.0)],
    "cameras": [(11, at_time("09:00"))],
    "excluded_tags": [(99, "test"), (99, "test")],
    "detections": make_detections(
        make_reads(
            1,
            "09:10:00@1 09:10:00@2 09:10:10@2 09:10:50@1 09:40:00@1 09:40:04@3 11:20@1 13:10@1 13:15@3",
        ),
        make_reads(
            2, "09:10:00@1 09:10:02@2 09:10:06@3 09:40:05@1 13:20:00@1 13:20:07@4"
        ),
        make_reads(12, "10:30@1 12:30@1"),
        make_reads(99, "08:00:00@1 08:00:01@2")
        + make_reads(99, "08:00@1", source_file="R2_A.txt"),
        [(None, 1, at_time("15:00"), "R1_A.txt")],
    ),
}

# Maps each query name to the columns to compare (all if empty), followed by the expected rows.
EXPECTED_SEASON_REPORTS = {
    "attempt_report": (
        "tag presence distance first_wait_s rest_s species flow",
        (1, 1, 2, 600, None, "R", "100"),
        (1, 2, 4, None, 1750, "R", "100"),
        (1, 3, 1, 1200, None, "R", "150"),
        (1, 4, 4, 600, None, "R", "100"),
        (2, 1, 4, 600, None, "R", "100"),
        (2, 2, 1, None, 1799, "R", "100"),
        (2, 3, 8, 1200, None, "R", "100"),
        (12, 1, 1, 1800, None, None, "MDB"),
        (12, 2, 1, None, 7200, None, "MDB"),
    ),
    "roster_reconciliation": (
        "",
        *(
            (tag, trial, "both", n, True, "100", True)
            for tag in (1, 2)
            for trial, n in ((11, 2), (15, 1))
        ),
        (1, 13, "both", 1, True, "150", True),
        (2, 13, "roster_only", 0, True, "150", True),
        (3, 11, "roster_only", 0, True, "100", True),
        (4, 77, "roster_only", 0, False, None, False),
        (12, 12, "attempts_only", 2, True, "MDB", False),
    ),
    "read_attrition": (
        "",
        *(
            (mode, *outcome)
            for mode in ("attempt_rate", "max_ascent", "video")
            for outcome in (("incomplete", 1, 0), ("excluded_tag", 3, 1))
        ),
        ("attempt_rate", "kept", 17, 3),
        ("max_ascent", "category", 5, 3),
        ("max_ascent", "kept", 12, 2),
        ("video", "category", 2, 1),
        ("video", "kept", 15, 2),
    ),
    "unknown_tags": ("", (12, 2, at_time("10:30"), at_time("12:30"), 1, 2)),
    "dead_antennas": (
        "",
        *(
            ("R1_A.txt", *row)
            for row in (
                (1, 1, 10, "ok"),
                (2, 1, 3, "ok"),
                (3, 0, 3, "missed"),
                (4, 0, 1, "missed"),
            )
        ),
        ("R2_A.txt", 1, 1, 0, "ok"),
        *(("R2_A.txt", antenna, 0, 0, "silent") for antenna in (2, 3, 4)),
    ),
    "antenna_efficiency": ("", (DAY, 2, 3, 1, 1 / 3), (DAY, 3, 1, 0, 0)),
    "gap_threshold_sweep": (
        "threshold_s n_runs n_single",
        *(
            (5, 13, 10),
            (10, 11, 7),
            (20, 11, 7),
            (40, 10, 6),
            (80, 10, 6),
            (160, 10, 6),
            (320, 9, 4),
            (640, 9, 4),
        ),
    ),
    "gap_histogram": (
        "",
        *(
            (True, bin_start, n, remaining / 7)
            for bin_start, n, remaining in (
                (32, 1, 7),
                (1024, 2, 6),
                (4096, 3, 4),
                (8192, 1, 1),
            )
        ),
        *(
            (False, bin_start, n, remaining / 7)
            for bin_start, n, remaining in (
                (0, 1, 7),
                (2, 1, 6),
                (4, 3, 5),
                (8, 1, 2),
                (256, 1, 1),
            )
        ),
    ),
    "station_holding_episodes": (
        "",
        (9, 1, 4, 15, at_time("13:10"), at_time("13:15"), 300, 1, 3, True),
    ),
    "calendar_sensitivity": (
        "",
        (1, 11, 2, 1, 3, 2, 1),
        (1, 13, 1, 1, 1, 1, 0),
        (1, 15, 1, 1, 3, 3, 0),
        (2, 11, 2, 1, 3, 3, 0),
        (2, 15, 1, 1, 4, 4, 0),
    ),
    "calendar_holes": ("", (13, 15, at_time("12:00"), at_time("13:00"), 1, 1)),
    "clip_reels": (
        "",
        (11, at_time("09:00"), 1, 600, 650, 2, 2),
        (11, at_time("09:00"), 2, 2400, 2404, 1, 1),
    ),
    "trial_summary": (
        "",
        (11, "100", 0, 15, 3, 4, 2, 2, 2 / 3, 3, 5),
        (13, "150", 0, 15, 2, 1, 1, 1, 1 / 2, 1, 0),
        (15, "100", 500, 15, 2, 2, 2, 2, 1, 4, 153.5),
    ),
    "fish_history": (
        "",
        (1, "R", 3, 4, 354, at_time("09:10"), 3, 11, 2),
        (2, "R", 3, 3, 13, at_time("09:10"), 4, 15, 1),
        (3, "R", 1, 0, 0, None, None, None, None),
    ),
    "attempt_rate_by_treatment": (
        "",
        *(
            (species, *group, n_attempts, seconds / 3600, n_attempts * 3600 / seconds)
            for species in ("R", "all")
            for *group, n_attempts, seconds in (
                ("100", "0", 3, 7, 4, 10_740),
                ("100", "500", 2, 4, 2, 6_893),
                ("100", "all", 3, 11, 6, 17_633),
                ("150", "0", 2, 3, 1, 7_200),
                ("150", "all", 2, 3, 1, 7_200),
                ("all", "0", 3, 10, 5, 17_940),
                ("all", "500", 2, 4, 2, 6_893),
                ("all", "all", 3, 14, 7, 24_833),
            )
        ),
    ),
    "attempt_rate_by_trial_time": (
        "flow bin_start_min minutes_at_risk n_attempts",
        *(
            ("100", start, 50 - swimming_s / 60, n)
            for start, swimming_s, n in (
                (0, 0, 3),
                (10, 356, 1),
                (20, 7, 0),
                (30, 0, 1),
                (40, 4, 1),
                (50, 0, 0),
            )
        ),
        *(("150", start, 20, int(start == 10)) for start in range(0, 60, 10)),
    ),
    "first_attempt_survival": (
        "",
        ("R", "100", 600_000_000, 5, 3, 2 / 5),
        ("R", "100", 1_200_000_000, 2, 1, 1 / 5),
        ("R", "150", 1_200_000_000, 2, 1, 1 / 2),
    ),
    "flow_logrank_test": ("", ("R", 7, 1, 6 / 7 + 1, 20 / 49 + 1 / 3, 108 / 109)),
    "cumulative_attempt_hazard": (
        "flow trial_minute n_events cumulative_hazard",
        *(
            ("100", *step)
            for step in ((10, 3, 0.6), (20, 1, 0.8), (40, 1, 1.0), (41, 1, 1.2))
        ),
        ("150", 20, 1, 0.5),
    ),
    "passage_curve": (
        "flow configuration antenna n_reached n_stopped share_reached",
        *(
            ("100", 0, *row)
            for row in ((1, 2, 0, 1), (2, 2, 1, 1), (3, 1, 1, 0.5), (4, 0, 0, 0))
        ),
        *(
            ("100", 500, *row)
            for row in ((1, 2, 0, 1), (2, 2, 0, 1), (3, 2, 1, 1), (4, 1, 1, 0.5))
        ),
        *(("150", 0, antenna, *[int(antenna == 1)] * 3) for antenna in (1, 2, 3, 4)),
    ),
    "detection_corrected_passage": (
        "",
        ("100", 0, 1, 2, 0, 2, 0, None, 1),
        ("100", 0, 2, 2, 2, 1, 0, 1, None),
        ("100", 0, 3, 1, 1, 0, 0, None, None),
        ("100", 0, 4, 0, 0, 0, 0, None, None),
        ("100", 500, 1, 2, 0, 2, 0, None, None),
        ("100", 500, 2, 0, 0, 0, 2, None, None),
        ("100", 500, 3, 1, 1, 0, 1, None, None),
        ("100", 500, 4, 1, 1, 0, 0, None, None),
        *(
            ("150", 0, antenna, int(antenna == 1), 0, 0, 0, None, None)
            for antenna in (1, 2, 3, 4)
        ),
    ),
    "ascent_by_body_size": (
        "",
        ("R", "100", 100, 4, 2, 4.5, 4, 1),
        ("R", "150", 100, 1, 1, 1, 1, 1),
    ),
    "ascent_by_attempt_number": (
        "",
        ("100", 1, 4, 3, 0, 0, None),
        ("100", 2, 2, 2, 1, 1, 1774.5),
        ("150", 1, 1, 1, 0, 0, None),
    ),
    "ascent_repeatability": ("", ("R", "100", 2, 4, 9, 5, 4 / 14)),
    "configuration_contrasts": ("", ("R", "100", 0, 500, 2, 3, 6, 1)),
    "antenna_visits": (
        "tag run visit antenna residence_s n_reads direction",
        *(
            (1, run, 1, antenna, 0, 1, "first")
            for run, antenna in enumerate((1, 1, 1, 1, 3), start=1)
        ),
        *(
            (*run, 1, 1, 0, 1, "first")
            for run in ((2, 1), (2, 2), (2, 3), (12, 1), (12, 2))
        ),
        *(
            (*visit, 0, 1, "up")
            for visit in ((1, 2, 2, 3), (2, 1, 2, 2), (2, 1, 3, 3), (2, 3, 2, 4))
        ),
        (1, 1, 2, 2, 10, 2, "up"),
        (1, 1, 3, 1, 0, 1, "down"),
    ),
    "antenna_transitions": (
        "",
        *(
            (1, *transition)
            for transition in (
                (2, 2, 2, 1 / 2, 1),
                (3, 1, 1, 1 / 4, 4),
                (4, 1, 1, 1 / 4, 7),
            )
        ),
        *(
            (2, *transition)
            for transition in ((1, 1, 1, 1 / 2, 40), (3, 1, 1, 1 / 2, 4))
        ),
    ),
    "ascent_speeds": (
        "",
        (1, 1, 1, 2, 0, 1, None, None),
        (1, 2, 1, 3, 4, 3, 0.75, 7.5),
        (2, 1, 1, 2, 2, 1, 0.5, 500 / 119),
        (2, 1, 2, 3, 4, 2, 0.5, 500 / 119),
        (2, 3, 1, 4, 7, 7, 1, 1000 / 119),
    ),
    "flume_occupancy": ("", ("R1", DAY, 10, 2, at_time("09:10"), 61, 6)),
    "following_pairs": ("", (1, 2, 1, 5, at_time("09:40:05"))),
    "common_paths": (
        "",
        (1, "1", 5, 3, 0.5),
        *(
            (rank, route, 1, 1, 0.1)
            for rank, route in enumerate(["1>2>1", "1>2>3", "1>3", "1>4", "3"], start=2)
        ),
    ),
}


def make_download(source_file: str, *entries: str) -> list[tuple]:
    """Build log lines with reads at the given times. Other entries are kept as is; "?" simulates a corrupt line."""
    return make_log_lines(
        source_file,
        *(
            f'1,"{5:014d}",{to_serial_date(at_time(entry))}' if ":" in entry else entry
            for entry in entries
        ),
    )


def make_hot_tag_reads(tag: int, n_reads: int) -> list[tuple]:
    return [
        (tag, 3 - n % 2, at_time("09:00") + timedelta(days=1, seconds=n), f"R{tag}_A")
        for n in range(n_reads)
    ]


def make_reads_at_times(source_file: str, *times: str | None) -> list[tuple]:
    return [(5, 1, time and at_time(time), source_file) for time in times]


ANOMALY_TABLES = {
    "periods": [make_period(11, "100", "09:00", "12:30")],
    "log_lines": [
        *make_download("R1_A", "?", "09:00", "?", "?", "0,0,0", "?", "10:30"),
        *make_download("R1_touching", "10:30", "12:00", "?"),
        *make_download("R1_nested", "09:00", "09:45"),
        *make_download("R1_B", "13:30", "15:00"),
        *make_download("R1_too_short", "12:45"),
    ],
    "detections": make_detections(
        make_reads_at_times("R1_A", "09:00", "08:59", "08:59", None),
        make_reads_at_times("R1_copy", "08:59", None, "09:00", "08:59"),
        make_reads_at_times("R1_part", "08:59", None, "09:00"),
        *(
            make_reads(tag, f"10:00:{second}@1", DAY, "R3_A")
            for tag, second in ((7, "00.5"), (8, "00.5"), (6, "00.9"))
        ),
        *(
            make_reads(tag, f"10:00:{second}@1", DAY, "R4_A")
            for tag, second in ((6, "01.1"), (8, "01.5"), (7, "01.500001"))
        ),
        make_hot_tag_reads(9, 200),
        make_hot_tag_reads(10, 199),
    ),
}

EXPECTED_ANOMALY_REPORTS = {
    "garbled_bursts": (
        "",
        ("R1_A", 1, 1, 1, None, at_time("09:00")),
        ("R1_A", 3, 4, 2, at_time("09:00"), at_time("10:30")),
        ("R1_A", 6, 6, 1, at_time("09:00"), at_time("10:30")),
        ("R1_touching", 3, 3, 1, at_time("12:00"), None),
    ),
    "reader_outages": ("", ("R1", DAY, at_time("12:00"), at_time("13:30"), 5400, 1800)),
    "duplicate_downloads": ("", ("R1_copy", "R1_A", 4)),
    "backward_clock_steps": (
        "seq source_file back_s is_last",
        (2, "R1_A", 60, False),
        (8, "R1_copy", 60, True),
    ),
    "cloned_tags": (
        "tag n_seconds first_ts",
        (6, 1, at_time("10:00:01")),
        (8, 1, at_time("10:00:01")),
    ),
    "parked_tags": ("", (9, DAY + timedelta(days=1), 200, 4, 2, 1 / 2, 200 / 399)),
}

EXPECTED_REPORTS = EXPECTED_SEASON_REPORTS | EXPECTED_ANOMALY_REPORTS


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    season_dir, anomaly_dir = (
        write_study(tmp_path_factory.mktemp("worked"), **tables)
        for tables in (SEASON_TABLES, ANOMALY_TABLES)
    )

    def run_query(name):
        study_dir = season_dir if name in EXPECTED_SEASON_REPORTS else anomaly_dir
        return rows_of(
            named_queries()[name](spark, study_dir), *EXPECTED_REPORTS[name][0].split()
        )

    return run_checks_concurrently(
        {name: partial(run_query, name) for name in EXPECTED_REPORTS}
    )


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED_REPORTS[name][1:])
