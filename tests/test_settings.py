"""Custom labels, kept categories and cleaning thresholds configured in ``study.toml``."""

from __future__ import annotations

from fishladder import Study
from fishladder.config import ATTEMPT_RATE, MAX_ASCENT
from fishladder.plans import logs
from tests.support import (
    at_time,
    make_log_lines,
    make_detections,
    make_period,
    rows_of,
    to_serial_date,
    make_reads,
    write_study,
)


def test_custom_labels_and_kept_categories(spark, tmp_path):
    schedule = [
        ("dawn", "08", "09"),
        ("low", "09", "10"),
        ("rest", "10", "11"),
        ("Rest", "11", "12"),
        ("dusk", "12", "13"),
    ]
    periods = [
        make_period(trial, flow, f"{start}:00", f"{stop}:00", calendar=calendar)
        for calendar in ("full", "two_hour")
        for trial, (flow, start, stop) in enumerate(schedule)
    ]
    reads = make_detections(
        make_reads(1, "08:30@1 09:59:50@1 10:00:10@5 10:59:50@1 11:00:10@2 12:30@3")
    )
    (tmp_path / "study.toml").write_text(
        'trial_flows = ["low"]\nstart_buffers = "dawn"\nmid_buffers = ["rest", "Rest"]\nend_buffers = ["dusk"]\n'
        "[kept_categories]\nattempt_rate = [1, 4, 8]\n"
    )
    study = Study.open(spark, write_study(tmp_path, periods=periods, detections=reads))

    assert rows_of(study.attempts(ATTEMPT_RATE), "category", "max_antenna") == [
        (1, 1),
        (4, 2),
        (8, 3),
    ]
    # This mode keeps its default categories and truncates the attempt at the start of the relabelled buffer.
    assert rows_of(study.attempts(MAX_ASCENT), "category", "max_antenna") == [(3, 1)]


def test_custom_cleaning_thresholds(spark, tmp_path):
    times_by_file = {
        "exactly long enough": ["09:00", "09:45", "09:00"],
        "short": ["09:00", "09:36"],
    }
    lines = [
        make_log_lines(
            name, *(f'1,"{1:014d}",{to_serial_date(at_time(time))}' for time in times)
        )
        for name, times in times_by_file.items()
    ]
    (tmp_path / "study.toml").write_text("min_minutes = 45\nstep_ms = 250\n")
    cleaned = logs.clean_reads(
        spark, write_study(tmp_path, log_lines=lines[0] + lines[1])
    )
    assert rows_of(cleaned, "line_no", "ts") == [
        (1, at_time("09:00")),
        (2, at_time("09:45")),
        (3, at_time("09:45:00.25")),
    ]
