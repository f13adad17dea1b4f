"""Test each cleaning case for downloaded reader logs. The corrupted lines are synthetic."""

from __future__ import annotations

import pytest

from fishladder.plans import logs
from tests.support import at_time, make_log_lines, rows_of, write_study

START = '0,0,"Start Time = 08-03-22 08:00:00"'
END = '0,0,"End Time = 08-03-22 19:00:00"'
HEADER = "Antenna,Tag, Clock"


def read(raw_time: str) -> str:
    return f'3,"00640000000100",{raw_time}'


@pytest.fixture(scope="module")
def study(tmp_path_factory):
    lines = [
        *make_log_lines(
            "sound", f" {START}", HEADER, read("44776.375"), read("44776.5"), END
        ),
        *make_log_lines("unclean", START, HEADER, read("44776.5"), "0,0,0"),
        *make_log_lines("no footer", HEADER, read("44776.375"), read("44776.5")),
        *make_log_lines(
            "three markers", START, HEADER, read("44776.5"), END, START, END
        ),
        *make_log_lines(
            "garbled tag",
            START,
            HEADER,
            '3,"0064#000000100",44776.4',
            read("44776.5"),
            END,
        ),
        *make_log_lines("all garbled", START, "§§§", END),
        *make_log_lines(
            "four minutes",
            START,
            read("44776.334"),
            '0,0,"End Time = 08-03-22 08:04:00"',
        ),
        *make_log_lines(
            "bad times", START, read('"Start Time = x"'), read("44776.5"), read(""), END
        ),
        *make_log_lines("cut short", START, read("44776.75"), read("44776.7"), "0,0,0"),
    ]
    return write_study(tmp_path_factory.mktemp("dirty"), log_lines=lines)


def test_manifest(spark, study):
    assert rows_of(
        logs.log_manifest(spark, study),
        "source_file",
        "start_ts",
        "end_ts",
        "shutdown",
        "status",
    ) == [
        ("all garbled", at_time("08:00"), at_time("19:00"), "clean", "no_reads"),
        ("bad times", at_time("08:00"), at_time("19:00"), "clean", "usable"),
        ("cut short", at_time("08:00"), at_time("18:00"), "unclean", "usable"),
        ("four minutes", at_time("08:00"), at_time("08:04"), "clean", "too_short"),
        ("garbled tag", at_time("08:00"), at_time("19:00"), "clean", "usable"),
        ("no footer", at_time("09:00"), at_time("12:00"), "missing", "usable"),
        ("sound", at_time("08:00"), at_time("19:00"), "clean", "usable"),
        ("three markers", at_time("08:00"), at_time("19:00"), "clean", "usable"),
        ("unclean", at_time("08:00"), at_time("12:00"), "unclean", "usable"),
    ]


def test_audit(spark, study):
    assert rows_of(
        logs.log_cleaning_audit(spark, study),
        "source_file",
        "line_no",
        "action",
        "new_ts",
    ) == [
        *(("all garbled", line_no, "no_reads", None) for line_no in (1, 2, 3)),
        ("bad times", 2, "imputed", at_time("12:00")),
        ("bad times", 4, "no_time", None),
        ("cut short", 3, "final_time", at_time("18:00:00.001")),
        *(("four minutes", line_no, "too_short", None) for line_no in (1, 2, 3)),
        ("garbled tag", 3, "garbled", None),
        ("three markers", 4, "surplus_marker", None),
        ("three markers", 5, "surplus_marker", None),
    ]


def test_rewritten_logs_are_well_formed(spark, study, tmp_path):
    output_dir = tmp_path / "downloads"
    logs.rewrite_clean_logs(spark, study, output_dir=str(output_dir))

    assert (
        len(list(output_dir.glob("[!._]*"))) == 7 and (output_dir / "_SUCCESS").exists()
    )
    expected = [
        START,
        "Antenna, Tag number, Time",
        read("44776.7500000000"),
        read("44776.7500000116"),
        "0,0,0",
        "",
    ]
    assert (output_dir / "cut short").read_bytes() == "\r\n".join(expected).encode()
    assert rows_of(logs.log_cleaning_audit(spark, str(tmp_path))) == []
