"""Test download overlap detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta
from itertools import permutations

import pytest

from fishladder.analysis import overlaps
from fishladder.operators import skew
from fishladder.plans.archive import reconcile_downloads
from fishladder.scratch import Workspace, create_small_df
from tests.support import (
    assert_same_rows,
    at_time,
    make_log_lines,
    make_detections,
    read_parquet_rows,
    rows_of,
    to_serial_date,
    make_reads,
    write_study,
)

READ_SCHEMA = (
    "origin string, source_file string, tag long, antenna int, ts timestamp_ntz"
)
MICROSECOND = timedelta(microseconds=1)
HOT_READ = (7, 1, at_time("12:00"))


def brute_force_overlaps(
    rows: list[tuple], min_percent: int, tolerance_us: int
) -> list[tuple]:
    reads_by_download = defaultdict(set)
    for row in rows:
        if None not in row:
            reads_by_download[row[:2]].add(row[2:])
    offsets = [
        offset * MICROSECOND for offset in range(-tolerance_us, tolerance_us + 1)
    ]
    pairs = []
    for (key, reads), (other_key, other_reads) in permutations(
        reads_by_download.items(), 2
    ):
        times = [
            ts
            for tag, antenna, ts in reads
            if any((tag, antenna, ts + offset) in other_reads for offset in offsets)
        ]
        if 100 * len(times) >= min_percent * len(reads):
            pairs.append(
                (
                    *key,
                    *other_key,
                    len(reads),
                    len(times),
                    len(times) / len(reads),
                    min(times),
                    max(times),
                )
            )
    return pairs


def generate_overlapping_downloads() -> list[tuple]:
    """Generate slices of one season's reads, some with timestamp jitter and some duplicated under several names."""
    rng = random.Random(5)
    season = [
        (
            rng.randint(1, 2),
            rng.randint(1, 2),
            at_time("09:00") + 4 * step * MICROSECOND,
        )
        for step in range(300)
    ]
    rows = [("log", "void", None, 1, at_time("09:00")), ("log", "hot only", *HOT_READ)]
    for file_no in range(50):
        start, jitter = rng.randrange(300), rng.choice([0, 0, 3, 7])
        reads = [
            (*read[:2], read[2] + rng.randint(-jitter, jitter) * MICROSECOND)
            for read in season[start:]
        ]
        reads = [
            *reads[: rng.choice([1, 2, 3, 10, 40])],
            HOT_READ,
            HOT_READ,
            (1, None, at_time("09:00")),
        ]
        download_keys = [
            ("archive", f"file {file_no}"),
            ("log", f"file {file_no}"),
            ("log", f"copy {file_no}"),
        ]
        rows += [
            (*key, *read)
            for key in download_keys[: rng.choice([1, 1, 1, 2, 3])]
            for read in reads
        ]
    return rows


@pytest.mark.parametrize(
    ("min_percent", "tolerance_us", "max_broadcast"),
    [(50, 5, 10**5), (20, 0, 1), (100, 9, 500)],
)
def test_overlapping_pairs_match_brute_force(
    spark, monkeypatch, min_percent, tolerance_us, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast)
    rows = generate_overlapping_downloads()
    expected = brute_force_overlaps(rows, min_percent, tolerance_us)
    actual_df = overlaps.overlapping_downloads(
        create_small_df(spark, rows, READ_SCHEMA), min_percent, tolerance_us
    )
    assert_same_rows(rows_of(actual_df), expected)
    assert len(expected) > 200


def test_duplicate_flags_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 100)
    rows = generate_overlapping_downloads()
    expected = []
    reads_by_download = defaultdict(set)
    overlapping_keys = defaultdict(list)
    for row in (row for row in rows if None not in row):
        reads_by_download[row[:2]].add(row[2:])
    for pair in brute_force_overlaps(rows, 50, 5):
        overlapping_keys[pair[:2]].append(pair[2:4])
    for seq, row in enumerate(rows):
        within_tolerance = {
            (*row[2:4], row[4] + offset * MICROSECOND) for offset in range(-5, 6)
        }
        candidates = [
            row[:2],
            *(
                key
                for key in overlapping_keys[row[:2]]
                if reads_by_download[key] & within_tolerance
            ),
        ]
        canonical_key = min(
            candidates, key=lambda key: (-len(reads_by_download[key]), key)
        )
        expected.append(
            (seq, None, None) if canonical_key == row[:2] else (seq, *canonical_key)
        )

    df = create_small_df(
        spark, [(*row, seq) for seq, row in enumerate(rows)], f"{READ_SCHEMA}, seq long"
    )
    with Workspace(spark, "repeats") as workspace:
        assert (
            rows_of(
                overlaps.flag_duplicate_reads(df, workspace),
                "seq",
                "repeats_origin",
                "repeats_file",
            )
            == expected
        )
    assert 100 < sum(origin is None for _, origin, _ in expected) < len(rows) / 2


def test_reconcile_deduplicates_overlap_and_keeps_reads_unique_to_each_download(
    spark, tmp_path
):
    early_reads = make_reads(5, "08:00@1 09:00@1 09:00@1 10:30@2", source_file="early")
    full_reads = make_reads(5, "09:00@1 10:30@2 12:00@3 13:30@4", source_file="full")
    lines = make_log_lines(
        "full",
        *(
            f'{antenna},"{tag:014}",{to_serial_date(ts)}'
            for tag, antenna, ts, _ in full_reads
        ),
    )
    null_tag_reads = [(None, 1, at_time("09:00"), "early")]
    study_dir = write_study(
        tmp_path,
        detections=make_detections(early_reads, null_tag_reads),
        log_lines=lines,
    )

    duplicates_df = reconcile_downloads(spark, study_dir, output_dir=f"{tmp_path}/out")
    assert rows_of(duplicates_df, "source_file", "read_no", "repeats_file") == [
        ("early", i, "full") for i in (2, 3, 4)
    ]
    stored_rows = read_parquet_rows(
        tmp_path / "out", "seq", "tag", "antenna", "ts", "source_file"
    )
    assert stored_rows == make_detections(early_reads[:1], null_tag_reads, full_reads)


def test_read_shared_by_all_downloads_generates_no_candidate_pairs(spark, monkeypatch):
    def make_file_reads(file_no: int) -> list[tuple]:
        return [
            (1, 1, at_time("09:00") + timedelta(seconds=3 * file_no + step))
            for step in range(6)
        ] + [HOT_READ]

    counts, original = [], overlaps._meetings
    monkeypatch.setattr(
        overlaps,
        "_meetings",
        lambda *args: counts.append(original(*args).count()) or original(*args),
    )
    rows = [
        ("log", f"{file_no:04}", *read)
        for file_no in range(2000)
        for read in make_file_reads(file_no)
    ]
    pairs_df = overlaps.overlapping_downloads(create_small_df(spark, rows, READ_SCHEMA))
    actual = rows_of(pairs_df, "source_file", "other_file", "n_shared")

    assert len(actual) == 2 * 1999 and {
        (abs(int(a) - int(b)), n_shared) for a, b, n_shared in actual
    } == {(1, 4)}
    assert counts == [2 * 1999 * 3]


def test_invalid_min_percent_raises(spark):
    with pytest.raises(ValueError, match="min_percent"):
        overlaps.overlapping_downloads(
            create_small_df(spark, [], READ_SCHEMA), min_percent=0
        )


def create_single_overlap_df(spark):
    """Create 1,000 reads that are each unique to one download, plus a short download contained in a longer one."""
    rows = [
        ("log", f"{i % 10}", 1, 1, at_time("09:00") + timedelta(seconds=i))
        for i in range(1000)
    ]
    rows += [
        ("log", name, 2, i, at_time("10:00"))
        for name, size in (("short", 2), ("long", 5))
        for i in range(size)
    ]
    return create_small_df(
        spark, [(*row, seq) for seq, row in enumerate(rows)], f"{READ_SCHEMA}, seq long"
    )


def record_lookup_sizes(monkeypatch, tracked_keys: list[str]) -> list[int]:
    sizes = []

    def lookup_spy(df, lookup_df, join_keys, *args):
        if join_keys == tracked_keys:
            sizes.append(df.count())
        return skew.lookup(df, lookup_df, join_keys, *args)

    monkeypatch.setattr(overlaps, "lookup", lookup_spy)
    return sizes


def test_row_level_join_includes_only_downloads_with_duplicates(spark, monkeypatch):
    sizes = record_lookup_sizes(monkeypatch, overlaps._READ_COLUMNS)
    with Workspace(spark, "repeats") as workspace:
        duplicates_df = overlaps.flag_duplicate_reads(
            create_single_overlap_df(spark), workspace
        ).where("repeats_file IS NOT NULL")
        assert rows_of(duplicates_df, "seq", "repeats_file") == [
            (1000, "long"),
            (1001, "long"),
        ]
    assert sizes == [2]


def test_reads_with_unique_cell_keys_are_filtered_before_join(spark, monkeypatch):
    sizes = record_lookup_sizes(monkeypatch, overlaps._CELL_KEY)
    pairs_df = overlaps.overlapping_downloads(
        create_single_overlap_df(spark), tolerance_us=0
    )
    assert rows_of(pairs_df, "source_file", "other_file", "n_shared") == [
        ("short", "long", 2)
    ]
    assert sizes == [4]
