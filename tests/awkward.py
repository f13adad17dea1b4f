"""Generate a small random study with a high proportion of edge cases.

All data is synthetic, including the corrupted log lines.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

from tests.support import make_log_lines, to_serial_date

# The first day has a daylight-saving gap, the second crosses midnight, and the last has a repeated hour.
DAY_STARTS = [
    datetime(2022, 3, 13, 1, 45),
    datetime(2022, 8, 3, 23, 40, 0, 123),
    datetime(2022, 8, 5, 9),
    datetime(2022, 8, 8, 9, 0, 17),
    datetime(2022, 11, 6, 0, 50),
]
GAPS_S = [
    0,
    0,
    1e-6,
    0.25,
    0.5,
    1,
    2,
    5,
    5.000001,
    20,
    39.999999,
    40,
    40.000001,
    60,
    60.5,
    120,
    300,
    600,
    600.5,
]
FISH = [640_000_000_100 + 7 * index for index in range(36)]
UNKNOWN_TAGS = [640_000_000_101, 640_000_000_134, 5, -3, 10**14 + 100]
TEST_TAG = 570_000_000_001
NOISE_LINES = [
    "",
    " \t",
    "0,0,0",
    "0,0,00",
    "Antenna again",
    "antenna",
    '3,"0064000000x100",44776.5',
    '123,"00640000000100",44776.5',
    '3,"00640000000100"',
    '３,"00640000000100",44776.5',
    '0,0,"Start Time = 02-30-22 07:00:00"',
    '0,0,"End Time = 08-03-22 24:00:00"',
    '0,0,"End Time = 08-03-22 10:00:60"',
    '0,0,"End Time = 8-03-22 10:00:00"',
    '0,0,"End Time = 08-03-22 10:00:00" x',
    '0,0,"Start Time = 12-31-99 23:59:59"',
    "é ß" * 50,
]
BAD_TIMES = [
    "",
    "4477",
    "44776.12345678901",
    "44776.5 ",
    '"Start Time = 08-03-22 07:00:00"',
    "44776,5",
    " 44776.5",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every study table, keyed by table name."""
    rng = Random(seed)
    periods = _generate_periods(rng)
    boundaries = sorted(
        {boundary for row in periods for boundary in row[3:5] if boundary}
    )
    trials = sorted({row[1] for row in periods if row[1]})
    return {
        "periods": periods,
        "detections": _generate_detections(rng, boundaries),
        "log_lines": _generate_log_lines(rng, boundaries),
        "subjects": _generate_subjects(rng),
        "roster": [
            (rng.choice([*FISH, 5, None]), rng.choice([*trials, 999, None]))
            for _ in range(500)
        ],
        "cameras": [
            (
                row[1],
                rng.choice(
                    [
                        None,
                        *[row[3] + timedelta(seconds=rng.choice([-30.5, 0, 100]))] * 5,
                    ]
                ),
            )
            for row in rng.choices([row for row in periods if row[3]], k=70)
        ],
        "antennas": [
            *(
                (antenna, 0.7 * antenna)
                for antenna in (1, 2, 3, 3, 5, 6, 7, 9, 10, 11, 12)
            ),
            *[(4, math.nan), (4, None), (7, 1.0), (None, 2.0)],
        ],
        "excluded_tags": [
            (TEST_TAG, "test"),
            (TEST_TAG, "test"),
            (FISH[1], None),
            (FISH[2], "phantom"),
            (77, "test"),
        ],
        "excluded_pairs": [
            (FISH[3], 500),
            (FISH[3], 500),
            (FISH[4], 212),
            (FISH[5], 0),
        ],
    }


def _generate_periods(rng: Random) -> list[tuple]:
    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.07 else value

    rows = []
    for day_index, (current_ts, configuration) in enumerate(
        zip(DAY_STARTS, (500, 212, 500, 0, 333), strict=True)
    ):
        trial_date, trial_start, end_offset = current_ts.date(), current_ts, timedelta()
        flows = [
            "SDB",
            rng.choice(["100", "150"]),
            "MDB",
            rng.choice(["100", "150", "150", "125"]),
            "EDB",
        ]
        for period_index, flow in enumerate(flows):
            is_trial = flow.isdigit()
            start = current_ts + timedelta(seconds=rng.choice([0, 0, 0, 3, 90]))
            current_ts = start + timedelta(
                seconds=rng.uniform(700, 1400) if is_trial else rng.choice([7, 45, 300])
            )
            trial_start = start if is_trial or period_index == 0 else trial_start
            attributes = [
                maybe_null(value)
                for value in (
                    trial_start,
                    flow,
                    rng.choice([configuration] * 9 + [212]),
                )
            ]
            attributes.append(
                rng.choice([None, math.nan, *(rng.uniform(5, 25) for _ in range(12))])
            )
            trial_fields = (10 * day_index + period_index + 10, maybe_null(trial_date))
            start_offset = end_offset
            end_offset = timedelta(seconds=200 * is_trial)
            rows += [
                ("full", *trial_fields, start, current_ts, *attributes),
                (
                    "two_hour",
                    *trial_fields,
                    start - start_offset,
                    current_ts - end_offset,
                    *attributes,
                ),
            ]

    start = datetime(2022, 9, 1, 20)
    hour = timedelta(hours=1)
    defaults = (start, "100", 500, 10.0)
    return [
        *rows,
        *rows[:3],
        ("full", 7, start.date(), start, start + 60 * hour, *defaults),
        ("full", 90, None, start + 100 * hour, start + 110 * hour, *defaults),
        ("full", 91, None, start + 101 * hour, start + 102 * hour, *defaults),
        ("full", 92, None, start + 105 * hour, start + 106 * hour, *defaults),
        ("full", 93, None, start + 110 * hour, start + 111 * hour, *defaults),
        ("full", 94, None, start, start, *defaults),
        ("full", 95, None, None, start, *defaults),
        ("full", 96, None, start, start + hour, *defaults),
        ("full", 96, None, start, start + 2 * hour, *defaults),
        ("full", None, None, start, start + hour, *defaults),
        (None, 97, None, start, start + hour, *defaults),
    ]


def _generate_tag_reads(
    rng: Random, tag: int, ts: datetime, n_steps: int
) -> list[tuple]:
    antenna, reads = rng.choice([1, 1, 1, 2, 5]), []
    for _ in range(n_steps):
        reads += [(tag, antenna, ts)] * rng.choice([1, 1, 1, 1, 2])
        ts += timedelta(seconds=rng.choice(GAPS_S))
        step = rng.choice([-11, -3, -2, -1, 0, 0, 1, 1, 2, 3, 11])
        antenna = min(max(antenna + step, 1), rng.choice([12, 12, 14]))
    return reads


def _generate_reads(
    rng: Random, boundaries: list[datetime], n_tracks: int
) -> list[tuple]:
    tags = [*FISH, *UNKNOWN_TAGS, *[TEST_TAG] * 3, *[FISH[0]] * 15]
    offsets_s = [-41, -5, -1e-6, 0, 0, 2, 5, 200]
    starts = (
        rng.choice(boundaries) + timedelta(seconds=rng.choice(offsets_s))
        for _ in range(n_tracks)
    )
    return [
        read
        for start in starts
        for read in _generate_tag_reads(
            rng, rng.choice(tags), start, rng.randint(1, 14)
        )
    ]


def _generate_detections(rng: Random, boundaries: list[datetime]) -> list[tuple]:
    reads = _generate_reads(rng, boundaries, 500)
    reads += _generate_tag_reads(rng, FISH[6], datetime(1969, 12, 31, 23, 58), 12)
    reads += [
        (FISH[0], rng.choice([1, 2, 12]), DAY_STARTS[2] + timedelta(minutes=9))
        for _ in range(300)
    ]
    rng.shuffle(reads)
    rows = [
        (
            *(None if rng.random() < 0.01 else field for field in read),
            f"R{rng.randint(1, 2)}_{read[2]:%y%m%d}A.txt",
        )
        for read in reads
    ]
    original = [row[:3] for row in rows if row[3] == "R1_220313A.txt"]
    rows += [(*read, "copy") for read in reversed(original)] + [
        (*read, "partial copy") for read in original[1:]
    ]
    rows += [(1, None, None, "R3_a"), (None, 1, None, "R3_b"), (None, 1, None, "R3_c")]
    # Sequence numbers span both zero and the 32-bit boundary.
    seqs = [
        *range(-len(rows) // 4, len(rows) // 4),
        *range(2**32 - len(rows) // 4, 2**32 + len(rows)),
    ]
    return [(seq, *row) for seq, row in zip(seqs, rows, strict=False)]


def _generate_log_lines(rng: Random, boundaries: list[datetime]) -> list[tuple]:
    def make_marker(kind: str, ts: datetime) -> str:
        return f'0,0,"{kind} Time = {ts + timedelta(seconds=rng.choice([-200, 0, 0, 200])):%m-%d-%y %H:%M:%S}"'

    reads = [
        read for read in _generate_reads(rng, boundaries, 300) if 0 <= read[0] < 10**14
    ]
    rows = make_log_lines("no reads", "0,0,0") + make_log_lines(
        "R9_é +%41#[1].txt", "", ""
    )
    rows += [
        row
        for name in ("_a", "../b:c", "d%2F.gz")
        for row in make_log_lines(name, "0,0,0", "?")
    ]
    for reader in (1, 2):
        pending = sorted(reads[reader - 1 :: 2], key=lambda read: read[2])
        files_per_day: dict[str, int] = {}
        while pending:
            batch_size = rng.choice([1, 3, 20, 40, 60])
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            lines = [make_marker("Start", batch[0][2])] * rng.choice(
                [0, 1, 1, 1, 2]
            ) + ["Antenna,Tag,Time"]
            for tag, antenna, ts in batch:
                lines += rng.choices(NOISE_LINES, k=rng.choice([0] * 20 + [1, 2, 9]))
                lines += [
                    f'{antenna},"{tag:014d}",{rng.choice(BAD_TIMES)}'
                ] * rng.choice([0] * 15 + [1, 9])
                padding = rng.choice(["{}", "{}", " {}\t"])
                lines += [
                    padding.format(
                        f'{antenna:0{rng.randint(1, 2)}d},"{tag:014d}",{to_serial_date(ts)}'
                    )
                ]
            lines[-1] = lines[-1].rstrip()[: rng.choice([None, -8, -10, -11, -12])]
            end = make_marker("End", batch[-1][2])
            lines += rng.choice(
                [
                    [],
                    ["0,0,0"],
                    [end],
                    [end],
                    [end, ""],
                    [end, make_marker("Start", batch[-1][2])],
                ]
            )
            day = f"{batch[0][2]:%y%m%d}"
            files_per_day[day] = files_per_day.get(day, 0) + 1
            rows += make_log_lines(
                f"R{reader}_{day}{'A' * files_per_day[day]}.txt", *lines
            )
    return rows


def _generate_subjects(rng: Random) -> list[tuple]:
    rows = [
        (
            tag,
            (
                "R"
                if tag == FISH[0]
                else rng.choice([*"RK" * 9, "X", "", " K", 'a,"b"\n', None])
            ),
            rng.choice(
                [
                    None,
                    math.nan,
                    0.0,
                    *(float(rng.randint(100, 220)) for _ in range(25)),
                ]
            ),
            rng.choice([None, 55.5, 80.0]),
            rng.choice([None, *(datetime(2022, 3, day) for day in range(1, 20))]),
        )
        for tag in FISH[:-2]
    ]
    return [
        *rows,
        *rows[:4],
        (FISH[8], "K", 1.0, 1.0, None),
        (None, "R", 1.0, 1.0, None),
        (-4, "R", 1.0, 1.0, None),
    ]
