"""Test blockwise rule matching against a regular expression applied to each full sequence."""

from __future__ import annotations

import random
import re
from datetime import timedelta
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fishladder.config import SEQUENCE_RULES
from fishladder.functions.automata import Matcher
from fishladder.operators import blocks
from fishladder.plans.movement import sequence_rule_matches
from tests.support import at_time, make_detections, rows_of, make_reads, write_study

RULES = st.recursive(
    st.sampled_from(["P", "U", "D", ".", "[PU]", "[^U]", "()"]),
    lambda rules: st.one_of(
        st.builds("{}{}".format, rules, rules),
        st.builds("{}|{}".format, rules, rules),
        st.builds(
            "({}){}".format,
            rules,
            st.sampled_from(["", "*", "+", "?", "{2}", "{0,2}", "{2,}", "{0}"]),
        ),
    ),
    max_leaves=5,
)


def find_longest_matches(rule: str, sequence: str) -> list[tuple[int, int]]:
    pattern, spans, start = re.compile(rule), [], 0
    while start < len(sequence):
        stop = next(
            (
                stop
                for stop in range(len(sequence), start, -1)
                if pattern.fullmatch(sequence, start, stop)
            ),
            None,
        )
        spans += [(start, stop)] if stop else []
        start = stop or start + 1
    return spans


@settings(deadline=None, max_examples=500, derandomize=True)
@given(RULES, st.text("PUD", max_size=9))
def test_matcher_finds_leftmost_longest_matches(rule, word):
    assert [
        fragment[:2] for fragment in Matcher(rule, "PUD").match(word)[0]
    ] == find_longest_matches(rule, word)


@pytest.mark.parametrize(
    "rule", ["(U", "U)", "*U", "U+?", "X", "^U", "[", "U{3,2}", "(|+)", ".*U.{20}"]
)
def test_matcher_raises_on_malformed_rules_and_state_explosion(rule):
    with pytest.raises(ValueError, match="rule"):
        Matcher(rule, "PUD")


@pytest.mark.parametrize("block_size", [2, 100_000])
def test_matches_are_independent_of_block_boundaries(
    spark, tmp_path, monkeypatch, block_size
):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", block_size)
    rules = SEQUENCE_RULES | {
        "longest": "U|UD|UDU",
        "far ahead": "U[UD]*P|D",
        "pairs": "..",
        "may be empty": "P*",
    }
    rng = random.Random(8)
    tracks = [
        [
            (rng.choice([0, 1, 3, 40]), rng.randint(1, 3))
            for _ in range(rng.randint(1, 25))
        ]
        for _ in range(30)
    ]
    tracks += [[(1, 1), (1, 2)] * 150, [*[(1, 1), (1, 2)] * 150, (9, 2)]]
    runs, ts, seq_ids = [], at_time("09:00"), iter(range(10**6))
    for i, track in enumerate(tracks):
        ts += timedelta(seconds=41)
        runs.append(
            [
                (next(seq_ids), i % 3, antenna, ts := ts + timedelta(seconds=gap), "R1")
                for gap, antenna in track
            ]
        )

    expected = []
    for i, reads in enumerate(runs):
        tokens = [
            (symbol, prev, curr)
            for prev, curr in pairwise(reads)
            for symbol in "P" * ((curr[3] - prev[3]).seconds >= 3)
            + "U" * (curr[2] > prev[2])
            + "D" * (curr[2] < prev[2])
        ]
        sequence = "".join(symbol for symbol, *_ in tokens)
        for name, rule in rules.items():
            for match_no, (start, stop) in enumerate(
                find_longest_matches(rule, sequence), start=1
            ):
                first = tokens[start][1]
                last = tokens[stop - 1][2]
                run_key = (i % 3, i // 3 + 1)
                expected.append(
                    (
                        name,
                        *run_key,
                        match_no,
                        stop - start,
                        first[0],
                        last[0],
                        first[3],
                        last[3],
                    )
                )
    study_dir = write_study(
        tmp_path, detections=[read for reads in runs for read in reads]
    )
    assert rows_of(
        sequence_rule_matches(spark, study_dir, rules=rules, pause_s=3)
    ) == sorted(expected)


def test_custom_rules_are_loaded_from_study_config(spark, tmp_path):
    study_dir = write_study(
        tmp_path,
        detections=make_detections(
            make_reads(1, "09:00:00@1 09:00:01@2 09:00:02@3 09:00:04@3")
        ),
    )
    (tmp_path / "study.toml").write_text(
        'pause_s = 2\n[sequence_rules]\nsprint_and_rest = "U{2,}P"'
    )
    assert rows_of(sequence_rule_matches(spark, study_dir)) == [
        ("sprint_and_rest", 1, 1, 1, 3, 1, 4, at_time("09:00:00"), at_time("09:00:04"))
    ]
