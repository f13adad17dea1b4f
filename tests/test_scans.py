"""Test the tree-based exclusive prefix scan over blocks against a sequential loop."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fishladder.operators import scans
from fishladder.scratch import Workspace, create_small_df
from tests.support import rows_of


@pytest.mark.parametrize("backwards", [False, True])
def test_exclusive_scan_composes_transitions_of_preceding_blocks(
    spark, monkeypatch, backwards
):
    monkeypatch.setattr(scans, "FAN_IN", 5)
    rng = random.Random(1)
    block_ids = {
        "long": sorted(rng.sample(range(-40, 60), 70)),
        "apart": [-40, 59],
        "single": [7],
    }
    blocks = [
        (name, block_id, rng.sample(range(5), 5))
        for name in block_ids
        for block_id in block_ids[name]
    ]

    expected, carry_by_name = [], {}
    for name, block_id, transitions in sorted(blocks, reverse=backwards):
        expected.append((name, block_id, carry_by_name.get(name)))
        carry_by_name[name] = [
            transitions[state] for state in carry_by_name.get(name, range(5))
        ]

    df = create_small_df(spark, blocks, "name string, block long, moves array<int>")
    with Workspace(spark, "test") as workspace:
        result_df = scans.with_exclusive_scan(
            df, ["name"], F.col("moves"), scans.followed_by, workspace, backwards
        )
        assert result_df.columns == [*df.columns, "carry"]
        assert rows_of(result_df, "name", "block", "carry") == sorted(expected)


def test_exclusive_scan_of_empty_input_is_empty(spark):
    with Workspace(spark, "test") as workspace:
        assert scans.with_exclusive_scan(
            create_small_df(spark, [], "block long"),
            [],
            F.col("block"),
            F.greatest,
            workspace,
        ).isEmpty()
