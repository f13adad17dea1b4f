"""Test conversation repair against an exhaustive search. All chat messages are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from fishladder.llm import auction, conversation_repair
from fishladder.llm.auction import END, NOBODY, STATES, EditCosts, Lattice
from fishladder.llm.conversation_repair import (
    apply_repairs,
    plan_repairs,
    summarize_repairs,
)
from fishladder.scratch import Workspace, create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.llm.plain_repair import reference_repair
from tests.support import rows_of

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
ZERO_EXIT_COSTS = [0] * len(STATES)


def solved(pattern: str, costs: EditCosts = EditCosts()) -> tuple[int, str]:
    arcs, _ = Lattice(pattern + END, ZERO_EXIT_COSTS, costs).edits_from(NOBODY)
    return sum(arc.cost for arc in arcs), "".join(arc.edit[0].upper() for arc in arcs)


def brute_force_repair(pattern: str, costs: EditCosts) -> tuple[int, str]:
    insertions = [
        (costs.insert * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua")
    ]
    choices = [insertions]
    for symbol in pattern:
        penalty = costs.truncated * symbol.isupper()
        keep_or_rerole = [
            (penalty, "K", symbol.lower()),
            *((costs.rerole + penalty, "R", role) for role in "ua"),
        ]
        choices += [
            [(costs.delete, "D", ""), *(keep_or_rerole if symbol != "-" else [])],
            insertions,
        ]
    scripts = (tuple(zip(*script, strict=True)) for script in product(*choices))
    is_valid = re.compile("(s?(ua)+)?").fullmatch
    return min(
        (sum(edit_costs), "".join(edits))
        for edit_costs, edits, roles in scripts
        if is_valid("".join(roles))
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=4, insert=1, truncated=2)]
)
def test_auction_finds_lexicographically_first_min_cost_script(costs):
    rng = random.Random(0)
    patterns = [
        "".join(symbols)
        for length in range(3)
        for symbols in product("suaxSUA-", repeat=length)
    ]
    for pattern in patterns + [
        "".join(rng.choices("suuaaxUA-", k=3)) for _ in range(25)
    ]:
        assert solved(pattern, costs) == brute_force_repair(pattern, costs), pattern


def test_converged_prices_are_a_feasible_dual_solution():
    pattern = "".join(random.Random(1).choices("suuaaxUA-", k=200)) + END
    lattice = Lattice(pattern, ZERO_EXIT_COSTS, EditCosts())
    arcs, _ = lattice.edits_from(NOBODY)
    prices = lattice.prices
    assert all(
        prices[node] <= arc.cost + prices[node + arc.hop]
        for node, out_arcs in enumerate(lattice.arcs)
        for arc in out_arcs
    )
    assert prices[NOBODY] == sum(arc.cost for arc in arcs)


def test_edits_are_independent_of_origin_spacing(monkeypatch):
    patterns = [
        "".join(random.Random(seed).choices("suuaaxUA-", k=60)) for seed in range(20)
    ]
    expected = list(map(solved, patterns))
    monkeypatch.setattr(auction, "ORIGIN_SPACING", 1000)
    assert list(map(solved, patterns)) == expected


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="free"):
        EditCosts(insert=0)


def generate_messages() -> list[tuple]:
    rng = random.Random(2)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    texts = [None, "", " \t\n", "So.", "So", "Why? \n", " ", "𝔘 é!", "z" * 70_000 + "."]
    rows = []
    for conv_id, n_turns in [
        (None, 5),
        (0, 150),
        *((conv_id, rng.randint(1, 12)) for conv_id in range(1, 80)),
    ]:
        for turn in range(n_turns):
            text = rng.choice(texts) if rng.random() < 0.3 else f"Point {turn}."
            row = (
                conv_id,
                rng.choice([turn] * 8 + [None, 2 * turn]),
                rng.choice(roles),
                text,
            )
            rows += [row] * rng.choice([1] * 9 + [2])
    return rows + [(99, 1, "user", "Again.")] * 20


@pytest.mark.parametrize(
    ("block_size", "costs"),
    [
        (256, EditCosts()),
        (3, EditCosts()),
        (2, EditCosts(rerole=3, delete=4, insert=1)),
    ],
)
def test_repairs_match_reference_for_any_block_size(spark, block_size, costs):
    rows = generate_messages()
    expected = {
        conv_id: reference_repair([row[1:] for row in rows if row[0] == conv_id], costs)
        for conv_id in {row[0] for row in rows}
    }
    messages = with_conflicting_columns(
        create_small_df(spark, rows, MESSAGE_SCHEMA),
        "block",
        "conversation",
        "pattern",
        "place",
        "edit",
    )
    with Workspace(spark, "test") as workspace:
        edits = workspace.spool(
            plan_repairs(messages.repartition(5), costs, block_size)
        )
        edit_rows = rows_of(edits, "conv_id", "step", "edit")
        summaries = rows_of(summarize_repairs(edits))
        repaired = rows_of(apply_repairs(edits), "conv_id", "turn", "role", "text")

    assert {conv_id: tuple(counts) for conv_id, *counts in summaries} == {
        key: result[0] for key, result in expected.items()
    }
    for conv_id, (_, expected_script, expected_messages) in expected.items():
        assert (
            "".join(
                edit[0].upper()
                for edit_conv_id, _, edit in edit_rows
                if edit_conv_id == conv_id
            )
            == expected_script
        )
        assert [row[1:] for row in repaired if row[0] == conv_id] == [
            (turn, *message) for turn, message in enumerate(expected_messages)
        ]


def test_repairs_match_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        *[(1, "user", "Hi!")] * 2,
        (4, "user", "Hello."),
        (5, "user", "And"),
    ]
    edits = plan_repairs(
        create_small_df(spark, [(7, *turn) for turn in turns], MESSAGE_SCHEMA)
    )
    assert [
        row[1:]
        for row in rows_of(
            edits, "step", "edit", "cost", "new_role", "fault", "illegal"
        )
    ] == [
        ("keep", 0, "system", None, False),
        ("keep", 0, "user", None, False),
        ("delete", 2, None, "duplicate", True),
        ("rerole", 1, "assistant", None, True),
        ("delete", 2, None, "truncated", True),
    ]
    assert rows_of(summarize_repairs(edits)) == [(7, 2, 0, 1, 1, 3, 5)]


def test_identical_rows_do_not_skew_blocks(spark):
    messages = spark.range(5000).selectExpr(
        "1 AS conversation", "0 AS turn", "'user' AS role", "'Again.' AS text"
    )
    with Workspace(spark, "test") as workspace:
        block_sizes = (
            conversation_repair._split_into_blocks(messages, 100, workspace)
            .groupBy("block")
            .agg(F.count("*"), F.count_if("seen_before"))
        )
        assert rows_of(block_sizes) == [
            (block, 100, 100 if block else 0) for block in range(50)
        ]


def test_empty_input_produces_no_edits(spark):
    edits = plan_repairs(create_small_df(spark, [], MESSAGE_SCHEMA))
    assert (
        rows_of(edits)
        == rows_of(apply_repairs(edits))
        == rows_of(summarize_repairs(edits))
        == []
    )
