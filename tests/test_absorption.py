"""Test absorption probabilities from state elimination against dense and closed-form solutions."""

from __future__ import annotations

import numpy as np
import pytest

from fishladder.models.absorption import GOAL, LOST, absorption_probabilities
from fishladder.plans.models import passage_chances
from fishladder.scratch import Workspace, create_small_df
from tests.support import assert_same_rows, run_checks_concurrently, rows_of

N_STATES, LADDER = 120, 900


def generate_edge_case_transitions() -> list[tuple]:
    """Generate random and duplicate transitions, a hub, a near-absorbing state and three states that cannot reach the goal."""
    rng = np.random.default_rng(3)
    transitions = [
        (0, 1, 5),
        (1, 2, 1),
        (2, 0, 10**6),
        (2, LOST, 1),
        (3, 3, 10**6),
        (4, GOAL, 2),
        (4, GOAL, 2),
    ]
    for state in range(3, N_STATES):
        absorbing_state = rng.choice([GOAL, LOST])
        successor = rng.integers(N_STATES)
        weight = rng.integers(1, 50)
        transitions += [
            (state, int(absorbing_state), 1),
            (state, int(successor), int(weight)),
            (state, 5, 3),
            (5, state, 1),
        ]
    return transitions


def make_symmetric_walk() -> list[tuple]:
    """Build a symmetric random walk that takes hundreds of thousands of steps to reach either absorbing state."""
    states = [LOST, *range(LADDER), GOAL]
    return [
        (state, states[state + 1 + step], 1)
        for state in range(LADDER)
        for step in (-1, 1)
    ]


@pytest.fixture(scope="module")
def results(spark, awkward_study):
    def solve(transitions, local_states):
        with Workspace(spark, "chain") as workspace:
            transitions_df = create_small_df(
                spark, transitions, "state bigint, successor bigint, weight bigint"
            )
            return rows_of(
                absorption_probabilities(transitions_df, workspace, local_states)
            )

    def solve_study_local_and_distributed():
        local_rows = rows_of(passage_chances(spark, awkward_study))
        n_states = sum(antenna != 12 for antenna, *_ in local_rows)
        return local_rows, rows_of(
            passage_chances(spark, awkward_study, local_states=n_states - 1)
        )

    return run_checks_concurrently(
        {
            "local": lambda: solve(generate_edge_case_transitions(), N_STATES),
            "in passes": lambda: solve(generate_edge_case_transitions(), 40),
            "ladder": lambda: solve(make_symmetric_walk(), 500),
            "study": solve_study_local_and_distributed,
            "only passes": lambda: solve(
                [(0, 1, 1), (1, 0, 4), (1, GOAL, 1), (1, LOST, 3)], 0
            ),
            "empty": lambda: solve([], 0),
        }
    )


@pytest.mark.parametrize("name", ["local", "in passes"])
def test_probabilities_match_dense_solution(results, name):
    weights = np.zeros((N_STATES, N_STATES + 2))
    for state, successor, weight in generate_edge_case_transitions():
        weights[state, successor] += weight
    expected = np.linalg.solve(
        np.diag(weights.sum(axis=1)) - weights[:, :N_STATES], weights[:, GOAL]
    )
    states, probabilities = zip(*results[name].result(), strict=True)
    assert states == tuple(range(N_STATES)) and probabilities[:3] == (0, 0, 0)
    assert probabilities == pytest.approx(expected, abs=1e-9)


def test_symmetric_walk_matches_closed_form(results):
    assert_same_rows(
        results["ladder"].result(),
        [(state, (state + 1) / (LADDER + 1)) for state in range(LADDER)],
    )


def test_study_above_local_state_limit_matches_local_solution(results):
    assert_same_rows(*results["study"].result())


def test_supports_zero_local_states(results):
    assert_same_rows(results["only passes"].result(), [(0, 0.25), (1, 0.25)])
    assert results["empty"].result() == []
