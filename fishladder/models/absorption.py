"""Absorption probabilities for arbitrarily large Markov chains, computed by state elimination.

Eliminating a state redirects its incoming transitions through its outgoing ones, which preserves absorption
probabilities (Grassmann, Taksar and Heyman, 1985). Self-loops are dropped and the remaining weights renormalised.
The algorithm is subtraction-free, so zero probabilities are exact and path length does not matter.

In each pass, Spark eliminates an independent set: the states with a lower degree than all their neighbours.
Once few states remain, they are solved on the driver and the results are back-substituted through the passes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishladder.operators.skew import lookup
from fishladder.scratch import Workspace, collect_bounded, create_small_df

# The two absorbing states. All other states have non-negative ids.
GOAL, LOST = -1, -2
# Maximum number of states to solve on the driver, which limits the transitions to about 250,000.
MAX_LOCAL_STATES = 500


def absorption_probabilities(
    transitions: DataFrame,
    workspace: Workspace,
    max_local_states: int = MAX_LOCAL_STATES,
) -> DataFrame:
    """Return each ``state`` with its probability (``chance``) of absorption at ``GOAL``.

    Args:
        transitions: ``state``, ``successor`` and a positive ``weight``, such as a count. Every state must
            have a path to an absorbing state.
        max_local_states: Threshold for solving on the driver. Does not affect the result.
    """
    transitions = _normalize_transitions(transitions, workspace)
    passes = []
    while transitions.select("state").distinct().count() > max(max_local_states, 0):
        selected_states = workspace.spool(
            _select_min_degree_states(transitions, seed=len(passes))
        )
        flagged = lookup(
            transitions,
            selected_states.withColumn("is_chosen", F.lit(True)),
            ["state"],
            ["successor"],
            "left",
        )
        passes.append(workspace.spool(flagged.where("is_chosen").drop("is_chosen")))
        transitions = _normalize_transitions(
            _eliminate_states(flagged.where(F.isnull("is_chosen")), passes[-1]),
            workspace,
        )

    probabilities = _solve_locally(transitions, max_local_states)
    for outgoing in reversed(passes):
        joined = lookup(
            outgoing,
            probabilities.toDF("successor", "chance"),
            ["successor"],
            ["state"],
        )
        weighted_mean = F.sum(F.col("weight") * F.col("chance")) / F.sum("weight")
        probabilities = workspace.spool(
            probabilities.union(joined.groupBy("state").agg(weighted_mean)).hint(
                "rebalance"
            )
        )
    return probabilities.where(F.col("state") >= 0)


def _normalize_transitions(transitions: DataFrame, workspace: Workspace) -> DataFrame:
    """Drop self-loops, merge duplicate transitions and normalise each state's outgoing weights to sum to 1."""
    weight = F.sum("weight").alias("weight")
    merged = workspace.spool(
        transitions.where("state != successor")
        .groupBy("state", "successor")
        .agg(weight)
    )
    totals = merged.groupBy("state").agg(weight.alias("total"))
    with_totals = lookup(merged, totals, ["state"], ["successor"])
    return with_totals.select(
        "state", "successor", (F.col("weight") / F.col("total")).alias("weight")
    )


def _select_min_degree_states(transitions: DataFrame, seed: int) -> DataFrame:
    """Select states with a lower degree than all neighbours. Ties are broken by hash so long chains shrink evenly."""

    def make_pair(state_col: str, other_col: str) -> Column:
        return F.struct(
            F.col(state_col).alias("state"), F.col(other_col).alias("other")
        )

    adjacency = F.array(
        make_pair("state", "successor"),
        make_pair("successor", "state"),
        make_pair("state", "state"),
    )
    pairs = transitions.select(F.inline(adjacency)).where("state >= 0 AND other >= 0")
    with_degrees = lookup(pairs, pairs.groupBy("other").count(), ["other"], ["state"])
    min_degree_state = F.min(
        F.struct("count", F.xxhash64(F.lit(seed), "other"), "other")
    )["other"]
    return (
        with_degrees.groupBy("state")
        .agg(min_degree_state.alias("least"))
        .where("least = state")
        .select("state")
    )


def _eliminate_states(transitions: DataFrame, outgoing: DataFrame) -> DataFrame:
    next_hops = outgoing.selectExpr(
        "state AS successor", "successor AS beyond", "weight AS share"
    )
    return lookup(transitions, next_hops, ["successor"], ["state"], "left").selectExpr(
        "state",
        "coalesce(beyond, successor) AS successor",
        "weight * coalesce(share, 1) AS weight",
    )


def _solve_locally(transitions: DataFrame, max_states: int) -> DataFrame:
    """Solve a small chain on the driver by dense state elimination. The result includes both absorbing states."""
    rows = collect_bounded(transitions, (max_states + 2) ** 2, "moves")
    states = [LOST, GOAL, *sorted({row.state for row in rows})]
    state_to_index = {state: index for index, state in enumerate(states)}
    matrix = np.zeros((len(states), len(states)))
    for state, successor, weight in rows:
        matrix[state_to_index[state], state_to_index[successor]] = weight
    for pivot in reversed(range(2, len(states))):
        matrix[:pivot, :pivot] += np.outer(
            matrix[:pivot, pivot], matrix[pivot, :pivot] / matrix[pivot, :pivot].sum()
        )
    probabilities = [0.0, 1.0]
    for i in range(2, len(states)):
        probabilities.append(float(np.average(probabilities, weights=matrix[i, :i])))
    return create_small_df(
        transitions.sparkSession,
        list(zip(states, probabilities, strict=True)),
        "state bigint, chance double",
    )
