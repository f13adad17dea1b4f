"""Model a fish's path through the flume as a Markov chain over antennas and directions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishladder.models.absorption import (
    GOAL,
    MAX_LOCAL_STATES,
    LOST,
    absorption_probabilities,
)
from fishladder.operators.tracks import label_direction
from fishladder.scratch import Workspace, spool


def count_transitions(visits: DataFrame) -> DataFrame:
    """Count transitions from each ``state`` to each ``successor``. A null successor marks the end of the run.

    Each visit is keyed by both its own number and the previous one, so consecutive visits are
    paired by a group-by and no run has to be sorted.
    """
    is_current = F.col("back") == 0
    antenna = F.col("antenna")
    next_antenna = F.col("next_antenna")
    came_up = F.when(F.col("visit") > 1, F.col("direction") == "up")

    def build_state(antenna_col: Column, is_upward: Column) -> Column:
        return F.struct(
            antenna_col.alias("antenna"), label_direction(is_upward).alias("direction")
        )

    return (
        visits.withColumn("back", F.explode(F.lit([0, 1])))
        .where(F.col("visit") > F.col("back"))
        .groupBy("tag", "run", F.col("visit") - F.col("back"))
        .agg(
            F.max(F.when(is_current, antenna)).alias("antenna"),
            F.max(F.when(is_current, came_up)).alias("came_up"),
            F.max(F.when(~is_current, antenna)).alias("next_antenna"),
        )
        .groupBy("antenna", "came_up", "next_antenna")
        .count()
        .select(
            build_state(antenna, F.col("came_up")).alias("state"),
            F.when(
                next_antenna.isNotNull(),
                build_state(next_antenna, next_antenna > antenna),
            ).alias("successor"),
            "count",
        )
    )


def passage_probabilities(
    visits: DataFrame, top_antenna: int, local_states: int = MAX_LOCAL_STATES
) -> DataFrame:
    """Return the probability of reaching the top before the run ends, by antenna and direction of arrival.

    Supports any number of antennas, including corrupt IDs. Spark reduces the chain to ``local_states`` states.
    """
    state = F.col("state")
    successor = F.col("successor")

    def encode_state(state_col: Column) -> Column:
        direction_code = (
            F.when(state_col.direction == "up", 1)
            .when(state_col.direction == "down", 2)
            .otherwise(0)
        )
        state_id = 3 * (state_col.antenna.cast("long") + 2**31) + direction_code
        return (
            F.when(state_col.isNull(), LOST)
            .when(state_col.antenna == top_antenna, GOAL)
            .otherwise(state_id)
        )

    with Workspace(visits.sparkSession, "chain") as workspace:
        transitions_df = workspace.spool(count_transitions(visits))
        encoded_df = transitions_df.select(
            encode_state(state), encode_state(successor), "count"
        ).toDF("state", "successor", "weight")
        probs_df = absorption_probabilities(
            encoded_df.where(state != GOAL), workspace, local_states
        ).toDF("number", "chance")
        states_df = (
            transitions_df.groupBy("state")
            .agg(F.sum("count").alias("n_visits"))
            .withColumn("number", encode_state(state))
        )
        top_prob = (
            F.when(F.col("number") == GOAL, 1.0)
            .otherwise(F.col("chance"))
            .alias("top_chance")
        )
        result_df = spool(
            states_df.join(probs_df, "number", "left").select(
                "state.*", "n_visits", top_prob
            ),
            "chances",
        )
    return result_df.orderBy("antenna", "direction")
