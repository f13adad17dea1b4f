"""The study's exception rules for station-holding fish and attempts that cross a trial boundary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fishladder.config import Category, Mode, StudyConfig

KEPT = "kept"


def station_holding(config: StudyConfig) -> Column:
    """Return whether a fish detected again after a long gap was only resting behind a baffle.

    True if the configuration has resting places and the fish reappears near its previous antenna,
    at an antenna other than the entrance.
    """
    return (
        F.col("configuration").isin(*config.hold_configurations)
        & (F.abs("antenna_step") <= config.hold_max_step)
        & (F.col("antenna") != config.entry_antenna)
    )


def stitch_rule(config: StudyConfig) -> Column:
    """Combine all configured conditions under which a long gap does not split an attempt."""
    rule = station_holding(config) if config.station_holding else F.lit(False)
    return rule | F.expr(config.stitch_when) if config.stitch_when else rule


def classify_presence(
    first_flow: Column, last_flow: Column, config: StudyConfig
) -> Column:
    """Categorise a presence by its first and last flow; null if they match no transition in a study day."""

    def is_transition(from_flows: tuple[str, ...], to_flows: tuple[str, ...]) -> Column:
        return first_flow.isin(*from_flows) & last_flow.isin(*to_flows)

    start = config.start_buffers
    trial = config.trial_flows
    mid = config.mid_buffers
    end = config.end_buffers
    return (
        F.when(is_transition(start, start), Category.BEFORE_TRIALS)
        .when(first_flow.isin(*start), Category.EARLY_START)
        .when(is_transition(mid, mid), Category.WITHIN_MID_BUFFER)
        .when(is_transition(end, end), Category.AFTER_TRIALS)
        .when(first_flow == last_flow, Category.WITHIN_TRIAL)
        .when(is_transition(trial, mid), Category.INTO_MID_BUFFER)
        .when(is_transition(mid, trial), Category.OUT_OF_MID_BUFFER)
        .when(is_transition(trial, trial), Category.ACROSS_TRIALS)
        .when(is_transition(trial, end), Category.INTO_END_BUFFER)
    )


def classify_read_fate(mode: Mode, config: StudyConfig) -> Column:
    """Return the first drop reason that applies to a categorised read under ``mode``, or ``KEPT``."""
    if not config.categories:
        return F.lit(KEPT)
    category, flow = F.col("category"), F.col("flow")
    reason = (
        F.when(F.col("configuration_changed"), "configuration_changed")
        .when(F.col("excluded_pair"), "excluded_pair")
        .when(
            category.isNull() | ~category.isin(*config.categories_of(mode)), "category"
        )
    )
    if mode.trim_overrun:
        in_second_trial = (category == Category.ACROSS_TRIALS) & (
            flow == F.col("last_flow")
        )
        reason = reason.when(
            flow.isin(*config.mid_buffers, *config.end_buffers), "buffer"
        )
        reason = reason.when(in_second_trial, "second_trial")
    return reason.otherwise(KEPT)
