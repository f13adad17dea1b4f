"""Prefix filtering: find all candidate matches for a text using its rarest shingles.

Shingles are sorted in one global order, rarest first. The overlap of two texts is bounded by the weight of each
text's suffix, starting at their first common shingle. For a weighted Jaccard similarity of t, that suffix must be
at least a fraction t of each text, and 2t / (1 + t) of the shorter one (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", 2008). Shingles that satisfy the first bound form a text's *prefix*,
and those that satisfy the second form its *short prefix* (``is_early``). Texts are therefore joined only on shingles
that are in both prefixes and at least one short prefix, so boilerplate shared by thousands of texts generates no
candidate pairs unless the texts contain little else.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fishladder.operators.blocks import running_frame
from fishladder.operators.skew import broadcast_if_small, lookup, salted_join
from fishladder.scratch import Workspace

_INDEX_KEY = ["shingle", "is_early"]


class PrefixSearchResult(NamedTuple):
    """Result of :func:`search_by_prefix`.

    Attributes:
        served: Each query ``node`` that was searched within its budget.
        pairs: Those nodes paired with every candidate ``partner``. Each pair appears once, smaller id first.
    """

    served: DataFrame
    pairs: DataFrame


def search_by_prefix(
    shingles: DataFrame, queries: DataFrame, threshold: float, workspace: Workspace
) -> PrefixSearchResult:
    """Find all candidate pairs for queries whose join cost is within budget. The caller must handle the rest.

    Args:
        shingles: A materialized table with one row per text and distinct ``shingle``, holding the text's
            ``node`` and total ``weight``, and the shingle's occurrence count ``n``.
        queries: Each ``node`` to search for and its ``budget``, the maximum number of join rows it may produce.
    """
    index = workspace.spool(_build_prefix_index(shingles, threshold, workspace))
    key_counts = workspace.spool(index.groupBy(*_INDEX_KEY).count())
    probe_flags = F.when(F.col("is_early"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    probes = index.join(broadcast_if_small(queries), "node").withColumn(
        "is_early", F.explode(probe_flags)
    )
    costs = (
        lookup(probes, key_counts, _INDEX_KEY, ["node"])
        .groupBy("node", "budget")
        .agg(F.sum("count").alias("cost"))
    )
    over_budget = costs.where(F.col("cost") > F.col("budget"))
    within_budget = workspace.spool(
        queries.select("node").join(over_budget, "node", "left_anti")
    )

    selected_probes = probes.join(broadcast_if_small(within_budget), "node").selectExpr(
        *_INDEX_KEY, "node AS seeker", "weight AS seeker_weight", "rest AS seeker_rest"
    )
    max_overlap = F.least("rest", "seeker_rest")
    can_match = (
        max_overlap / (F.col("weight") + F.col("seeker_weight") - max_overlap)
        >= threshold
    )
    joined = salted_join(index, selected_probes, _INDEX_KEY, ["node"]).where(
        (F.col("node") != F.col("seeker")) & can_match
    )
    pairs = joined.select(
        F.least("node", "seeker").alias("node"),
        F.greatest("node", "seeker").alias("partner"),
    )
    return PrefixSearchResult(within_budget, pairs.distinct())


def _build_prefix_index(
    shingles: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Index the prefix shingles that occur in more than one text, each with its inclusive suffix weight (``rest``)."""
    shared = workspace.spool(
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("n_texts"))
        .where("n_texts > 1")
    )
    suffix_window = running_frame(
        Window.partitionBy("node").orderBy(F.desc("n_texts"), "shingle")
    )
    suffix, total = F.col("rest"), F.col("weight")
    return (
        lookup(shingles, shared, ["shingle"], ["node"])
        .withColumn("rest", F.sum("n").over(suffix_window))
        .where(suffix / total >= threshold)
        .select(
            "node",
            "weight",
            "shingle",
            "rest",
            (suffix / (2 * total - suffix) >= threshold).alias("is_early"),
        )
    )
