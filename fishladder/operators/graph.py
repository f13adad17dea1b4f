"""Connected components by randomised contraction.

In each iteration, every node is mapped to the node with the smallest hash among itself and its neighbours.
The graph shrinks by a constant factor on average, so even a long chain takes a logarithmic number of iterations
(Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). The first iteration
prefers the highest-degree neighbour, which contracts a star subgraph in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishladder.operators.skew import lookup
from fishladder.scratch import Workspace, spool


def symmetrize_edges(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each distinct edge in both directions, as ``node`` and ``neighbour``."""
    edges = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
        for a, b in ((src, dst), (dst, src))
    ]
    return links.select(F.inline(F.array(*edges))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node to its ``component``, identified by one of the component's members.

    ``links`` is a materialised edge list with ``node`` and ``neighbour`` columns.
    """
    links = links.select("node", "neighbour")
    components = links.toDF("node", "component").limit(0)
    with Workspace(links.sparkSession, "components") as workspace:
        merges: list[DataFrame] = []
        while not links.isEmpty():
            candidates = _candidate_targets(links, seed=len(merges))
            if not merges:
                degrees = workspace.spool(candidates.groupBy("target").count())
                candidates = lookup(candidates, degrees, ["target"], ["other"])
                candidates = candidates.withColumn(
                    "draw", F.struct(-F.col("count"), "draw")
                )
            merges.append(workspace.spool(_choose_targets(candidates)))
            links = workspace.spool(_contract(links, merges[-1]))

        # Later iterations have fewer nodes, so resolve the targets in reverse order.
        for merge in reversed(merges):
            resolved = lookup(
                merge,
                components.toDF("target", "component"),
                ["target"],
                ["node"],
                "left",
            )
            resolved = resolved.select(
                "node", F.coalesce("component", "target").alias("component")
            )
            components = (
                spool(resolved, "components")
                if merge is merges[0]
                else workspace.spool(resolved)
            )
    return components


def _candidate_targets(links: DataFrame, seed: int) -> DataFrame:
    """Return each edge endpoint as a ``target``, with its seeded hash (``draw``) and the ``other`` endpoint."""
    endpoints = F.explode(
        F.array(F.array("node", "neighbour"), F.array("neighbour", "node"))
    ).alias("ends")
    candidates = links.select(endpoints).select(
        F.col("ends")[0].alias("target"), F.col("ends")[1].alias("other")
    )
    return candidates.withColumn("draw", F.xxhash64(F.lit(seed), "target"))


def _choose_targets(candidates: DataFrame) -> DataFrame:
    node_candidates = candidates.withColumn(
        "node", F.explode(F.array("target", "other"))
    )
    return node_candidates.groupBy("node").agg(
        F.min_by("target", "draw").alias("target")
    )


def _contract(links: DataFrame, merge: DataFrame) -> DataFrame:
    relabelled = lookup(links, merge, ["node"], ["neighbour"])
    relabelled = lookup(
        relabelled, merge.toDF("neighbour", "neighbour_target"), ["neighbour"], ["node"]
    )
    without_self_loops = relabelled.where(F.col("target") != F.col("neighbour_target"))
    return without_self_loops.select(
        F.col("target").alias("node"), F.col("neighbour_target").alias("neighbour")
    )
