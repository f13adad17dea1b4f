"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Vectors are quantized to integers, so scores and ties are exact. Both searches, first for positives and then
for negatives, cover every row and are pruned with the bounds from :mod:`fishladder.llm.angular_index`.

Anchors and index rows are hash-partitioned into blocks, regardless of label. A task holds one block of each
and emits only the top-k rows per anchor, so neither side is ever broadcast or collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fishladder.functions.numbers import floor_to, int_div
from fishladder.llm.angular_index import (
    IndexBlock,
    as_matrix,
    choose_references,
    norms_and_angles,
    quantize,
)
from fishladder.llm.batches import to_struct_array
from fishladder.llm.documents import digest
from fishladder.scratch import Workspace, spool

# Approximate number of vector components per block (8 or 16 MB).
COMPONENTS_PER_BLOCK = 1 << 21
# Minimum block size when splitting rows into more blocks to use idle cores.
MIN_ROWS_PER_BLOCK = 1024
# Above this many block pairs, tasks process several pairs sequentially.
MAX_TASKS = 50_000

_FULL_SCORE_RANGE = [-(2**63), 2**63 - 1]
_SEARCH_RESULT_SCHEMA = (
    "key struct<high: long, low: long>, window long, vec_id long, score long"
)


@dataclass(frozen=True)
class EmbeddingIndex:
    """A materialized table of valid embeddings with their norms and angles. Build it with :func:`build_index`."""

    rows: DataFrame
    n_rows: int
    width: int


def build_index(
    embeddings: DataFrame,
    scale: int = 256,
    n_references: int = 16,
    sample_size: int = 4096,
) -> EmbeddingIndex:
    """Index every valid row of ``vec_id``, ``embedding`` and ``label``, quantizing components as ``floor(scale * x)``.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are
    deduplicated after quantization. Shorter vectors, including empty ones, are zero-padded. Other columns
    are ignored, and empty input yields an empty index. A vector whose scores could overflow is rejected.

    Args:
        n_references: Number of reference directions. More give tighter bounds at a higher compute cost.
        sample_size: Number of rows used to fit the directions, which affect performance but never results.
    """

    @F.arrow_udf("binary")
    def quantize_batch(batch: pa.Array) -> pa.Array:
        return quantize(batch, scale)

    non_null = embeddings.where(
        F.isnotnull("vec_id") & F.isnotnull("label") & F.isnotnull("embedding")
    )
    vectors = non_null.select(
        F.col("vec_id").cast("long"),
        "label",
        quantize_batch("embedding").alias("vector"),
        F.size("embedding").alias("width"),
    )
    with Workspace(embeddings.sparkSession, "embeddings") as workspace:
        valid_vectors = workspace.spool(vectors).where(F.isnotnull("vector"))
        dim = max(valid_vectors.agg(F.max("width")).first()[0] or 0, 1)
        sample = (
            valid_vectors.orderBy(F.xxhash64("vec_id", "vector"))
            .limit(sample_size)
            .toArrow()["vector"]
        )
        references = choose_references(as_matrix(sample, dim), n_references)
        rows = spool(
            _with_norms_and_angles(valid_vectors.drop("width").distinct(), references),
            "embedding-index",
        )
    return EmbeddingIndex(rows, rows.count(), dim)


def _with_norms_and_angles(df: DataFrame, references: np.ndarray) -> DataFrame:
    @F.arrow_udf("norm double, angles array<float>")
    def compute_norms_and_angles(vectors: pa.Array) -> pa.Array:
        norms, angles = norms_and_angles(
            as_matrix(vectors, references.shape[1]), references
        )
        return to_struct_array(
            norm=norms, angles=pa.array(list(angles), pa.list_(pa.float32()))
        )

    with_measures = df.withColumns(
        {"key": digest(F.struct("*")), "measures": compute_norms_and_angles("vector")}
    )
    return with_measures.select("key", *df.columns, "measures.*")


def mine_hard_negatives(
    index: EmbeddingIndex,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    min_percent: int = 50,
    max_percent: int = 95,
) -> DataFrame:
    """Return (anchor, positive, negative) triplets in which the negative scores slightly below the positive.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, then ascending id.
    Positives are the top ``n_positives`` rows with the anchor's label and a different id. Each is paired with
    up to ``n_negatives`` top rows from other labels that score between ``min_percent`` and ``max_percent`` of
    its score, or with none if its score is negative. The upper bound excludes likely mislabelled positives.
    Different vectors with the same id are separate rows. The result is empty if there are no anchors or rows.

    Args:
        is_anchor: Predicate on ``vec_id`` and ``label`` that selects the anchors.

    Returns:
        ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= min_percent < max_percent <= 100:
        raise ValueError(
            "ask for at least one positive and negative, between two percentages from 0 to 100"
        )
    anchors = index.rows.where(is_anchor)
    n_anchors = anchors.count()

    positive_queries = anchors.withColumn("windows", F.array(F.lit(_FULL_SCORE_RANGE)))
    positives = _search_top_k(
        index, positive_queries, n_anchors, n_positives, same_label=True
    )
    sorted_positives = F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score")))
    with_positives = spool(
        anchors.join(
            positives.groupBy("key").agg(sorted_positives.alias("positives")), "key"
        ),
        "positives",
    )

    def build_score_range(positive: Column) -> Column:
        return F.array(
            -_percent_of(-positive["score"], min_percent),
            _percent_of(positive["score"], max_percent),
        )

    negative_queries = with_positives.withColumn(
        "windows", F.transform("positives", build_score_range)
    ).drop("positives")
    negatives = _search_top_k(
        index, negative_queries, n_anchors, n_negatives, same_label=False
    )
    positive = F.col("positives")[F.col("window")]
    return negatives.join(
        with_positives.select("key", F.col("vec_id").alias("anchor_id"), "positives"),
        "key",
    ).select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def _percent_of(score: Column, percent: int) -> Column:
    """Compute ``floor(score * percent / 100)`` without overflow."""
    return int_div(floor_to(score.cast("decimal(19, 0)") * percent, 100), 100)


def _search_top_k(
    index: EmbeddingIndex,
    anchors: DataFrame,
    n_anchors: int,
    top: int,
    same_label: bool,
) -> DataFrame:
    """Return the ``top`` rows, with ``score`` and ``rank``, per anchor ``key`` and score range in ``windows``."""
    dim = index.width

    def search_block_pair(anchor_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        matches = []
        if len(anchor_rows) and len(index_rows):
            probes = IndexBlock(anchor_rows, dim)
            block = IndexBlock(index_rows, dim)
            for anchor_idx, score_ranges in enumerate(
                anchor_rows["windows"].to_pylist()
            ):
                label_mask = block.labels == probes.labels[anchor_idx]
                candidates = np.flatnonzero(
                    label_mask & (block.ids != probes.ids[anchor_idx])
                    if same_label
                    else ~label_mask
                )
                top_hits = block.best_in_windows(
                    probes.probe(anchor_idx),
                    candidates,
                    np.array(score_ranges, np.int64),
                    top,
                )
                matches += [(anchor_idx, *hit) for hit in top_hits]
        anchor_indices, range_indices, ids, scores = (
            np.array(matches, np.int64).reshape(-1, 4).T
        )
        return pa.table(
            {
                "key": anchor_rows["key"].take(anchor_indices),
                "window": range_indices,
                "vec_id": ids,
                "score": scores,
            }
        )

    rows_per_block = max(COMPONENTS_PER_BLOCK // dim, 1)
    n_anchor_blocks = math.ceil(n_anchors / rows_per_block) or 1
    parallelism = anchors.sparkSession.sparkContext.defaultParallelism
    min_row_blocks = min(
        math.ceil(2 * parallelism / n_anchor_blocks), index.n_rows // MIN_ROWS_PER_BLOCK
    )
    n_row_blocks = max(math.ceil(index.n_rows / rows_per_block), min_row_blocks, 1)

    def hash_to_block(n_blocks: int) -> Column:
        return F.pmod("key.high", F.lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def group_by_block_pair(df: DataFrame, **block_cols: Column) -> GroupedData:
        """Assign block pairs to tasks round-robin. Hash partitioning would overload some tasks and leave others idle."""
        n_tasks = min(n_anchor_blocks * n_row_blocks, MAX_TASKS)
        task_id = (
            F.col("anchor_block").cast("long") * n_row_blocks + F.col("row_block")
        ) % n_tasks
        assigned = df.withColumns(block_cols).withColumn("task", task_id.cast("int"))
        return assigned.repartitionById(n_tasks, "task").groupBy("task", *block_cols)

    block_pairs = group_by_block_pair(
        anchors,
        anchor_block=hash_to_block(n_anchor_blocks),
        row_block=explode_blocks(n_row_blocks),
    ).cogroup(
        group_by_block_pair(
            index.rows,
            anchor_block=explode_blocks(n_anchor_blocks),
            row_block=hash_to_block(n_row_blocks),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("key", "window").orderBy(F.desc("score"), "vec_id")
    )
    return (
        block_pairs.applyInArrow(search_block_pair, _SEARCH_RESULT_SCHEMA)
        .withColumn("rank", rank)
        .where(F.col("rank") <= top)
    )
