"""Test hard negative mining against brute-force scoring, and the score bounds used for pruning."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fishladder.llm import hard_negatives
from fishladder.llm.angular_index import (
    IndexBlock,
    choose_references,
    norms_and_angles,
    pack,
    unpack,
)
from fishladder.llm.hard_negatives import build_index, mine_hard_negatives
from fishladder.scratch import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import rows_of

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force_triplets(rows: list[tuple], every: int) -> list[tuple]:
    valid_rows = {
        (vec_id, tuple(math.floor(256 * x) for x in vector), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % every == 0
    ):
        ranked = sorted(
            (-sum(map(int.__mul__, anchor, vector)), vec_id, label)
            for vec_id, vector, label in valid_rows
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in positives[:5]:
            candidates = [
                (vec_id, score)
                for vec_id, score in negatives
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            for rank, (negative_id, score) in enumerate(candidates[:3], start=1):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return sorted(triplets)


def make_index_block(vectors: np.ndarray, n_references: int = 8) -> IndexBlock:
    norms, angles = norms_and_angles(vectors, choose_references(vectors, n_references))
    ids = np.arange(len(vectors))
    packed = list(map(pack, vectors))
    columns = {
        "vec_id": ids,
        "label": ids,
        "vector": packed,
        "norm": norms,
        "angles": list(angles),
    }
    return IndexBlock(pa.table(columns), vectors.shape[1])


@pytest.mark.parametrize("components_per_block", [1 << 21, 300])
def test_triplets_match_brute_force(spark, monkeypatch, components_per_block):
    monkeypatch.setattr(hard_negatives, "COMPONENTS_PER_BLOCK", components_per_block)
    rng = np.random.default_rng(0)
    continuous_vectors = rng.normal(0, 0.3, (300, 8)) * rng.uniform(0.1, 3, (300, 1))
    discrete_vectors = rng.integers(-2, 3, (200, 8)) / 256
    vectors = [
        *continuous_vectors.tolist(),
        *discrete_vectors.tolist(),
        *[continuous_vectors[0].tolist()] * 200,
    ]
    rows = [
        (vec_id, vector, "aabcd"[rng.integers(5)])
        for vec_id, vector in enumerate(vectors)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [0.5],
        [0.1] * 11,
        [None, 1.0],
        [math.nan],
        [math.inf, 0.0],
        [-1e5] * 8,
        [-0.001] * 8,
    ]
    rows += [(1000 + 5 * i, vector, "a") for i, vector in enumerate(edge_cases)]
    rows += [
        rows[5],
        rows[5],
        (10, vectors[11], "b"),
        (None, [1.0], "a"),
        (-5, [1.0], None),
        (-10, [1.0], "z"),
    ]

    embeddings_df = with_conflicting_columns(
        create_small_df(spark, rows, EMBEDDING_SCHEMA),
        "vector",
        "norm",
        "angles",
        "windows",
        "score",
    )
    triplets = rows_of(
        mine_hard_negatives(build_index(embeddings_df), F.col("vec_id") % 5 == 0)
    )
    assert triplets == brute_force_triplets(rows, every=5)
    assert len(triplets) > 1500


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=20),
    st.sampled_from([1, 257, 3 * 10**8]),
)
def test_bounds_hold_for_parallel_opposite_zero_and_large_vectors(directions, scale):
    block = make_index_block(np.array(directions) * scale, n_references=3)
    row_indices = np.arange(len(directions))
    for probe in map(block.probe, row_indices):
        lower, upper = block.score_bounds(probe, row_indices)
        assert np.all(
            (lower <= block.scores(probe, row_indices))
            & (block.scores(probe, row_indices) <= upper)
        )


@pytest.mark.parametrize("largest", [0, 127, 128, 2**15 - 1, 2**15, 2**31 - 1])
def test_pack_unpack_round_trip(largest):
    for vector in ([], [largest], [-largest, 0, 1], [largest, -largest]):
        assert unpack(pack(np.array(vector))).tolist() == vector


@pytest.mark.parametrize(
    "lengths",
    [(2**15 - 1, 2**15 - 1), (2**15 - 1, 2**30), (2**30, 3), (46_341, 46_341)],
)
def test_scores_are_exact_across_blocks_with_small_and_large_norms(lengths):
    probe_block, block = (
        make_index_block(np.array([[norm, 0], [-norm, 0]])) for norm in lengths
    )
    assert block.scores(probe_block.probe(0), np.arange(2)).tolist() == [
        math.prod(lengths),
        -math.prod(lengths),
    ]


def test_prunes_most_rows_for_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(1)
    centroids = rng.normal(0, 30, (8, 64))
    block = make_index_block(
        (centroids[np.arange(8000) % 8] + rng.normal(0, 4, (8000, 64))).astype(np.int64)
    )
    probe = block.probe(0)
    row_indices = np.arange(8000)
    exact_scores = block.scores(probe, row_indices)
    scored_indices = []
    monkeypatch.setattr(
        block,
        "scores",
        lambda _, indices: scored_indices.extend(indices) or exact_scores[indices],
    )

    min_score = exact_scores.max() // 2
    max_score = exact_scores.max() * 95 // 100
    candidates = sorted(
        (-score, row)
        for row, score in enumerate(exact_scores)
        if min_score <= score <= max_score
    )
    assert block.best_in_windows(
        probe, row_indices, np.array([[min_score, max_score]]), 3
    ) == [(0, row, -negated_score) for negated_score, row in candidates[:3]]
    assert len(scored_indices) <= 1000


@pytest.mark.parametrize(
    "rows", [[], [(0, None, "a")], [(0, [], "a"), (1, [], "a")], [(1, [1.0], "a")]]
)
def test_returns_empty_when_no_triplets_exist(spark, rows):
    assert (
        rows_of(
            mine_hard_negatives(
                build_index(create_small_df(spark, rows, EMBEDDING_SCHEMA)),
                F.col("vec_id") == 0,
            )
        )
        == []
    )


def test_rejects_vectors_whose_scores_could_overflow():
    with pytest.raises(ValueError, match="too long"):
        make_index_block(np.array([[2**31, 0]]))
    with pytest.raises(ValueError, match="too long"):
        pack(np.array([-1e300]))
