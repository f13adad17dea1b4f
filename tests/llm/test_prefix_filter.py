"""Tests prefix filtering against an all-pairs comparison, and its pruning of many texts just below the threshold."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fishladder.llm import near_duplicates
from fishladder.llm.prefix_filter import search_by_prefix
from fishladder.scratch import Workspace, create_small_df
from tests.llm.corpus import create_documents_df, generate_text
from tests.llm.test_near_duplicates import (
    brute_force_clusters,
    crowded_corpus,
    similarity,
)
from tests.support import sort_rows, rows_of


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_finds_all_similar_pairs_for_queries_within_budget(spark, threshold):
    rng = random.Random(5)
    bags = [
        Counter(rng.choices(range(9), range(1, 10), k=rng.randint(1, 14)))
        for _ in range(300)
    ]
    rows = [
        (node, bag.total(), *entry)
        for node, bag in enumerate(bags)
        for entry in bag.items()
    ]
    shingles_df = create_small_df(
        spark, rows, "node long, weight long, shingle long, n long"
    )
    queries_df = create_small_df(
        spark,
        [(node, 10**6 if node % 4 else 0) for node in range(200)],
        "node long, budget long",
    )
    with Workspace(spark, "prefixes") as workspace:
        searched_nodes, pairs = map(
            rows_of, search_by_prefix(shingles_df, queries_df, threshold, workspace)
        )

    assert searched_nodes == [(node,) for node in range(200) if node % 4]
    eligible_pairs = {
        (a, b)
        for a, b in combinations(range(300), 2)
        if (a,) in searched_nodes or (b,) in searched_nodes
    }
    similar_pairs = {
        (a, b) for a, b in eligible_pairs if similarity(bags[a], bags[b]) >= threshold
    }
    assert any(similarity(bags[a], bags[b]) == threshold for a, b in similar_pairs)
    assert similar_pairs <= set(pairs) < eligible_pairs and len(set(pairs)) == len(
        pairs
    )


def test_clusters_are_exact_when_prefix_and_bucket_search_are_combined(
    spark, monkeypatch
):
    counts = []

    def spy_on_search(shingles_df, queries_df, *args):
        search_result = search_by_prefix(shingles_df, queries_df, *args)
        counts.extend([search_result.served.count(), queries_df.count()])
        return search_result

    monkeypatch.setattr(near_duplicates, "search_by_prefix", spy_on_search)
    monkeypatch.setattr(near_duplicates, "FEW_OUTSIDERS", 0)
    monkeypatch.setattr(near_duplicates, "SHINGLE_MEETING_COST", 1)
    clusters_df = near_duplicates.near_duplicate_classes(
        create_documents_df(spark, crowded_corpus())
    )
    expected = [
        (doc_id, rows[0][0], len(rows))
        for rows in brute_force_clusters(crowded_corpus())
        for doc_id, _ in rows
    ]
    assert rows_of(clusters_df, "doc_id", "class_id", "class_size") == sort_rows(
        expected
    )
    assert 0 < counts[0] < counts[1]


def test_long_shared_passage_produces_no_false_candidates(spark):
    passage = generate_text("passage", 200)
    docs = create_documents_df(
        spark,
        [
            (node, f"{passage} {generate_text(node // 2, 30)} {node}")
            for node in range(2000)
        ],
    )
    shingles_df = docs.select(
        F.col("doc_id").alias("node"),
        F.lit(227).alias("weight"),
        near_duplicates._explode_shingles(near_duplicates.SimilarityConfig()),
    )
    with Workspace(spark, "prefixes") as workspace:
        queries_df = docs.selectExpr("doc_id AS node", "100 AS budget")
        searched_df, pairs_df = search_by_prefix(
            workspace.spool(shingles_df), queries_df, 0.8, workspace
        )
        assert searched_df.count() == 2000
        assert rows_of(pairs_df) == [(node, node + 1) for node in range(0, 2000, 2)]
