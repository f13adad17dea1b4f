"""Tests BagMinHash against exact similarities, and near-duplicate clusters against an all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fishladder.llm import near_duplicates
from fishladder.llm.bag_minhash import compute_signatures, weighted_jaccard
from fishladder.llm.batches import splitmix64
from fishladder.llm.documents import key_columns
from fishladder.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from fishladder.llm.words import HashMultisets, build_shingle_multisets
from fishladder.operators import skew
from fishladder.scratch import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    shingles_of,
)
from tests.support import run_checks_concurrently, sort_rows, rows_of


def make_bags(*weights: list[int]) -> HashMultisets:
    bag_indices, elements = np.nonzero(weights)
    return HashMultisets(
        len(weights),
        bag_indices,
        splitmix64(elements),
        np.array(weights)[bag_indices, elements],
    )


def similarity(left: Counter, right: Counter) -> float:
    small, large = sorted((left, right), key=len)
    overlap = (small & large).total()
    return (
        overlap / (left.total() + right.total() - overlap)
        if overlap
        else float(left == right)
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3], [4]),
        ([5], [7]),
        ([1000, 1, 33], [700, 90, 33]),
        ([10**6], [6 * 10**5]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    n_hashes = 20_000
    first, second = compute_signatures(make_bags(one, other), n_hashes)
    assert (first == second).mean() == pytest.approx(
        expected, abs=4 * (expected * (1 - expected) / n_hashes) ** 0.5
    )


def test_signature_is_independent_of_other_bags_in_batch():
    weights = [[1, 0, 9], [0, 0, 0], [300, 2, 1]]
    batch_signatures = compute_signatures(make_bags(*weights), 160)
    assert all(
        (compute_signatures(make_bags(bag), 160)[0] == signature).all()
        for bag, signature in zip(weights, batch_signatures, strict=True)
    )


def test_weighted_jaccard_counts_repeated_shingles():
    texts = [
        "a b " * 20,
        "A, b! " * 12,
        "a b",
        "Ä B",
        "ä b",
        "",
        "?!",
        "!?",
        generate_text(1, 50),
        replace_words(generate_text(1, 50), 20),
    ]
    pairs = list(combinations(texts, 2))
    actual = weighted_jaccard(
        *(build_shingle_multisets(pa.array(side)) for side in zip(*pairs, strict=True))
    )
    assert actual.tolist() == [similarity(*map(shingles_of, pair)) for pair in pairs]


def crowded_corpus() -> list[tuple]:
    base = generate_text("base", 200)
    passage = generate_text("passage", 60)
    chain_words = generate_text("drift", 300).split()
    texts = [base] * 30 + [base.upper()]
    texts += [
        replace_words(base, *range(start, 200, step))
        for start in range(12)
        for step in (200, 70, 45, 25)
    ]
    texts += [f"{passage} {generate_text(i, 2 + i % 25)}" for i in range(60)]
    # Near-duplicate pairs that share most LSH buckets with a pivot that neither text matches.
    texts += [f"{base} {generate_text(('tail', i // 2), 60)} {i}" for i in range(12)]
    # A transitive chain of sliding windows whose first and last texts do not overlap.
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    # Similarities of exactly 0.8 and just below, and identical shingle sets with different counts.
    texts += [
        generate_text("edge", 44),
        generate_text("edge", 54),
        generate_text("miss", 43),
        generate_text("miss", 54),
        "ha " * 50,
        "ha " * 100,
    ]
    return [*enumerate(texts), *make_edge_case_rows(), (None, base)]


def brute_force_clusters(rows: list[tuple]) -> list[list[tuple]]:
    bags = {text: shingles_of(text) for _, text in rows}
    clusters = {text: {text} for text in bags}
    for left, right in combinations(bags, 2):
        if similarity(bags[left], bags[right]) >= 0.8:
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return [
        sort_rows(row for row in rows if row[1] in texts)
        for texts in set(map(frozenset, clusters.values()))
    ]


@pytest.fixture(scope="module")
def results(spark):
    docs = create_documents_df(spark, crowded_corpus())
    single_hash_config = near_duplicates.SimilarityConfig(bands=1, entries_per_band=1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(near_duplicates, "MEMBERS_PER_PART", 5)
        patch.setattr(skew, "MAX_BROADCAST_ROWS", 100)
        return run_checks_concurrently(
            {
                "classes": lambda: near_duplicate_classes(docs),
                "kept": lambda: drop_near_duplicates(docs),
                "one bucket": lambda: near_duplicate_classes(
                    create_documents_df(spark, bucket_mates()), single_hash_config
                ),
                "empty": lambda: drop_near_duplicates(create_documents_df(spark, [])),
            }
        )


def bucket_mates() -> list[tuple]:
    """Return corpus rows whose single-hash signature matches that of the first row."""
    rows = crowded_corpus()[:200]
    signatures = compute_signatures(
        build_shingle_multisets(pa.array([text or "" for _, text in rows])), 1
    )[:, 0]
    return [
        row
        for row, signature in zip(rows, signatures, strict=True)
        if signature == signatures[0]
    ]


@pytest.mark.parametrize(
    ("name", "rows"), [("classes", crowded_corpus), ("one bucket", bucket_mates)]
)
def test_clusters_match_connected_components_of_similar_pairs(results, name, rows):
    expected = [
        (doc_id, members[0][0], len(members), rank == 0)
        for members in brute_force_clusters(rows())
        for rank, (doc_id, _) in enumerate(members)
    ]
    assert sum(size == 2 for _, _, size, _ in expected) >= 4
    assert rows_of(results[name].result()) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_cluster(spark, results):
    deduplicated_df = results["kept"].result()
    assert rows_of(deduplicated_df, "doc_id", "text") == sort_rows(
        members[0] for members in brute_force_clusters(crowded_corpus())
    )
    assert deduplicated_df.dtypes == create_documents_df(spark, []).dtypes
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(results):
    assert results["empty"].result().isEmpty()


def test_parity_bitmaps_prune_only_pairs_below_threshold(spark):
    texts = {text for _, text in crowded_corpus()[30:182:2] if text} | {
        generate_text("fold", n) for n in range(120, 145, 4)
    }
    docs = create_documents_df(spark, enumerate(texts))
    config = near_duplicates.SimilarityConfig()
    candidates_df = near_duplicates._load_candidate_texts(
        docs.select(F.col("doc_id").alias("node"), *key_columns()), docs, config
    )
    rows = [
        (parities, shingles_of(text))
        for text, parities in rows_of(candidates_df, "text", "parities")
    ]
    pairs = [
        (
            parities_a,
            parities_b,
            bag_a.total() + bag_b.total(),
            similarity(bag_a, bag_b),
        )
        for (parities_a, bag_a), (parities_b, bag_b) in combinations(rows, 2)
        if 0.5 <= bag_a.total() / bag_b.total() <= 2
    ]

    pairs_df = create_small_df(
        spark,
        pairs,
        "one array<long>, other array<long>, weights long, similarity double",
    )
    passes_filter = near_duplicates._parities_allow_link(
        pairs_df.one, pairs_df.other, pairs_df.weights, config
    )
    similarities = [
        value for (value,) in rows_of(pairs_df.where(passes_filter), "similarity")
    ]
    assert (
        sum(value >= 0.8 for value in similarities)
        == sum(pair[-1] >= 0.8 for pair in pairs)
        > 50
    )
    assert min(similarities) > 0.65
