"""Test bottom-k sketch estimates against metrics computed from exact shingle sets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fishladder.llm import fingerprints
from fishladder.scratch import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    shingles_of,
    with_conflicting_columns,
)
from tests.support import rows_of


def estimate_set_metrics(spark, pairs: list[tuple]) -> np.ndarray:
    pairs_df = create_small_df(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "n int, a string, b string",
    )
    left, right = F.col("a"), F.col("b")
    metrics = [
        fingerprints.estimate_jaccard(left, right),
        fingerprints.estimate_containment(left, right),
    ]
    sketches_df = pairs_df.withColumns(
        {name: fingerprints.sketch(name) for name in "ab"}
    )
    return np.array(
        rows_of(
            sketches_df.select(
                "n", *metrics, fingerprints.estimate_distinct_count(left)
            )
        ),
        float,
    )[:, 1:]


def compute_exact_set_metrics(pairs: list[tuple]) -> np.ndarray:
    shingle_sets = [[set(shingles_of(text)) for text in pair] for pair in pairs]
    return np.array(
        [
            [len(a & b) / len(base_set) if base_set else 1 for base_set in (a | b, a)]
            + [len(a)]
            for a, b in shingle_sets
        ]
    )


def test_estimates_are_exact_for_short_texts(spark):
    text = generate_text(1, 100)
    pairs = [
        (text, replace_words(text, 30, 60)),
        (generate_text(1, 40), text),
        (text, generate_text(2, 100)),
        ("a b " * 99, "A B " * 3),
    ]
    pairs += [
        ("", None),
        (None, text),
        (text, ""),
        ("?!", "?!"),
        ("?!", "!?"),
        ("one two", "One, two!"),
    ]
    assert estimate_set_metrics(spark, pairs) == pytest.approx(
        compute_exact_set_metrics(pairs)
    )


def test_estimates_are_unbiased_for_long_texts(spark):
    pairs = [
        (
            generate_text(seed, 2000),
            generate_text(seed, 1200) + " " + generate_text(-seed, 1800),
        )
        for seed in range(1, 101)
    ]
    ratios = estimate_set_metrics(spark, pairs) / compute_exact_set_metrics(pairs)
    assert ratios.mean(axis=0) == pytest.approx(1, abs=0.04)
    assert (ratios.std(axis=0) < 0.15).all()


def test_merged_chunk_sketches_match_full_document_sketch(spark):
    words = generate_text("book", 3000).split()
    chunks = [
        (None, " ".join(words[start : start + 104])) for start in range(0, 2990, 100)
    ] + [(None, None), (7, "")]
    full_sketch = (
        fingerprints.fingerprint_documents(
            create_documents_df(spark, [(1, " ".join(words))])
        )
        .first()
        .sketch
    )
    merged_df = fingerprints.merge_sketches(
        fingerprints.fingerprint_documents(create_documents_df(spark, chunks)),
        ["doc_id"],
    )
    assert rows_of(merged_df) == [(7, []), (None, full_sketch)]

    half_sketches = (
        fingerprints.sketch(F.lit(" ".join(half)))
        for half in (words[:1004], words[1000:])
    )
    assert (
        spark.range(1).select(fingerprints.merge(*half_sketches)).first()[0]
        == full_sketch
    )


def test_edge_case_sketches_round_trip_through_hex(spark):
    sketches_df = fingerprints.fingerprint_documents(
        with_conflicting_columns(
            create_documents_df(spark, make_edge_case_rows()), "sketch"
        )
    )
    actual = rows_of(
        sketches_df.select(
            "text",
            "sketch",
            fingerprints.sketch_from_hex(fingerprints.sketch_to_hex(F.col("sketch"))),
        )
    )
    assert len(actual) == len(make_edge_case_rows())
    for text, hashes, decoded in actual:
        assert decoded == hashes == sorted(set(hashes)) and len(hashes) == min(
            len(shingles_of(text)), 128
        )
    assert_conflicting_columns_preserved(sketches_df)
    assert fingerprints.fingerprint_documents(create_documents_df(spark, [])).isEmpty()


def test_null_sketch_returns_null_estimates(spark):
    null_sketch = F.lit(None).cast("array<long>")
    empty_sketch = F.array().cast("array<long>")
    metrics = [
        fingerprints.estimate_jaccard(empty_sketch, null_sketch),
        fingerprints.estimate_containment(empty_sketch, null_sketch),
    ]
    assert spark.range(1).select(
        *metrics, fingerprints.estimate_distinct_count(null_sketch)
    ).first() == (None, None, None)
