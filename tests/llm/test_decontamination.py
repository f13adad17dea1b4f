"""Test winnowing-based decontamination against a brute-force n-gram lookup."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

from fishladder.llm import queries
from fishladder.llm.decontamination import (
    OverlapRule,
    benchmark_overlap,
    drop_contaminated,
    winnow,
)
from fishladder.scratch import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import sort_rows, rows_of, get_sample_study_dir


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id bigint, text string")
    )


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if ids := ngram_index.get(tuple(words[start : start + width])):
                    matched_positions |= set(range(start, start + width))
                    matched_ids |= ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_ids),
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    return sort_rows(results)


def test_winnow_selects_rightmost_minimum_hash_per_window():
    hashes = np.random.default_rng(0).integers(0, 6, 500)
    expected = {
        start + 6 - int(hashes[start : start + 7][::-1].argmin())
        for start in range(494)
    }
    assert winnow(hashes, np.arange(494), 7).tolist() == sorted(expected)


@pytest.mark.parametrize(
    "rule", [OverlapRule(), OverlapRule(gram_words=11, filter_bits=4096)]
)
def test_benchmark_overlap_matches_brute_force(spark, rule):
    rng = random.Random(1)

    def generate_random_text(n_words):
        return " ".join(rng.choices(["a", "B,"], k=n_words))

    item_words = generate_text("item", 40).split()
    items = [
        *enumerate(map(generate_random_text, [60, 30, 13, 12, 9])),
        (10, " ".join(item_words)),
        (10, " ".join(item_words)),
    ]
    items += [
        (11, "Ünique"),
        (12, ""),
        (13, None),
        (14, "?!"),
        (None, "no id"),
        (15, "la " * 20),
    ]
    rows = [
        *enumerate(map(generate_random_text, range(0, 400, 7))),
        (200, "Ünique ünique NO-ID"),
        (201, "la " * 99),
        *make_edge_case_rows(),
    ]
    rows += [
        (
            100 + size,
            f"{generate_text(size, 9)} {' '.join(item_words[5 : 5 + size]).upper()}.",
        )
        for size in (12, 13, 14, 35)
    ]

    overlap_df = benchmark_overlap(
        create_documents_df(spark, rows), create_benchmark_df(spark, items), rule
    )
    assert rows_of(overlap_df.drop("spans")) == brute_force_contamination(rows, items)
    assert overlap_df.where("doc_id = 200").first().spans == [(0, 1), (2, 4)]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item_text = generate_text("item", 13)
    docs_df = create_documents_df(
        spark,
        [
            (1, f"{item_text} {generate_text(1, 247)}"),
            (1, f"{item_text} {generate_text(1, 248)}"),
            (None, item_text),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, [(1, item_text)]))
    assert [
        (doc_id, len(tokenize_words(text)))
        for doc_id, text in rows_of(clean_df, "doc_id", "text")
    ] == [(1, 261), (2, 0)]
    assert_conflicting_columns_preserved(clean_df)


def test_handles_empty_documents_or_benchmark(spark):
    overlap_df = benchmark_overlap(
        create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    )
    assert rows_of(overlap_df) == [(1, 2, 0, [], [], False)]
    assert benchmark_overlap(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b")])
    ).isEmpty()


def test_contamination_query_matches_reference_sql(spark):
    data_dir = get_sample_study_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert rows_of(queries.benchmark_contamination(spark, data_dir)) == sort_rows(
        expected
    )
