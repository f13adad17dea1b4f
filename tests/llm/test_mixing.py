"""Tests that raked probabilities match their target marginals and samples match their probabilities."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fishladder.llm.mixing import Margin, sample_mixture, mix, rake
from fishladder.operators import skew
from fishladder.scratch import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import sort_rows, rows_of


def create_skewed_df(spark):
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "IF(id % 7 < 5 OR id % 10 = 0, 'en', 'fr') AS lang",
        "id % 11 % 3 AS topic",
        "10 + id % 13 AS n_tokens",
    )


def create_token_counts_df(spark, *rows):
    rows_with_ids = [(doc_id, "", *row) for doc_id, row in enumerate(rows)]
    return create_small_df(
        spark,
        rows_with_ids,
        "doc_id long, text string, source string, lang string, n_tokens long",
    )


def test_sample_matches_all_three_margins(spark):
    target_weights = {
        "source": {"web": 2, "books": 2, None: 1},
        "lang": {"en": 3, "fr": 2},
        "topic": {"0": 1, "1": 1, "2": 1},
    }
    mixed_pdf = mix(
        create_skewed_df(spark),
        [Margin(*margin) for margin in target_weights.items()],
        token_share=0.3,
    ).toPandas()

    token_budget = 0.3 * mixed_pdf.n_tokens.sum()
    for column, weights in target_weights.items():
        for value, weight in weights.items():
            group_pdf = mixed_pdf[mixed_pdf[column].astype(str) == str(value)]
            target = token_budget * weight / sum(weights.values())
            assert group_pdf.n_tokens @ group_pdf.probability == pytest.approx(
                target, rel=1e-5
            )
            assert group_pdf.n_tokens[group_pdf.selected].sum() == pytest.approx(
                target, rel=0.04
            )
    assert mixed_pdf.probability.max() <= 1 and mixed_pdf.margin_error.max() < 1e-6


def test_raking_preserves_odds_ratios():
    rows = np.array([0, 0, 1, 1])
    columns = np.array([0, 1, 0, 1])
    a, b, c, d = rake(
        np.array([40.0, 10, 20, 30]),
        [rows, columns],
        [np.array([10.0, 15]), np.array([9.0, 16])],
    )
    assert a * d == pytest.approx(b * c)
    assert (40 * a + 10 * b, 40 * a + 20 * c) == pytest.approx((10, 9))


def test_raking_matches_newtons_method_on_dual_problem():
    rng = np.random.default_rng(1)
    categories = np.indices((4, 3, 2)).reshape(3, -1)
    tokens = rng.uniform(50, 200, 24)
    indicators = np.vstack(
        [np.eye(category.max() + 1)[category].T for category in categories]
    )
    targets = indicators @ rng.uniform(1, 10, 24)

    log_factors = np.zeros(len(indicators))
    for _ in range(50):
        fitted_tokens = tokens * np.exp(log_factors @ indicators)
        log_factors -= np.linalg.lstsq(
            indicators * fitted_tokens @ indicators.T,
            indicators @ fitted_tokens - targets,
            rcond=1e-10,
        )[0]
    assert rake(tokens, list(categories), np.split(targets, [4, 7])) == pytest.approx(
        np.exp(log_factors @ indicators), rel=1e-5
    )


def test_raking_returns_valid_probabilities_for_sparse_tables():
    rng = np.random.default_rng(0)
    for n_cells in rng.integers(1, 30, 150):
        tokens, categories = np.exp(rng.uniform(0, 9, n_cells)), rng.integers(
            0, 5, (3, n_cells)
        )
        target_weights = [
            np.bincount(category, tokens) ** 0.5 for category in categories
        ]
        probabilities = rake(
            tokens,
            list(categories),
            [weights / weights.sum() * tokens.sum() / 2 for weights in target_weights],
        )
        assert ((0 <= probabilities) & (probabilities <= 1)).all()


def test_keeps_all_of_scarce_category_and_excludes_unlisted_category(spark):
    docs = create_token_counts_df(
        spark,
        ("web", "en", 90),
        ("books", "en", 10),
        ("spam", "en", 500),
        ("web", "en", None),
    )
    mixed_df = mix(docs, [Margin("source", {"web": 1, "books": 1, "absent": 5})])
    assert [
        row[1] for row in rows_of(mixed_df, "doc_id", "probability")
    ] == pytest.approx([40 / 90, 1, 0, 0])


def test_first_margin_takes_precedence_on_conflict(spark):
    margins = [Margin("source", {"web": 3, "books": 1}), Margin("lang", exponent=0)]
    mixed_df = mix(
        create_token_counts_df(spark, ("web", "en", 100), ("books", "fr", 100)), margins
    )
    assert np.array(rows_of(mixed_df, "probability", "margin_error")) == pytest.approx(
        np.array([[1, 1], [3, 1]]) / 4
    )


def test_rare_and_null_categories_keep_separate_targets_above_max_cells(spark):
    docs = create_token_counts_df(
        spark,
        ("web", "en", 900),
        *((f"blog {i}", "en", 1) for i in range(99)),
        (None, "en", 1),
    )
    mixed_df = mix(docs, [Margin("source", exponent=0.5)], token_share=0.2, max_cells=2)
    assert [
        row[0] for row in rows_of(mixed_df.select("probability").distinct())
    ] == pytest.approx([100 / 900, 1])


def test_long_tail_of_sources_downweights_dominant_source(spark):
    docs = create_token_counts_df(
        spark, ("web", "en", 100_000), *((f"blog {i}", "en", 100) for i in range(2000))
    )
    mixed_df = mix(docs, [Margin("source", exponent=0.5), Margin("lang", exponent=0.7)])
    tokens_per_weight = 150_000 / (100_000**0.5 + 2000 * 100**0.5)
    expected = [
        tokens_per_weight / 100_000**0.5,
        *[tokens_per_weight / 100**0.5] * 2000,
    ]
    assert [
        row[1] for row in rows_of(mixed_df, "doc_id", "probability")
    ] == pytest.approx(expected)


def test_distributed_raking_matches_local_raking(spark, monkeypatch):
    token_counts = {
        "web": (900, 420, 50),
        "books": (200, 100, 70),
        "": (60, 31, 0),
        None: (2, 1, 0),
        "spam": (0, 0, 9),
    }
    rows = [
        (source, *cell)
        for source, counts in token_counts.items()
        for cell in zip(("en", "fr", "xx"), counts, strict=True)
    ]
    margins = [
        Margin("source", exponent=0.5),
        Margin("lang", {"en": 3, "xx": 0, None: 2}),
    ]

    def run_mix(**limits):
        mixed_df = mix(
            create_token_counts_df(spark, *rows), margins, token_share=0.2, **limits
        )
        return np.array(rows_of(mixed_df, "doc_id", "probability", "margin_error"))

    expected = run_mix()
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 3)
    assert run_mix(max_cells=3) == pytest.approx(expected, abs=1e-9)


def test_sampling_depends_on_seed_not_partitioning(spark):
    def sum_sampled_ids(docs, seed):
        return (
            mix(docs, [Margin("lang")], seed=seed)
            .where("selected")
            .agg(F.sum("doc_id"))
            .first()[0]
        )

    assert (
        sum_sampled_ids(create_skewed_df(spark), 1)
        == sum_sampled_ids(create_skewed_df(spark).repartition(3), 1)
        != sum_sampled_ids(create_skewed_df(spark), 2)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "Salmon leap; SALMON return upstream", "en", "web"),
        (2, "a salmon", "en", "books"),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "topic", "selected", "identity"
    )
    mixed_df = mix(
        docs.withColumns({"n_tokens": F.col("n_chars"), "topic": F.col("doc_id") % 2})
    )
    actual = rows_of(mixed_df, "n_tokens", "probability")
    assert len(actual) == len(rows) and all(
        0 <= probability <= min(n_tokens or 0, 1) for n_tokens, probability in actual
    )
    assert_conflicting_columns_preserved(mixed_df)

    full_sample_df = sample_mixture(docs, token_share=1)
    assert rows_of(full_sample_df, "doc_id", "text") == sort_rows(
        row[:2] for row in rows if tokenize_words(row[1])
    )
    assert (
        full_sample_df.dtypes == docs.dtypes
        and sample_mixture(create_documents_df(spark, [])).isEmpty()
    )
