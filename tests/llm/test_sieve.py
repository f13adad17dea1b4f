"""Tests that filtering by a key set too large to broadcast loses no rows and shuffles few texts."""

from __future__ import annotations

import pytest

from fishladder.llm import sieve
from fishladder.llm.documents import key_columns, only, without
from fishladder.operators import skew
from fishladder.scratch import spool
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import sort_rows, rows_of


@pytest.fixture(autouse=True)
def short_broadcasts(monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 50_000, 10).selectExpr("int(id) AS id")
    candidates, unmatched = map(
        rows_of, sieve.split_by_bloom_filter(spark.range(50_000), keys_df, ["id"])
    )
    assert sorted(candidates + unmatched) == [(key,) for key in range(50_000)]
    assert all(key % 10 for (key,) in unmatched)
    assert len(candidates) < 5000 + 45_000 / 100


@pytest.mark.parametrize(
    "max_blocks", [1000, 2, 1], ids=["roomy", "crowded", "too small"]
)
def test_results_are_exact_for_any_bloom_filter_size(spark, monkeypatch, max_blocks):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    rows = [
        (doc_id, generate_text(doc_id, 3)) for doc_id in range(400)
    ] + make_edge_case_rows()
    key_rows = rows[1::2] + rows[1:9:2]
    docs = create_documents_df(spark, rows)
    keys_df = create_documents_df(spark, key_rows).select(*key_columns())

    assert rows_of(only(docs, keys_df), "doc_id", "text") == sort_rows(
        row for row in rows if row in key_rows
    )
    assert rows_of(without(docs, keys_df), "doc_id", "text") == sort_rows(
        row for row in rows if row not in key_rows
    )
    assert_conflicting_columns_preserved(without(docs, keys_df))


@pytest.mark.parametrize("choose", [only, without])
def test_texts_are_prefiltered_before_shuffle(no_guessing, choose, capsys):
    docs = spool(
        create_documents_df(no_guessing, enumerate("abcdefghijklmnopqrstuvwxyz")),
        "all-texts",
    )
    choose(
        docs, spool(docs.where("doc_id < 20").select(*key_columns()), "keys")
    ).explain()
    *plans_above_scans, _ = capsys.readouterr().out.split("all-texts")
    assert plans_above_scans
    assert all(
        "BroadcastHashJoin" in plan.split("Exchange hashpartitioning")[-1]
        for plan in plans_above_scans
    )
