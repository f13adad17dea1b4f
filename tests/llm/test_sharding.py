"""Tests extendible hashing against a reference implementation that splits buckets recursively."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fishladder.llm.documents import key_columns
from fishladder.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows_of

LIMIT = 20_000


def generate_corpus(n_docs: int) -> list[tuple]:
    return [(doc_id, generate_text(doc_id, doc_id % 60)) for doc_id in range(n_docs)]


def split(entries: list[tuple], shard: int = 1, depth: int = 0) -> list[tuple]:
    total_bytes = sum(n_bytes for _, n_bytes, _ in entries)
    if total_bytes <= LIMIT or len(entries) == 1:
        return [
            (doc_id, n_bytes, shard, depth, total_bytes, len(entries))
            for doc_id, n_bytes, _ in entries
        ]
    child_buckets = (
        [entry for entry in entries if entry[2] >> (63 - depth) & 1 == bit]
        for bit in (0, 1)
    )
    return [
        row
        for bit, bucket in enumerate(child_buckets)
        for row in split(bucket, 2 * shard + bit, depth + 1)
    ]


def test_only_oversized_buckets_are_split(spark, capsys):
    docs = with_conflicting_columns(
        create_documents_df(spark, generate_corpus(3000) + make_edge_case_rows()),
        "shard",
        "depth",
    )
    hashed_rows = rows_of(docs.select("doc_id", "text", F.xxhash64(*key_columns())))
    expected = split(
        [
            (doc_id, len((text or "").encode()), key_hash)
            for doc_id, text, key_hash in hashed_rows
        ]
    )

    sharded_df = assign_shards(docs, LIMIT)
    assert rows_of(
        sharded_df, "doc_id", "n_bytes", "shard", "depth", "shard_bytes", "shard_docs"
    ) == sort_rows(expected)
    assert len({row[3] for row in expected}) > 4
    assert_conflicting_columns_preserved(sharded_df)
    sharded_df.explain()
    assert not re.search("Python|Arrow|Pandas|NestedLoop", capsys.readouterr().out)


def test_corpus_growth_moves_documents_only_to_descendant_shards(spark):
    sharded_dfs = (
        assign_shards(create_documents_df(spark, generate_corpus(n_docs)), LIMIT)
        for n_docs in (400, 700)
    )
    before, after = (
        dict(rows_of(sharded_df, "doc_id", "shard")) for sharded_df in sharded_dfs
    )
    assert all(
        f"{after[doc_id]:b}".startswith(f"{shard:b}")
        for doc_id, shard in before.items()
    )
    assert set(before.values()) != set(after.values())


def test_duplicate_rows_are_written_across_shards_within_size_limit(spark, tmp_path):
    rows = generate_corpus(100) + [(None, "é" * 500)] * 200
    write_shards(create_documents_df(spark, rows), f"{tmp_path}/shards", LIMIT)
    written_df = spark.read.parquet(f"{tmp_path}/shards")

    assert rows_of(written_df, "doc_id", "text") == sort_rows(rows)
    shard_sizes = Counter()
    for shard, text in rows_of(written_df, "shard", "text"):
        shard_sizes[shard] += len(text.encode())
    assert max(shard_sizes.values()) <= LIMIT
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(shard_sizes)


def test_handles_empty_input_and_rejects_non_positive_limit(spark):
    assert assign_shards(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        assign_shards(create_documents_df(spark, []), 0)
