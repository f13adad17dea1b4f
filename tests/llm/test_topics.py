"""Tests that known topics in synthetic texts are recovered and can be raked to their target shares."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fishladder.llm import topics
from fishladder.llm.mixing import Margin, mix
from fishladder.llm.topics import describe_documents
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import sort_rows, rows_of

THEMES = ["rivers"] * 8 + ["nets"] * 3 + ["tides"] * 2 + ["boats"]


def generate_topic_documents(languages: list[str]) -> list[tuple]:
    """Generate documents with about one-third topic-specific words, storing the true topic in `source`."""
    rng, rows = random.Random(0), []
    for doc_id in range(1400):
        topic, lang = THEMES[doc_id % len(THEMES)], rng.choice(languages)
        stems = rng.choices([topic, "common", "common"], k=rng.randint(60, 120))
        words = (
            f"{lang}{stem}{rng.randrange(40 if stem == topic else 500)}"
            for stem in stems
        )
        rows.append((doc_id, " ".join(words), lang, topic))
    return rows


def test_known_topics_are_recovered_and_raked_to_equal_shares(spark, monkeypatch):
    monkeypatch.setattr(topics, "SEED_SAMPLE", 300)
    topics_df = describe_documents(
        create_documents_df(spark, generate_topic_documents(["en"])), n_topics=4
    )
    pairs = set(rows_of(topics_df, "source", "topic"))
    assert len(pairs) == len({topic for _, topic in pairs}) == 4

    mixed_df = mix(
        topics_df, [Margin("topic", exponent=0)], token_share=0.2, identity=["identity"]
    )
    tokens_by_topic = dict(
        rows_of(
            mixed_df.groupBy("source").agg(
                F.sum(F.col("n_tokens") * F.col("probability"))
            )
        )
    )
    assert tokens_by_topic == pytest.approx(
        dict.fromkeys(THEMES, sum(tokens_by_topic.values()) / 4)
    )


def test_topics_reflect_content_not_language_or_partitioning(spark):
    docs = create_documents_df(spark, generate_topic_documents(["en", "fr"]))
    assignments = rows_of(describe_documents(docs), "doc_id", "lang", "topic", "source")
    assert (
        rows_of(
            describe_documents(docs.repartition(5)), "doc_id", "lang", "topic", "source"
        )
        == assignments
    )

    majority_counts = {
        cell[:2]: count
        for cell, count in reversed(
            Counter(row[1:] for row in assignments).most_common()
        )
    }
    assert sum(majority_counts.values()) > 0.9 * len(assignments)


def test_handles_edge_case_rows_and_empty_input(spark):
    topics_df = describe_documents(
        with_conflicting_columns(
            create_documents_df(spark, make_edge_case_rows()),
            "group",
            "kept",
            "topic",
            "vector",
        )
    )
    expected = [
        (doc_id, len(tokenize_words(text)), not tokenize_words(text))
        for doc_id, text in make_edge_case_rows()
    ]
    assert rows_of(
        topics_df.select("doc_id", "n_tokens", F.isnull("topic"))
    ) == sort_rows(expected)
    assert describe_documents(create_documents_df(spark, [])).isEmpty()
    assert rows_of(
        describe_documents(create_documents_df(spark, [(1, None)])), "n_tokens", "topic"
    ) == [(0, None)]
