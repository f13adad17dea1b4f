"""End-to-end pipeline tests on a corpus containing rows for each stage to remove."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fishladder.llm.language import fit_language_model
from fishladder.scratch import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import run_checks_concurrently, rows_of

SYLLABLES = {"en": "th er on an ing ed", "fr": "eau ou le que é ment"}


def generate_clean_rows() -> list[tuple]:
    langs = ["en", "en", "fr"] * 200
    return [
        (
            doc_id,
            generate_text(doc_id, 80, SYLLABLES[lang]),
            lang,
            "web" if doc_id % 5 else "books",
        )
        for doc_id, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def outcome(spark, tmp_path_factory):
    """Return the outputs for a full and an empty corpus, plus each stage's input IDs and schema for the full run."""
    clean_rows = generate_clean_rows()
    benchmark_text = generate_text("item", 20, SYLLABLES["en"])
    injected_texts = [
        clean_rows[0][1],
        replace_words(clean_rows[1][1], 79),
        f"{generate_text('leak', 60, SYLLABLES['en'])} {benchmark_text}",
    ]
    rows = (
        clean_rows
        + [(1000 + i, text, "en", "web") for i, text in enumerate(injected_texts)]
        + make_edge_case_rows()
        + clean_rows[:3]
    )
    data_dirs = {name: str(tmp_path_factory.mktemp(name)) for name in ("full", "empty")}
    for data_dir, corpus_rows in zip(data_dirs.values(), (rows, []), strict=True):
        with_conflicting_columns(
            create_documents_df(spark, corpus_rows), "score", "topic", "selected"
        ).write.parquet(f"{data_dir}/documents.parquet")
        create_small_df(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ).write.parquet(f"{data_dir}/benchmark.parquet")

    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(session, docs, data_dir):
            if data_dir == data_dirs["full"]:
                stage_inputs[name] = [
                    doc_id for (doc_id,) in rows_of(docs, "doc_id")
                ], docs.dtypes
            return stage(session, docs, data_dir)

        return name, wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
        )
        runs = {
            name: lambda data_dir=data_dir: corpus_pipeline.run(spark, data_dir)
            for name, data_dir in data_dirs.items()
        }
        return {
            name: run.result() for name, run in run_checks_concurrently(runs).items()
        }, stage_inputs


def test_each_filter_drops_bad_rows_and_keeps_clean_documents(outcome):
    input_ids = {name: doc_ids for name, (doc_ids, _) in outcome[1].items()}
    assert {*range(600), 1000, 1001, 1002} <= set(input_ids["near_dedup"])
    assert not set(range(9000, 9005)) & set(input_ids["near_dedup"])
    assert input_ids["decontamination"][:601] == [*range(600), 1002]
    assert input_ids["mixing"] == [
        doc_id for doc_id in input_ids["decontamination"] if doc_id != 1002
    ]


def test_output_is_rebalanced_and_sharded(outcome):
    results, stage_inputs = outcome
    output_rows = [
        row for row in rows_of(results["full"], "doc_id", "source", "shard") if row[1]
    ]
    assert 250 < len(output_rows) < 350 and {shard for *_, shard in output_rows} == {1}
    assert sum(source == "books" for _, source, _ in output_rows) / len(
        output_rows
    ) == pytest.approx(1 / 3, abs=0.05)
    assert len({tuple(dtypes) for _, dtypes in stage_inputs.values()}) == 1
    assert_conflicting_columns_preserved(results["full"])


def test_unlabelled_corpus_is_filtered_by_language_only_when_model_is_provided(spark):
    rows = [
        (1, generate_text(1, 80, SYLLABLES["en"])),
        (2, "qqq xxx"),
        (3, "42"),
        (4, None),
    ]
    with pytest.warns(UserWarning, match="fitted model"):
        assert rows_of(
            corpus_pipeline.identify_languages(
                spark, create_documents_df(spark, rows), ""
            ),
            "doc_id",
        ) == [(1,), (2,)]
    model = fit_language_model(create_documents_df(spark, generate_clean_rows()))
    assert rows_of(
        corpus_pipeline.identify_languages(
            spark, create_documents_df(spark, rows), "", model
        ),
        "doc_id",
    ) == [(1,)]


def test_shard_stage_creates_multiple_shards_within_size_limit(spark):
    sharded_df = corpus_pipeline.shard(
        spark, create_documents_df(spark, generate_clean_rows()), "", max_bytes=50_000
    )
    shard_sizes = rows_of(
        sharded_df.groupBy("shard").agg(F.count("*"), F.sum(F.octet_length("text")))
    )
    assert len(shard_sizes) >= 8 and sum(n_docs for _, n_docs, _ in shard_sizes) == 600
    assert all(n_bytes <= 50_000 for *_, n_bytes in shard_sizes)


def test_empty_corpus_produces_no_shards(outcome):
    assert outcome[0]["empty"].isEmpty()
