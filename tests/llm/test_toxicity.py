"""Tests Viterbi decoding against exhaustive search, and toxicity scores on held-out and obfuscated texts.

The insults and their obfuscated variants are synthetic test data.
"""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from fishladder.llm import deobfuscation, queries, toxicity
from fishladder.llm.deobfuscation import deobfuscate, build_lattice, viterbi
from fishladder.llm.documents import read_table
from fishladder.llm.toxicity import fit_toxicity_model, score_toxicity
from fishladder.scratch import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of, get_sample_study_dir

INSULTS = ["idiot", "stupid", "loser", "fool"]
OBFUSCATED_INSULTS = {
    "You 1d10t!": "you idiot!",
    "$tup!d": "stupid",
    "st*pid": "stupid",
    "l o s e r": "loser",
    "s.t.u.p.i.d.": "stupid.",
    "id-iot": "idiot",
    "stuuuupiiid": "stupid",
    "fooooool": "fool",
    "l 0 5 3 r": "loser",
    "l000ser": "loser",
    "іdіоt": "idiot",
    "y o u a r e s t u p i d": "you are stupid",
    "idiiot": "idiot",
    "stuppid": "stupid",
    "i. d. i. o. t": "idiot",
    "l  o  s  e  r": "loser",
    "s - t - u - p - i - d": "stupid",
}


def labels(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, toxic int"), "text"
    )


@pytest.fixture(scope="module")
def model(spark):
    phrases = [
        INSULTS[doc_id // 5 % 4] if doc_id % 5 == 0 else "well known"
        for doc_id in range(400)
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)} you are {phrase}")
        for doc_id, phrase in enumerate(phrases)
    ]
    label_rows = [
        (doc_id, int(phrase in INSULTS)) for doc_id, phrase in enumerate(phrases)
    ]
    label_rows += [(0, 0), (1, None), (None, 1), (77_777, 1), (9000, 0), (9020, 0)]
    return fit_toxicity_model(
        create_documents_df(spark, rows + make_edge_case_rows()),
        labels(spark, label_rows),
    )


@pytest.mark.parametrize(
    "written", ["1d10t", "$tu-p!d!", "f.o.o.l", "looos3r", "b* d3", "a$$$"]
)
def test_viterbi_finds_minimum_cost_path(model, written):
    def compute_path_cost(path):
        total = sum(channel_cost for _, channel_cost in path)
        context = 0
        for symbol in map(
            deobfuscation.symbol, "".join(decoded for decoded, _ in path) + " "
        ):
            ngram = context % 28**3 * 28 + symbol
            total += float(model.characters[ngram]) if ngram else 0
            context = ngram if symbol else 0
        return total

    best_path = min(product(*build_lattice(written)), key=compute_path_cost)
    assert viterbi(written, memoryview(model.characters)) == "".join(
        decoded for decoded, _ in best_path
    )


def test_character_model_probabilities_sum_to_one(model):
    assert np.exp(-model.characters).reshape(-1, deobfuscation.N_SYMBOLS).sum(
        axis=1
    ) == pytest.approx(1, abs=1e-4)


def test_restores_obfuscated_text_and_preserves_plain_text(spark, model):
    plain_texts = [
        "well-known",
        "in 1984, $5 or 3.5 * 2!",
        "you are\nwell!!!",
        "а с о, мир",
        "1.0.5",
        "",
        "well, fool",
    ]
    expected = OBFUSCATED_INSULTS | {text: text for text in plain_texts} | {None: ""}
    restored_df = deobfuscate(
        create_documents_df(spark, enumerate(expected)), model.characters
    )
    assert dict(rows_of(restored_df, "text", "restored_text")) == expected


def test_balanced_brackets_are_not_decoded_as_letters(spark):
    character_model = deobfuscation.fit_character_model(
        create_documents_df(spark, [(1, "hello chello idiot well known fool " * 20)])
    )
    texts = ["(hello)", "(1d10t)", '"(well known)"', "((fool))."]
    expected = ["(hello)", "(idiot)", '"(well known)"', "((fool))."]
    assert deobfuscation.restore_texts(pa.array(texts), character_model) == expected
    assert "c" in dict(build_lattice("(reep")[0])


def test_collapsing_double_letter_costs_more_than_collapsing_longer_run():
    def get_deletion_costs(text):
        return [
            cost
            for candidates in build_lattice(text)
            for decoded, cost in candidates
            if not decoded
        ]

    assert (
        get_deletion_costs("worthless")
        == get_deletion_costs("ooze")
        == [deobfuscation.DOUBLING_COST]
    )
    assert (
        get_deletion_costs("looose")
        == get_deletion_costs("ooops")
        == [deobfuscation.REPETITION_COST] * 2
    )


def test_detects_single_obfuscated_insult_regardless_of_text_length(spark, model):
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)} {insult}")
        for doc_id, insult in enumerate(OBFUSCATED_INSULTS)
    ]
    rows += [(100, generate_text("long", 120_000) + " l0s3r")]
    scored_df = score_toxicity(
        with_conflicting_columns(
            create_documents_df(spark, rows + make_edge_case_rows()), "score"
        ),
        model,
    )
    actual = rows_of(scored_df, "doc_id", "predicted", "score")
    assert [predicted for _, predicted, _ in actual] == [1] * len(rows) + [0] * len(
        make_edge_case_rows()
    )
    assert all(0 < score <= 1 for *_, score in actual)
    assert_conflicting_columns_preserved(scored_df)


def test_noisy_or_fit_is_at_least_as_good_as_grid_search():
    toxic = [[0]] * 9 + [[0, 1]] * 4 + [[1]] * 3 + [[]] * 2
    clean = [[0]] * 2 + [[1]] * 6 + [[]] * 40
    weights, leak = toxicity._fit_noisy_or(
        pa.array(toxic), np.array([2, 6]), len(clean)
    )

    def compute_log_posterior(w0, w1, leak_rate):
        """Return the log-likelihood plus the prior: one toxic pseudo-example and an L1 penalty, doubled for the leak."""
        rates = [
            [
                leak_rate + w0 * (0 in features) + w1 * (1 in features)
                for features in examples
            ]
            for examples in ([*toxic, []], clean)
        ]
        return (
            sum(np.log(-np.expm1(-rate)) for rate in rates[0])
            - sum(rates[1])
            - w0
            - w1
            - 2 * leak_rate
        )

    grid = np.meshgrid(
        np.linspace(0, 3, 90), np.linspace(0, 1, 60), np.linspace(0.005, 0.3, 60)
    )
    assert (
        compute_log_posterior(*weights, leak)
        >= compute_log_posterior(*grid).max() - 1e-3
    )


def test_model_without_training_data_predicts_non_toxic(spark):
    empty_model = fit_toxicity_model(create_documents_df(spark, []), labels(spark, []))
    assert rows_of(
        score_toxicity(create_documents_df(spark, [(1, "1d10t")]), empty_model),
        "predicted",
    ) == [(0,)]
    assert score_toxicity(create_documents_df(spark, []), empty_model).isEmpty()


def test_held_out_f1_score_exceeds_threshold(spark):
    data_dir = get_sample_study_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = rows_of(scored_df, "doc_id", "held_out", "toxic", "predicted")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    toxic, predicted = np.array([row[2:] for row in rows if row[1]]).T
    assert 2 * (toxic @ predicted) / (toxic.sum() + predicted.sum()) > 0.85
