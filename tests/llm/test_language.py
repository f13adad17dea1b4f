"""Test language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from fishladder.llm import language, queries
from fishladder.llm.documents import read_table
from fishladder.llm.language import (
    BinaryProblem,
    LanguageModel,
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of, get_sample_study_dir

# Languages in the same family differ by only two syllables.
SYLLABLES = {
    "da": "sk en er og til hed øj æg",
    "sv": "sk en er og til hed ön är",
    "nb": "sk en er og til hed øy kk",
    "es": "la de os ra men te ción ñi",
    "pt-BR": "la de os ra men te ção nh",
    "ru": "по ст на ов ли ть",
    "zz": "语 言 文 字",
}


def generate_samples(seed: str, n_texts: int, n_words: int) -> list[tuple]:
    return [
        (doc_id, generate_text((seed, lang, doc_id), n_words, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for doc_id in range(n_texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "fr"),
        (2, "123", "it"),
        (3, "letters", "und"),
        *make_edge_case_rows(),
    ]
    return fit_language_model(
        create_documents_df(spark, generate_samples("learn", 80, 25) + invalid_rows),
        max_examples=50,
    )


def test_similar_languages_get_pairwise_classifiers(model):
    assert model.families == [("da", "nb", "sv"), ("es", "pt-BR"), ("ru",), ("zz",)]
    assert (
        BinaryProblem(("da",), ("sv",)) in model.machines
        and BinaryProblem(("da",), ("es",)) not in model.machines
    )


def test_identifies_unseen_texts_ignoring_input_labels(spark, model):
    rows = [
        (doc_id, text, "wrong", lang)
        for doc_id, text, lang in generate_samples("judge", 20, 30)
    ]
    rows += [
        (
            -1,
            generate_text(1, 200, SYLLABLES["es"])
            + " "
            + generate_text(2, 90_000, SYLLABLES["sv"]).upper(),
            None,
            "sv",
        )
    ]
    predictions = rows_of(
        identify_language(create_documents_df(spark, rows), model),
        "source",
        "lang_pred",
        "score",
    )
    assert all(
        expected == predicted and 0.25 < score <= 1
        for expected, predicted, score in predictions
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_language(
        with_conflicting_columns(
            create_documents_df(spark, make_edge_case_rows()), "score", "lang_pred"
        ),
        model,
    )
    predictions = rows_of(predictions_df, "text", "lang_pred", "score")
    assert len(predictions) == len(make_edge_case_rows())
    for text, lang, score in predictions:
        assert (
            lang in SYLLABLES
            if any(map(str.isalpha, text or ""))
            else (lang, score) == ("und", 0)
        )
    assert_conflicting_columns_preserved(predictions_df)


def test_filters_out_low_confidence_documents(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            (1, generate_text(1, 40, SYLLABLES["ru"])),
            (2, "qqq xxx"),
            (3, "42"),
            (4, None),
        ],
    )
    filtered_df = filter_by_language_score(docs_df, model, min_score=0.8)
    assert (
        rows_of(filtered_df, "doc_id") == [(1,)]
        and filtered_df.dtypes == docs_df.dtypes
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "word", "en")], ("en", 1))]
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    trivial_model = fit_language_model(create_documents_df(spark, rows))
    assert rows_of(
        identify_language(create_documents_df(spark, [(1, "mot")]), trivial_model),
        "lang_pred",
        "score",
    ) == [expected]
    assert identify_language(create_documents_df(spark, []), trivial_model).isEmpty()


def test_scales_to_150_languages_with_few_classifiers(spark):
    def generate_rows(seed: str, n_texts: int) -> list[tuple]:
        alphabets = {
            f"x{i}": " ".join(chr(0x4E00 + 4 * i + offset) for offset in range(6))
            for i in range(150)
        }
        return [
            (0, generate_text((seed, i), 20, alphabet), lang, lang)
            for lang, alphabet in alphabets.items()
            for i in range(n_texts)
        ]

    large_model = fit_language_model(
        create_documents_df(spark, generate_rows("learn", 3))
    )
    predictions = rows_of(
        identify_language(
            create_documents_df(spark, generate_rows("judge", 1)), large_model
        ),
        "source",
        "lang_pred",
    )
    assert len(large_model.machines) < 1000 and all(
        expected == predicted for expected, predicted in predictions
    )


def test_svm_weights_match_exact_optimum():
    texts = [
        generate_text(seed, 6, SYLLABLES[lang])
        for lang in ("da", "sv")
        for seed in range(30)
    ]
    features = language._ngram_features(pa.array(texts)).astype(float)
    labels = np.repeat([1, -1], 30)
    sparse_features = pa.Table.from_struct_array(
        language._sparse_features(pa.array(texts))
    ).to_pydict()
    fitted = language._fit_linear_svm(
        pa.table(
            sparse_features | {"contest": [0] * 60, "sign": labels, "draw": range(60)}
        )
    )

    # Given the active set (examples inside the margin), the optimum is the solution of a linear system.
    active_mask = np.ones(60, bool)
    previous_mask = None
    while not np.array_equal(active_mask, previous_mask):
        support_vectors = features[active_mask]
        ridge = np.eye(active_mask.sum()) / (2 * language.SVM_COST)
        exact_weights = support_vectors.T @ np.linalg.solve(
            support_vectors @ support_vectors.T + ridge, labels[active_mask]
        )
        active_mask, previous_mask = (
            labels * (features @ exact_weights) < 1,
            active_mask,
        )
    assert np.frombuffer(fitted["weights"][0].as_py(), np.float32) == pytest.approx(
        exact_weights, abs=2e-3
    )


def test_tie_resolves_to_first_language():
    zero_weight_model = LanguageModel(
        [("da", "sv")],
        {BinaryProblem(("da",), ("sv",)): np.zeros((1 << language.FEATURE_BITS) + 1)},
    )
    assert zero_weight_model.predict(pa.array(["og"])).to_pylist() == [
        {"lang_pred": "da", "score": 0.5}
    ]


def test_held_out_documents_are_identified(spark):
    data_dir = get_sample_study_dir("sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    rows = rows_of(predictions_df, "doc_id", "held_out", "lang", "lang_pred")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in rows
    )
    is_correct = [
        lang == predicted for _, held_out, lang, predicted in rows if held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)
