"""Test license scanning against brute-force alignment of every template with every document."""

from __future__ import annotations

import random

import duckdb
import pytest

from fishladder.llm import queries
from fishladder.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from fishladder.llm.licenses import scan_licenses
from fishladder.operators import skew
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import sort_rows, rows_of, get_sample_study_dir


def brute_force_license_matches(text: str, template: LicenseTemplate) -> list[tuple]:
    words = tokenize_words(text)
    template_words = tokenize_words(template.text)
    best_by_end = {}
    for start in range(len(words)):
        row = list(range(len(template_words) + 1))
        for end in range(
            start + 1, min(start + 2 * len(template_words), len(words)) + 1
        ):
            prev_row, row = row, [end - start]
            for i, word in enumerate(template_words):
                row.append(
                    min(
                        prev_row[i] + (word != words[end - 1]),
                        prev_row[i + 1] + 1,
                        row[-1] + 1,
                    )
                )
            best_by_end[end] = min(
                best_by_end.get(end, (row[-1], end, -start)), (row[-1], end, -start)
            )
    matches, matched_positions = [], set()
    for edits, end, negated_start in sorted(best_by_end.values()):
        if 100 * (len(template_words) - edits) >= template.min_percent * len(
            template_words
        ) and matched_positions.isdisjoint(range(-negated_start, end)):
            matched_positions.update(range(-negated_start, end))
            matches.append(
                (
                    -negated_start,
                    end + negated_start,
                    template.name,
                    1 - edits / len(template_words),
                )
            )
    return matches


def collect_license_matches(
    spark, texts: list[str], *fields: str, **scan_options
) -> list[list[tuple]]:
    scanned_rows = (
        scan_licenses(create_documents_df(spark, enumerate(texts)), **scan_options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [tuple(match[name] for name in fields) for match in row.licenses]
        for row in scanned_rows
    ]


@pytest.mark.parametrize(
    ("gram_words", "max_broadcast"), [(3, skew.MAX_BROADCAST_ROWS), (8, 1)]
)
def test_ngram_voting_matches_brute_force(
    spark, monkeypatch, gram_words, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast)
    rng = random.Random(0)
    vocabulary = "a b c d e f".split()
    template_specs = [
        (1, 100),
        (2, 100),
        (3, 100),
        (5, 80),
        (9, 60),
        (12, 80),
        (20, 75),
    ]
    templates = [
        LicenseTemplate(
            f"t{n}", "own", " ".join(rng.choices(vocabulary, k=n)), min_percent
        )
        for n, min_percent in template_specs
    ]
    templates.append(LicenseTemplate("stutter", "own", "a a a a a a", 80))

    def apply_random_edits(text: str) -> str:
        word_variants = (
            [word] * 20 + ["", "x", f"{word} {rng.choice(vocabulary)}"]
            for word in text.split()
        )
        return " ".join(map(rng.choice, word_variants))

    texts = [
        " ".join(
            apply_random_edits(rng.choice(templates).text)
            for _ in range(rng.randint(1, 8))
        )
        for _ in range(60)
    ]
    expected = [
        sorted(
            match
            for template in templates
            for match in brute_force_license_matches(text, template)
        )
        for text in texts
    ]
    fields = ("first_word", "n_words", "template", "score")
    assert (
        collect_license_matches(
            spark, texts * 2, *fields, templates=templates, gram_words=gram_words
        )
        == expected * 2
    )
    assert sum(score < 1 for matches in expected for *_, score in matches) > 50


def test_detects_standard_notices_when_reworded_and_wrapped_in_comments(spark):
    texts = []
    for notice in NOTICES:
        words = notice.text.upper().split()
        words[4:5], words[12:12], words[20] = [], ["ACME", "Ltd"], "changed"
        texts.append(
            f"{generate_text(notice.name, 50)}\n"
            + "\n * ".join(words)
            + f"\n{generate_text(notice.label, 50)}"
        )
    for notice, matches in zip(
        NOTICES,
        collect_license_matches(spark, texts, "template", "first_word", "score"),
        strict=True,
    ):
        ((name, first_word, score),) = [
            match for match in matches if match[0].endswith("notice")
        ]
        assert (name, first_word) == (notice.name, 50) and 0.8 <= score < 1


def test_license_names_match_exact_tokens_with_verbatim_excerpts(spark):
    texts = [
        "Été: MIT-License; mit\nlicense",
        "GNU Lesser General Public License",
        "Licensed under CC BY-NC 4.0.",
        "permit license, mit licenses, general license, the mit",
        "license",
    ]
    assert collect_license_matches(spark, texts, "first_word", "label", "excerpt") == [
        [(1, "mit", "MIT-License"), (3, "mit", "mit\nlicense")],
        [
            (1, "lgpl", "Lesser General Public License"),
            (2, "gpl", "General Public License"),
        ],
        [(2, "cc-by-nc", "CC BY-NC 4.0")],
        [],
        [],
    ]


def test_preserves_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "Apache License " * 5000),
        *[(2, f"{generate_text(2, 100_000)} MIT License")] * 2,
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(
            create_documents_df(spark, rows), "licenses", "result", "spans"
        )
    )
    expected_match_counts = {1: 5000, 2: 1}
    assert rows_of(
        scanned_df.selectExpr("doc_id", "n_words", "size(licenses)")
    ) == sort_rows(
        (doc_id, len(tokenize_words(text)), expected_match_counts.get(doc_id, 0))
        for doc_id, text in rows
    )
    assert_conflicting_columns_preserved(scanned_df)
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_rejects_invalid_templates(spark):
    for templates in (
        [],
        [LicenseTemplate("mute", "none", "?!")],
        [LicenseTemplate("lax", "any", "some words", 0)],
    ):
        with pytest.raises(ValueError, match="template"):
            scan_licenses(create_documents_df(spark, []), templates)
    assert len({template.name for template in TEMPLATES}) == len(TEMPLATES)


def test_license_query_matches_reference_sql_and_adds_labels(spark):
    data_dir = get_sample_study_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(queries.COMMON_LICENSE_NAMES_SQL).fetchall()
    rows = rows_of(queries.license_mentions(spark, data_dir))
    assert [row[:6] for row in rows] == sort_rows(expected)
    assert all(
        set(base_labels.split(",")) - {""} <= set(labels.split(","))
        for *_, base_labels, labels, _ in rows
    )
    assert {(bool(labels), score) for *_, labels, score in rows} == {
        (False, 0),
        (True, 1),
    }
    assert {"cc-by-nc", "all-rights-reserved"} <= {labels for *_, labels, _ in rows}
