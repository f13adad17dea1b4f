"""Test suffix array ordering, and check line deduplication against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, takewhile

import pytest

from fishladder.llm import suffix_array
from fishladder.llm.line_dedup import drop_repeated_runs
from fishladder.operators import skew
from fishladder.scratch import Workspace, create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import run_checks_concurrently, sort_rows, rows_of


def generate_overlapping_documents() -> list[list[str]]:
    """Generate documents with few distinct lines and long runs partially copied from earlier documents."""
    rng = random.Random(3)
    docs = [["a"] * 21, ["a", "bb"] * 9]
    for i in range(40):
        source = rng.choice(docs)
        new_lines = rng.choices(
            ["a", "bb", "ccc", "", f"once {i}"], [5, 5, 5, 2, 1], k=rng.randint(1, 6)
        )
        docs.append(
            (
                new_lines[:3]
                + source[rng.randrange(3) :][: rng.randint(1, 24)]
                + new_lines[3:]
            )[:27]
        )
    return [*docs, docs[5], docs[5]]


def brute_force_line_dedup(
    docs: list[list[str]], min_chars: int, min_lines: int, common_count: int = 10
) -> list[tuple]:
    line_counts = Counter(line for lines in docs for line in lines)
    seen_suffixes, results = [], []
    for doc_id, lines in enumerate(docs):
        removed_indices = set()
        for start in range(len(lines)):
            suffix = lines[start:]
            common_prefixes = (
                list(takewhile(lambda pair: pair[0] == pair[1], zip(suffix, other)))
                for other in seen_suffixes
            )
            lcp_length = max(map(len, common_prefixes), default=0)
            if (
                lcp_length >= min_lines
                and len("".join(suffix[:lcp_length])) >= min_chars
            ):
                removed_indices |= set(range(start, start + lcp_length))
            frequent_run = list(
                takewhile(
                    lambda line: line_counts[line] >= common_count, suffix[:lcp_length]
                )
            )
            if len(frequent_run) >= min_lines and any(
                map(str.isalnum, "".join(frequent_run))
            ):
                removed_indices |= set(range(start, start + len(frequent_run)))
            seen_suffixes.append(suffix)
        results.append(
            (
                doc_id,
                "\n".join(
                    line
                    for line_index, line in enumerate(lines)
                    if line_index not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return results


def collect_sorted_suffixes(spark) -> list[list[str]]:
    docs = [
        [line for line in lines if not line.startswith("once")]
        for lines in generate_overlapping_documents()
    ]
    rows = [
        (doc_key, 0, line_index, line)
        for doc_key, lines in enumerate(docs)
        for line_index, line in enumerate(lines)
    ]
    with Workspace(spark, "test") as workspace:
        lines_df = create_small_df(
            spark, rows, "doc_key long, text_key long, line int, digest string"
        )
        entries = rows_of(
            suffix_array.build_suffix_array(lines_df, workspace).entries,
            "rank",
            "doc_key",
            "line",
        )
    assert [rank for rank, *_ in entries] == list(
        range(len({tuple(docs[row[0]][row[2] :]) for row in rows}))
    )
    return [docs[doc_key][line_index:] for _, doc_key, line_index in entries]


LONG = generate_text("first", 12)
OTHER = generate_text("second", 12)
EXAMPLE_DOCS = [
    (1, f"{LONG}\n}}\n{OTHER}"),
    (2, f"new\n{LONG}\n}}\nnewer\n}}"),
    (3, f"{LONG}\n}}\n{OTHER}"),
    (None, f"{OTHER}\nlast"),
    (4, f"{LONG}\r\n{LONG} "),
]
DOCS_WITH_FOOTERS = [
    *(
        (doc_id, f"title {doc_id}\nRead more\n--\nbody {doc_id}\n}}")
        for doc_id in range(8)
    ),
    (8, "eighth\nYes.\nRead more\n--"),
    (9, "ninth\nYes.\nRead more\n--"),
    *[(10, "Yes.\ntenth")] * 10,
]


@pytest.fixture(scope="module")
def results(spark):
    overlapping_df = create_documents_df(
        spark, enumerate(map("\n".join, generate_overlapping_documents()))
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "HEAD_LINES", 3)
        patch.setattr(suffix_array, "MAX_RANKS_PER_BLOCK", 16)
        patch.setattr(suffix_array, "BLOCKS_PER_MERGE", 8)
        patch.setattr(skew, "MAX_BROADCAST_ROWS", 60)
        return run_checks_concurrently(
            {
                "ranks": lambda: collect_sorted_suffixes(spark),
                "tangled": lambda: drop_repeated_runs(
                    overlapping_df, min_chars=12, min_lines=7
                ),
                "none common": lambda: drop_repeated_runs(
                    overlapping_df, 12, 7, common_count=1000
                ),
                "some common": lambda: drop_repeated_runs(
                    overlapping_df, 12, 1, common_count=100
                ),
                "worked": lambda: drop_repeated_runs(
                    create_documents_df(spark, EXAMPLE_DOCS + make_edge_case_rows()),
                    min_chars=50,
                ),
                "footed": lambda: drop_repeated_runs(
                    create_documents_df(spark, DOCS_WITH_FOOTERS), min_chars=50
                ),
                "by default": lambda: drop_repeated_runs(overlapping_df),
                "empty": lambda: drop_repeated_runs(create_documents_df(spark, [])),
            }
        )


def test_suffix_array_lists_distinct_suffixes_in_sorted_order(results):
    suffixes = results["ranks"].result()
    alphabet = list(dict.fromkeys(suffix[0] for suffix in suffixes))
    assert all(
        previous < current
        for previous, current in pairwise(
            list(map(alphabet.index, suffix)) for suffix in suffixes
        )
    )


def test_removes_later_duplicates_of_long_runs(results):
    actual = rows_of(results["tangled"].result(), "doc_id", "text", "n_lines_removed")
    assert actual == brute_force_line_dedup(
        generate_overlapping_documents(), min_chars=12, min_lines=7
    )


@pytest.mark.parametrize(
    ("case", "min_lines", "common_count"),
    [("none common", 7, 1000), ("some common", 1, 100)],
)
def test_removes_runs_of_rare_lines_only_when_length_thresholds_are_met(
    results, case, min_lines, common_count
):
    actual = rows_of(results[case].result(), "doc_id", "text", "n_lines_removed")
    assert actual == brute_force_line_dedup(
        generate_overlapping_documents(), 12, min_lines, common_count
    )


def test_removes_short_lines_only_within_long_runs_and_preserves_edge_case_rows(
    results,
):
    deduplicated_df = results["worked"].result()
    expected = [
        (1, EXAMPLE_DOCS[0][1], 0),
        (2, "new\nnewer\n}", 2),
        (3, "", 3),
        (None, "last", 1),
        (4, EXAMPLE_DOCS[4][1], 0),
        *((*row, 0) for row in make_edge_case_rows()),
    ]
    assert rows_of(deduplicated_df, "doc_id", "text", "n_lines_removed") == sort_rows(
        expected
    )
    assert deduplicated_df.where("doc_id = 2").first().removed_runs == [(1, 3)]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_removes_short_boilerplate_but_keeps_rare_duplicates_and_standalone_punctuation(
    results,
):
    assert rows_of(results["footed"].result(), "doc_id", "text", "removed_runs") == [
        (*DOCS_WITH_FOOTERS[0], []),
        *(
            (doc_id, f"title {doc_id}\nbody {doc_id}\n}}", [{"start": 1, "stop": 3}])
            for doc_id in range(1, 8)
        ),
        (8, "eighth\nYes.", [{"start": 2, "stop": 4}]),
        (9, "ninth\nYes.", [{"start": 2, "stop": 4}]),
        *[(10, "Yes.\ntenth", [])] * 10,
    ]


def test_keeps_only_first_occurrence_of_each_line_by_default(results):
    input_lines = [
        line for doc in generate_overlapping_documents() for line in doc if line
    ]
    rows = rows_of(results["by default"].result(), "doc_id", "text")
    output_lines = [line for _, text in rows for line in text.split("\n") if line]
    assert output_lines == list(dict.fromkeys(input_lines))


def test_empty_input_returns_empty_output(results):
    assert results["empty"].result().isEmpty()
