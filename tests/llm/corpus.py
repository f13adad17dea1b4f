"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishladder.scratch import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "address bucket class count digest doc_key document draw found key kept line lines margin_0 node rank row runs "
    "salt slot text_key tokens weight a.b"
).split()


def generate_text(
    seed: object, n_words: int, syllables: str = "ba de fi go ku la me ni po ru sa te"
) -> str:
    """Generate random words deterministically from ``seed``."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, *indices: int) -> str:
    """Replace the words at the given indices with placeholder tokens."""
    return " ".join(
        f"x{indices[0]}x{index}" if index in indices else word
        for index, word in enumerate(text.split())
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows covering null, empty, wordless and very long texts, duplicate rows, and duplicate and null IDs."""
    texts = [
        None,
        "",
        " \n\t",
        "?!",
        "12 34",
        "𝔘 \0 é",
        "z" * 70_000,
        generate_text("long", 120_000),
    ]
    duplicate_row = (first_id + 20, generate_text("repeated", 30))
    return [
        *enumerate(texts, start=first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 21, generate_text("reused", 30)),
        (first_id + 21, generate_text("reused again", 30)),
        (None, generate_text("nameless", 30)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows, padded with nulls, plus conflicting columns."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), row[1] and len(row[1]) or None) for row in rows
    ]
    return with_conflicting_columns(
        create_small_df(spark, padded_rows, DOCUMENT_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add pass-through columns that operators must not read or modify.

    The columns are maps, which Spark can neither hash nor compare.
    """
    missing_names = (
        name for name in (*CONFLICTING_COLUMNS, *extra_names) if name not in df.columns
    )
    return df.select(
        "*",
        *(F.create_map(F.lit(1), F.lit(name)).alias(name) for name in missing_names),
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged in the first row."""
    row = result.first()
    assert [row[name] for name in CONFLICTING_COLUMNS] == [
        {1: name} for name in CONFLICTING_COLUMNS
    ]


def tokenize_words(text: str | None) -> list[str]:
    """Split text into words using a regular expression."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def shingles_of(text: str | None) -> Counter:
    """Return the multiset of five-word shingles in ``text``."""
    words = tokenize_words((text or "").lower())
    if not words:
        return Counter([text] if text else [])
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
