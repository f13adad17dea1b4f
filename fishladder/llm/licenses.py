"""Detect license names and notices in full texts using diagonal voting.

1. Join the rolling hash of every word n-gram to an index of n-gram positions in the templates.
2. Count each hit as a vote for its *diagonal*: its text position minus its template position. An exact match
   puts all its votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one.
3. Merge nearby diagonals into bands. Each band with enough votes defines a candidate span of the text.
4. Align the span's words with the template's to compute the exact edit distance.

An edit affects at most n of a template's n-grams, and n is chosen so that at least one remains intact. Voting
therefore has no false negatives, and alignment removes all false positives, even with hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fishladder.llm.batches import enumerate_runs, iter_slices, make_text_udf
from fishladder.llm.documents import KEY, key_columns
from fishladder.llm.license_templates import TEMPLATES, LicenseTemplate
from fishladder.llm.sieve import split_by_bloom_filter
from fishladder.llm.words import WordBatch, encode_utf8, phrase_hashes
from fishladder.operators import skew
from fishladder.operators.blocks import running_frame
from fishladder.scratch import create_small_df, spool

NGRAM_WORDS = 3

_DOC_KEY, _TEXT_KEY = KEY
_MATCH_FIELDS = "first_word: long, n_words: long, template: string, label: string, score: double, excerpt: string"
_RESULT_SCHEMA = f"n_words long, licenses array<struct<{_MATCH_FIELDS}>>"


class _CompiledTemplate:
    """A tokenized template with its n-gram hashes, maximum edit distance and vote threshold."""

    def __init__(self, template: LicenseTemplate, gram_words: int) -> None:
        words = WordBatch([template.text.encode()])
        self.template = template
        self.words = words.spell(0, words.counts[0])
        if not self.words or not 0 < template.min_percent <= 100:
            raise ValueError(
                f"template {template.name!r} needs a word, and a percentage above 0 and up to 100"
            )
        self.max_edits = len(self.words) * (100 - template.min_percent) // 100
        self.width = min(gram_words, len(self.words) // (self.max_edits + 1))
        self.grams = phrase_hashes(
            words.hashes(), np.arange(len(self.words) - self.width + 1), self.width
        )
        self.min_votes = len(self.grams) - self.width * self.max_edits


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches in the text, ordered by start position.

    Each match has ``first_word`` (zero-based), ``n_words``, the ``template`` name, its ``label``, the verbatim
    ``excerpt``, and a ``score`` of 1 - edit distance / template word count. Matches of different templates may
    overlap. Among overlapping matches of the same template, the one with the fewest edits is kept, with ties
    broken by earliest end and then by shortest length.

    Null and empty texts have no words and no licenses, and text length is unlimited. Each input row produces one
    output row with its other columns preserved, including duplicates and rows without an id. Empty input produces
    empty output.

    Args:
        gram_words: N-gram size used for voting, reduced for short templates or those that allow many edits.
            It does not affect the results.
    """
    compiled_templates = [
        _CompiledTemplate(template, gram_words) for template in templates
    ]
    if not compiled_templates:
        raise ValueError("there is no template to look for")
    keyed_docs = docs.select(F.struct("*").alias("document"), *key_columns())
    spans = spool(
        _find_candidate_spans(_count_diagonal_votes(keyed_docs, compiled_templates)),
        "license-spans",
    )
    return_type = DataType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def verify(texts: pa.Array, spans_by_text: pa.Array) -> pa.Array:
        spans_iter = iter(spans_by_text.to_pylist())
        results = []
        for (batch,) in iter_slices(texts):
            results += _verify_spans(
                encode_utf8(batch),
                list(islice(spans_iter, len(batch))),
                compiled_templates,
            )
        return pa.array(results, arrow_type)

    scanned = _with_spans(keyed_docs, spans).select(
        "document", verify("document.text", "spans").alias("result")
    )
    passthrough_cols = (
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in return_type.names
    )
    return scanned.select(*passthrough_cols, "result.*")


def _count_diagonal_votes(
    keyed_docs: DataFrame, compiled_templates: Sequence[_CompiledTemplate]
) -> DataFrame:
    """Count the ``votes`` per distinct text, ``template`` and ``diagonal``."""
    widths = sorted({compiled.width for compiled in compiled_templates})
    hash_udf = make_text_udf(
        lambda texts: _rolling_hashes(texts, widths), "array<long>"
    )
    ngrams = keyed_docs.select(
        _TEXT_KEY, F.posexplode(hash_udf("document.text")).alias("index", "gram")
    )
    hits = skew.lookup(
        ngrams,
        _build_template_index(keyed_docs.sparkSession, compiled_templates),
        ["gram"],
        [_TEXT_KEY, "index"],
    )
    diagonal = F.expr(f"index DIV {len(widths)} - place").alias("diagonal")
    hits_by_diagonal = hits.groupBy(
        _TEXT_KEY, "template", "length", "max_edits", "min_votes", diagonal
    )
    return hits_by_diagonal.agg(F.count_distinct("place").alias("votes"))


def _rolling_hashes(texts: pa.Array, widths: Sequence[int]) -> pa.Array:
    """Hash the n-gram of each width starting at each word, truncating n-grams at the end of the text."""
    words = WordBatch(encode_utf8(texts))
    text_indices, positions = enumerate_runs(words.counts)
    lengths = np.minimum((words.counts[text_indices] - positions)[:, None], widths)
    hashes = phrase_hashes(
        words.hashes(), np.arange(len(text_indices))[:, None], lengths
    )
    return pa.ListArray.from_arrays(
        (words.offsets * len(widths)).astype(np.int32), hashes.ravel().view(np.int64)
    )


def _build_template_index(
    spark: SparkSession, compiled_templates: Sequence[_CompiledTemplate]
) -> DataFrame:
    rows = [
        (
            ngram_hash,
            template_id,
            position,
            len(compiled.words),
            compiled.max_edits,
            compiled.min_votes,
        )
        for template_id, compiled in enumerate(compiled_templates)
        for position, ngram_hash in enumerate(compiled.grams.view(np.int64).tolist())
    ]
    return create_small_df(
        spark,
        rows,
        "gram long, template int, place int, length int, max_edits int, min_votes int",
    )


def _find_candidate_spans(votes: DataFrame) -> DataFrame:
    """For each band of diagonals with enough votes, return the word span that covers all its possible matches."""
    diagonal = F.col("diagonal")
    max_edits = F.col("max_edits")
    diagonal_window = Window.partitionBy(_TEXT_KEY, "template").orderBy(diagonal)
    return (
        votes.withColumn(
            "is_apart", diagonal - F.lag(diagonal).over(diagonal_window) > max_edits
        )
        .withColumn("band", F.count_if("is_apart").over(running_frame(diagonal_window)))
        .groupBy(_TEXT_KEY, "template", "band", "min_votes")
        .agg(
            F.sum("votes").alias("votes"),
            F.min(diagonal - max_edits).alias("start"),
            F.max(diagonal + F.col("length") + max_edits).alias("stop"),
        )
        .where(F.col("votes") >= F.col("min_votes"))
        .select(_TEXT_KEY, "template", "start", "stop")
    )


def _with_spans(keyed_docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join the materialized spans onto their documents.

    If there are too many spans to broadcast, a Bloom filter limits the shuffle to documents that may have spans.
    """
    sorted_spans = F.sort_array(F.collect_list(F.array("template", "start", "stop")))
    spans_by_text = spans.groupBy(_TEXT_KEY).agg(sorted_spans.alias("spans"))
    if spans.count() <= skew.MAX_BROADCAST_ROWS:
        return keyed_docs.join(F.broadcast(spans_by_text), _TEXT_KEY, "left")
    candidates, unmatched = split_by_bloom_filter(keyed_docs, spans, [_TEXT_KEY])
    joined = skew.salted_join(
        candidates, spans_by_text, [_TEXT_KEY], [_DOC_KEY], "left"
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _verify_spans(
    texts: list[bytes],
    spans_by_text: list[list | None],
    compiled_templates: Sequence[_CompiledTemplate],
) -> Iterator[tuple]:
    """Yield each text's word count and the verified matches within its candidate spans."""
    words = WordBatch(texts)
    text_buffer = b" ".join([b"", *texts])
    for offset, n_words, spans in zip(
        words.offsets[:-1].tolist(), words.counts.tolist(), spans_by_text, strict=True
    ):
        matches = []
        for template_id, start, stop in _merge_overlapping_spans(spans or (), n_words):
            compiled = compiled_templates[template_id]
            for first, end, edits in _find_template_matches(
                words.spell(offset + start, offset + stop), compiled
            ):
                excerpt = text_buffer[
                    words.starts[offset + start + first] : words.stops[
                        offset + start + end - 1
                    ]
                ]
                name, label, *_ = compiled.template
                score = 1 - edits / len(compiled.words)
                matches.append(
                    (
                        start + first,
                        end - first,
                        name,
                        label,
                        score,
                        excerpt.decode(errors="replace"),
                    )
                )
        yield n_words, sorted(matches)


def _merge_overlapping_spans(
    spans: Sequence[Sequence[int]], n_words: int
) -> Iterator[tuple[int, int, int]]:
    """Merge overlapping spans of the same template and clip them to the text bounds. The input must be sorted."""
    for template_id, template_spans in groupby(spans, itemgetter(0)):
        merged: list[list[int]] = []
        for _, start, stop in template_spans:
            if merged and start < merged[-1][1]:
                merged[-1][1] = stop
            else:
                merged.append([start, stop])
        yield from (
            (template_id, max(start, 0), min(stop, n_words)) for start, stop in merged
        )


def _find_template_matches(
    words: list[str], compiled: _CompiledTemplate
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and edit distance of non-overlapping template matches, fewest edits first.

    Uses Sellers' algorithm, computing the dynamic programming table one row at a time. Each cell packs the
    edit distance and, as a tiebreaker, the distance from the start of the match to the end of ``words``.
    """
    word_ids = {word: word_id for word_id, word in enumerate(compiled.words)}
    tokens = np.array([word_ids.get(word, -1) for word in words], np.int64)
    edit_cost = len(tokens) + 1
    insertion_costs = np.arange(edit_cost) * edit_cost
    dp_row = np.arange(edit_cost)[::-1]
    for word in compiled.words:
        next_row = dp_row + edit_cost
        next_row[1:] = np.minimum(
            next_row[1:], dp_row[:-1] + edit_cost * (tokens != word_ids[word])
        )
        dp_row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs

    edits, starts_from_end = np.divmod(dp_row, edit_cost)
    candidate_ends = np.flatnonzero(edits <= compiled.max_edits)
    matched_mask = np.zeros(len(tokens), bool)
    for end in candidate_ends[
        np.argsort(edits[candidate_ends], kind="stable")
    ].tolist():
        start = len(tokens) - int(starts_from_end[end])
        if not matched_mask[start:end].any():
            matched_mask[start:end] = True
            yield start, end, int(edits[end])
