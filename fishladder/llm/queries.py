"""Queries that run each operator with default settings on its full input table in a corpus directory.

A corpus directory contains these Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fishladder.llm.decontamination import benchmark_overlap
from fishladder.llm.documents import in_fold, read_table
from fishladder.llm.html_text import extract_main_text
from fishladder.llm.language import fit_language_model, identify_language
from fishladder.llm.license_templates import COMMON_NAMES
from fishladder.llm.licenses import scan_licenses
from fishladder.llm.line_dedup import drop_repeated_runs
from fishladder.llm.mixing import mix
from fishladder.llm.near_duplicates import near_duplicate_classes
from fishladder.llm.sharding import assign_shards
from fishladder.llm.topics import describe_documents
from fishladder.llm.toxicity import fit_toxicity_model, score_toxicity

# DuckDB reference query for ``benchmark_contamination``. Enumerates every n-gram explicitly.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS first, unnest(
        [array_to_string(words[place + 1 : place + width], ' ') FOR place IN range(len(words) - width + 1)]) AS phrase
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT document.id, item.id::VARCHAR AS item_id, unnest(range(document.first, document.first + item.width)) AS word
    FROM windows document JOIN windows item USING (phrase)
    WHERE item.is_item AND NOT document.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN totals USING (id)
WHERE NOT is_item
"""

# DuckDB reference query for the three most common license names in ``license_mentions``. Checks every word position.
COMMON_LICENSE_NAMES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), labelled AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest([CASE
        WHEN words[at_word + 1 : at_word + 2] = ['mit', 'license'] THEN 'mit'
        WHEN words[at_word + 1 : at_word + 2] = ['apache', 'license'] THEN 'apache'
        WHEN words[at_word + 1 : at_word + 3] = ['general', 'public', 'license'] THEN 'gpl'
    END FOR at_word IN range(len(words))]) AS label
    FROM worded
), totals AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM labelled WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM worded LEFT JOIN totals USING (doc_id)
"""


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document for toxicity. One fifth of the documents are marked ``held_out`` for evaluation."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        docs, read_table(spark, corpus_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, corpus_dir, "documents"))


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove line sequences that appear earlier in the corpus from each document's text."""
    return drop_repeated_runs(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents, marked ``held_out``, are excluded from training."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(4, 2)
    predictions = identify_language(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's benchmark overlap. ``items_sha256`` hashes the matched item ids, sorted as strings."""
    overlap = benchmark_overlap(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _array_sha256(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a shard."""
    return assign_shards(read_table(spark, corpus_dir, "documents"))


def mixture_sample(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for a balanced sample of half the tokens."""
    metadata = describe_documents(read_table(spark, corpus_dir, "documents"))
    return mix(metadata, identity=["identity"]).drop("identity")


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    return extract_main_text(
        read_table(spark, corpus_dir, "pages").select("page_id", "url", "html")
    )


def license_mentions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's license ``labels`` and the ``score`` of its best template match (0 if there is none).

    The base columns report counts and positions only for the plain names of the MIT, Apache and General Public licenses.
    """
    scanned = scan_licenses(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    base_matches = F.filter(
        "licenses",
        lambda match: match["template"].isin(
            *(template.name for template in COMMON_NAMES)
        ),
    )

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        F.zeroifnull(F.array_max("licenses.score")).alias("score"),
    )


def _array_sha256(values: Column) -> Column:
    return F.sha2(F.array_join(F.sort_array(values.cast("array<string>")), ","), 256)
