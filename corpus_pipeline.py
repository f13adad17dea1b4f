"""Pipeline that turns a raw corpus into training shards.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
preserve the ``documents`` schema, except the last, which adds each document's shard assignment.

Every stage processes texts of any length without truncation, passes extra columns through regardless of
their names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from fishladder.llm.decontamination import drop_contaminated
from fishladder.llm.documents import read_table
from fishladder.llm.language import (
    LanguageModel,
    fit_language_model,
    has_letter,
    filter_by_language_score,
)
from fishladder.llm.mixing import sample_mixture
from fishladder.llm.near_duplicates import drop_near_duplicates
from fishladder.llm.sharding import MAX_SHARD_BYTES, assign_shards
from fishladder.scratch import Workspace, spool


def identify_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents with no letters or a low-confidence language prediction.

    Null and empty texts are dropped, as are texts where two languages tie. Duplicate rows are kept or dropped
    together. If ``model`` is omitted, one is fitted on the documents labeled with ``lang``. If there is no
    usable training data, a warning is issued and all documents containing a letter are kept.
    """
    model = model or fit_language_model(docs)
    if not model.families and not docs.isEmpty():
        warnings.warn(
            "no document has both a language and a letter to learn from; pass a fitted model",
            stacklevel=2,
        )
        return docs.where(has_letter())
    return filter_by_language_score(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster, null ids sort last, and identical rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose content overlaps the benchmark in ``sf_dir`` by 5% or more.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens so that no source, language or topic dominates.

    A null source or language forms its own group. Texts with no words are dropped. Duplicate rows are kept
    or dropped together.
    """
    return sample_mixture(docs)


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Assign documents to shards of at most ``max_bytes``; an oversized document gets its own shard.

    All rows are kept. Null texts count as zero bytes, and duplicate rows share a shard as long as they fit.
    """
    return assign_shards(docs, max_bytes)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with Workspace(spark, "corpus-pipeline") as workspace:
        for _, stage in filter_stages:
            docs = workspace.spool(stage(spark, docs, sf_dir))
        return spool(last_stage(spark, docs, sf_dir), last_name)
