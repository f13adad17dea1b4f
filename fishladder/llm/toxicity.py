"""Toxicity scoring of deobfuscated text.

The classifier is a noisy-OR model over within-word character n-grams: each n-gram present in a text
independently makes it toxic with some probability. An insult therefore contributes equally to long and
short documents, and length alone does not affect the score. Fitting is a convex problem with a sparse
solution: a few n-grams explain the toxic examples, and those that only co-occur with them get zero weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishladder.llm.batches import (
    count_codes,
    to_list_array,
    row_offsets,
    make_text_udf,
)
from fishladder.llm.deobfuscation import (
    deobfuscate,
    fit_character_model,
    map_restored_text,
)
from fishladder.llm.documents import text_or_empty
from fishladder.llm.letters import extract_letters
from fishladder.operators.skew import broadcast_if_small
from fishladder.scratch import Workspace

# Short n-grams match a stem in any word; long ones distinguish insults from harmless words with the same stem.
NGRAM_LENGTHS = (5, 7, 9)
FEATURE_BITS = 22
# Minimum log-likelihood ratio of association with the label for an n-gram to be a candidate feature.
MIN_EVIDENCE = 6.0
# Smoothing pseudocount added to each n-gram's number of clean examples.
PRIOR_CLEAN_EXAMPLES = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model where ``P(clean) = exp(-(leak + sum of the weights of the text's distinct features))``."""

    characters: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    leak: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on ``labels`` (``doc_id``, ``toxic``).

    Null labels and labels with unknown or null ids are ignored. Identical texts are deduplicated into one
    example, which is toxic if any of its labels is. No n-gram gets a weight unless both classes are present.

    Args:
        max_examples: Maximum number of labelled documents to use, sampled by a hash of their id.
    """
    character_model = fit_character_model(docs)
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
            broadcast_if_small(workspace.spool(sampled_labels)), "doc_id"
        )
        deduplicated = labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
        examples = workspace.spool(
            deobfuscate(deduplicated, character_model).select(
                "toxic", F.col("restored_text").alias("text")
            )
        )
        n_toxic, n_clean = examples.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        candidates = _select_candidate_features(examples, n_toxic, n_clean).toArrow()
        candidates = candidates.sort_by(
            [("evidence", "descending"), ("code", "ascending")]
        )
        features = candidates["code"].to_numpy()

        def extract_feature_indices(texts: pa.Array) -> pa.Array:
            text_indices, feature_indices = _match_features(texts.to_pylist(), features)
            return to_list_array(
                text_indices, feature_indices.astype(np.int32), len(texts)
            )

        toxic_df = examples.where("toxic").select(
            make_text_udf(extract_feature_indices, "array<int>")("text").alias("held")
        )
        toxic_features = (
            toxic_df.orderBy(F.xxhash64("held"))
            .limit(max_examples)
            .toArrow()["held"]
            .combine_chunks()
        )
    weights, leak = _fit_noisy_or(
        toxic_features, candidates["n_clean"].to_numpy(), n_clean
    )
    return ToxicityModel(
        character_model, features[weights > 0], weights[weights > 0], leak
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``, which is 1 if ``score >= 0.5``.

    The score depends only on the text. Null and empty texts score the same as any text with no known n-grams.
    """
    features = model.features
    weights = model.weights
    leak = model.leak

    def score_batch(texts: list[str]) -> pa.Array:
        text_indices, feature_indices = _match_features(texts, features)
        return pa.array(
            -np.expm1(
                -leak - np.bincount(text_indices, weights[feature_indices], len(texts))
            )
        )

    scored = docs.withColumn(
        "score", map_restored_text(docs, model.characters, score_batch, "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _distinct_ngrams(
    texts: list[str], vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, n-gram hash) pairs as two arrays, optionally restricted to ``vocabulary``."""
    letters = extract_letters(texts)
    ngrams_by_length = [
        letters.hashed_grams(length, FEATURE_BITS, across_words=False)
        for length in NGRAM_LENGTHS
    ]
    text_indices, ngrams = np.concatenate(ngrams_by_length, axis=1)
    if vocabulary is not None:
        in_vocabulary = np.zeros(1 << FEATURE_BITS, bool)
        in_vocabulary[vocabulary] = True
        matches = np.flatnonzero(in_vocabulary.take(ngrams))
        text_indices = text_indices[matches]
        ngrams = ngrams[matches]
    packed_pairs = np.sort(text_indices.astype(np.int64) << FEATURE_BITS | ngrams)
    return np.divmod(
        packed_pairs[np.diff(packed_pairs, prepend=-1) > 0], 1 << FEATURE_BITS
    )


def _match_features(
    texts: list[str], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of indices into ``texts`` and ``features``, one entry per distinct match."""
    text_indices, ngrams = _distinct_ngrams(texts, features)
    order = np.argsort(features)
    return text_indices, order[np.searchsorted(features, ngrams, sorter=order)]


def _select_candidate_features(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Select n-grams significantly more frequent in toxic examples, as ``code``, ``n_clean``, ``evidence``."""

    def count_document_frequencies(is_toxic: bool, output_col: str) -> DataFrame:
        texts = examples.where(F.col("toxic") == is_toxic)
        counts = count_codes(
            texts,
            1 << FEATURE_BITS,
            lambda batch: _distinct_ngrams(batch.to_pylist())[1],
        )
        return counts.withColumnRenamed("n", output_col)

    base_rate = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    toxic_count = F.col("n_toxic")
    clean_count = F.col("n_clean")
    rate = toxic_count / (toxic_count + clean_count)
    log_likelihood_ratio = toxic_count * F.log(rate / base_rate) + F.coalesce(
        clean_count * F.log((1 - rate) / (1 - base_rate)), F.lit(0.0)
    )
    return (
        count_document_frequencies(True, "n_toxic")
        .join(count_document_frequencies(False, "n_clean"), "code", "left")
        .fillna(0)
        .where((rate > base_rate) & (log_likelihood_ratio >= MIN_EVIDENCE))
        .select("code", "n_clean", log_likelihood_ratio.alias("evidence"))
    )


def _fit_noisy_or(
    toxic_features: pa.ListArray, clean_counts: np.ndarray, n_clean: int
) -> tuple[np.ndarray, float]:
    """Fit the maximum-likelihood weights and leak by coordinate ascent.

    The log-likelihood of clean examples is linear in the weights, so only their counts are needed.
    The leak is appended as a feature present in every example, plus one toxic pseudo-example that keeps it positive.
    """
    n_features = len(clean_counts)
    n_toxic = len(toxic_features)
    feature_indices = toxic_features.flatten().to_numpy()
    order = np.argsort(feature_indices, kind="stable")
    example_indices = toxic_features.value_parent_indices().to_numpy()[order]
    rows_by_feature = [
        *np.split(example_indices, row_offsets(feature_indices[order], n_features)[1:])[
            :-1
        ],
        np.arange(n_toxic + 1),
    ]
    penalties = np.append(clean_counts, n_clean + 1) + PRIOR_CLEAN_EXAMPLES

    weights = np.append(np.zeros(n_features), 1 / penalties[-1])
    weight_sums = np.full(n_toxic + 1, weights[-1])
    prev_log_likelihood = -np.inf
    log_likelihood = np.log(-np.expm1(-weight_sums)).sum() - penalties @ weights
    while log_likelihood - prev_log_likelihood > 1e-3:
        for feature, rows in enumerate(rows_by_feature):
            other_weight_sums = np.maximum(weight_sums[rows] - weights[feature], 1e-12)
            weights[feature] = _solve_weight(other_weight_sums, penalties[feature])
            weight_sums[rows] = other_weight_sums + weights[feature]
        prev_log_likelihood = log_likelihood
        log_likelihood = np.log(-np.expm1(-weight_sums)).sum() - penalties @ weights
    return weights[:-1], float(weights[-1])


def _solve_weight(other_weight_sums: np.ndarray, penalty: float) -> float:
    """Solve for the weight at which the gradient from toxic examples drops to the ``penalty`` from clean ones.

    The log of the gradient is convex, so Newton steps on it converge from below.
    """
    weight = 0.0
    while True:
        row_gradients = 1 / np.expm1(np.minimum(other_weight_sums + weight, 500))
        gradient = row_gradients.sum()
        if gradient <= penalty * (1 + 1e-6):
            return weight
        weight += (
            np.log(gradient / penalty)
            * gradient
            / (gradient + row_gradients @ row_gradients)
        )
