"""Compute token counts and topics for an unlabeled corpus, using k-means on hashed TF-IDF vectors.

Texts are tokenized once. Later stages read the materialized counts of hashed terms, and then only a short vector
per document: its TF-IDF weights, projected with random signs (Weinberger et al., "Feature hashing", 2009).
Languages share few words and would dominate the clustering, so each language's mean is subtracted first.

Document frequencies, means and centroids are computed from sums over all documents. The sums are fixed-size integer
aggregates, so they are cheap to collect and deterministic under task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishladder.llm.batches import to_list_array, to_struct_array, make_text_udf
from fishladder.llm.documents import key_columns
from fishladder.llm.words import WordBatch, encode_utf8, build_multisets
from fishladder.scratch import Workspace, spool

TERM_BITS = 20
DIMENSIONS = 256
# Number of hash buckets for languages. Each bucket has its own mean vector.
LANGUAGE_GROUPS = 1024
# Centroid initialization: sample size, centroids per topic and iterations. Full passes then refine the centroids.
SEED_SAMPLE = 4096
SEED_SURPLUS = 16
SEED_STEPS = 8

# Unit vectors are scaled to this length so that their components can be stored as int8.
_QUANTIZATION_SCALE = 127


def describe_documents(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang"),
    n_topics: int = 8,
    max_iterations: int = 5,
) -> DataFrame:
    """Return one row per document, without its text: ``columns``, ``n_tokens``, ``topic`` and ``identity``.

    Tokens are words. Topic ids start at 0, and ties go to the lower id. A text that is null, empty or has no words
    gets zero tokens and a null topic. ``identity`` holds the document's ``KEY``. Texts may have any length, a null
    ``lang`` is treated as its own language, rows are not deduplicated, and empty input produces empty output.

    Args:
        max_iterations: Maximum number of k-means iterations over all documents.
    """
    term_counts = make_text_udf(
        _count_terms, "terms array<int>, counts array<int>, n_tokens long"
    )("text")
    language_group = F.pmod(F.xxhash64("lang"), F.lit(LANGUAGE_GROUPS)).alias("group")
    metadata = F.struct(*columns, F.struct(*key_columns()).alias("identity")).alias(
        "kept"
    )
    with Workspace(docs.sparkSession, "topics") as workspace:
        term_counts_df = workspace.spool(
            docs.select(metadata, language_group, term_counts.alias("bag")).select(
                "kept", "group", "bag.*"
            )
        )
        vectors_df = workspace.spool(_embed(term_counts_df))
        non_empty_df = vectors_df.where(F.col("n_tokens") > 0).select("group", "vector")

        sums, counts = _sum_vectors_by_group(
            non_empty_df,
            LANGUAGE_GROUPS,
            lambda groups, packed: (groups.to_numpy(), _unpack_vectors(packed)),
        )
        language_means = _quantized_means(sums, counts).astype(np.float16)

        def center_vectors(groups: pa.Array, packed: pa.Array) -> np.ndarray:
            return _unpack_vectors(packed) - language_means[groups.to_numpy()]

        centroids = _fit_centroids(
            non_empty_df, center_vectors, n_topics, max_iterations
        )

        @F.arrow_udf("int")
        def find_nearest_centroid(groups: pa.Array, packed: pa.Array) -> pa.Array:
            return pa.array(
                _distances(center_vectors(groups, packed), centroids).argmin(axis=1),
                pa.int32(),
            )

        topic = F.when(
            F.col("n_tokens") > 0, find_nearest_centroid("group", "vector")
        ).alias("topic")
        return spool(vectors_df.select("kept.*", "n_tokens", topic), "topics")


def _count_terms(texts: pa.Array) -> pa.Array:
    words = WordBatch(encode_utf8(texts))
    terms = words.hashes() >> np.uint64(64 - TERM_BITS)
    multisets = build_multisets(
        np.repeat(np.arange(len(texts)), words.counts), terms, len(texts)
    )
    terms, counts = (
        to_list_array(multisets.owners, values.astype(np.int32), len(texts))
        for values in multisets[2:]
    )
    return to_struct_array(terms=terms, counts=counts, n_tokens=words.counts)


def _embed(term_counts_df: DataFrame) -> DataFrame:
    """Replace term counts with a TF-IDF ``vector``. Terms in only one document carry no topic signal and are ignored."""
    doc_frequencies = (
        term_counts_df.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .where("count > 1")
        .toArrow()
    )
    idf = np.zeros(1 << TERM_BITS, np.float16)
    idf[doc_frequencies["term"].to_numpy()] = np.log(
        term_counts_df.count() / doc_frequencies["count"].to_numpy()
    )

    @F.arrow_udf("binary")
    def vectorize(terms: pa.Array, counts: pa.Array) -> pa.Array:
        term_ids = pc.list_flatten(terms).to_numpy()
        term_frequencies = pc.list_flatten(counts).to_numpy()
        weights = (
            (1 + np.log(term_frequencies))
            * idf[term_ids]
            * (1 - 2 * (term_ids // DIMENSIONS % 2))
        )
        flat_indices = (
            pc.list_parent_indices(terms).to_numpy() * DIMENSIONS
            + term_ids % DIMENSIONS
        )
        projected = np.bincount(flat_indices, weights, len(terms) * DIMENSIONS).reshape(
            -1, DIMENSIONS
        )
        quantized = np.rint(
            _QUANTIZATION_SCALE
            * projected
            / np.maximum(np.linalg.norm(projected, axis=1, keepdims=True), 1e-9)
        )
        return pa.array(
            [vector.tobytes() for vector in quantized.astype(np.int8)], pa.binary()
        )

    return term_counts_df.withColumn("vector", vectorize("terms", "counts")).drop(
        "terms", "counts"
    )


def _fit_centroids(
    vectors_df: DataFrame,
    center_vectors: Callable[..., np.ndarray],
    n_topics: int,
    max_iterations: int,
) -> np.ndarray:
    sample = (
        vectors_df.orderBy(F.xxhash64("group", "vector")).limit(SEED_SAMPLE).toArrow()
    )
    if not len(sample):
        return np.zeros((1, DIMENSIONS))
    centroids = _init_centroids(center_vectors(*sample.columns), n_topics)

    def assign_clusters(
        groups: pa.Array, packed: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        vectors = center_vectors(groups, packed)
        return _distances(vectors, centroids).argmin(axis=1), vectors

    for _ in range(max_iterations):
        previous_centroids, centroids = centroids, _quantized_means(
            *_sum_vectors_by_group(vectors_df, n_topics, assign_clusters)
        )
        if np.array_equal(centroids, previous_centroids):
            break
    return centroids


def _init_centroids(vectors: np.ndarray, n_topics: int) -> np.ndarray:
    """Over-cluster so that small topics get a centroid, then merge down to ``n_topics`` with Ward linkage."""
    centroids = vectors[: SEED_SURPLUS * n_topics]
    for _ in range(SEED_STEPS):
        membership = np.eye(len(centroids))[
            :, _distances(vectors, centroids).argmin(axis=1)
        ]
        sums = membership @ vectors
        counts = membership.sum(axis=1, keepdims=True)
        centroids = _quantized_means(sums, counts)
    while len(centroids) > n_topics:
        merge_costs = (
            _distances(centroids, centroids)
            * counts
            * counts.T
            / np.maximum(counts + counts.T, 1)
        )
        np.fill_diagonal(merge_costs, np.inf)
        target, source = np.unravel_index(merge_costs.argmin(), merge_costs.shape)
        sums[target], counts[target] = (
            sums[target] + sums[source],
            counts[target] + counts[source],
        )
        sums = np.delete(sums, source, axis=0)
        counts = np.delete(counts, source, axis=0)
        centroids = _quantized_means(sums, counts)
    return centroids


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each vector (row) to each centroid (column)."""
    return (
        (vectors**2).sum(axis=1, keepdims=True)
        - 2 * vectors @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _quantized_means(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return means rounded to multiples of 1/16, which keeps subsequent floating-point arithmetic exact."""
    return np.rint(16 * sums / np.maximum(counts, 1)) / 16


def _sum_vectors_by_group(
    df: DataFrame, n_groups: int, assign_groups: Callable[..., tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector sum and row count per group. ``assign_groups`` returns each row's group id and vector."""
    shape = (n_groups, DIMENSIONS + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            group_ids, vectors = assign_groups(*batch.columns)
            for group_id, count in zip(
                *np.unique(group_ids, return_counts=True), strict=True
            ):
                sums[group_id] += np.append(
                    vectors[group_ids == group_id].sum(axis=0), count
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(sums), "total": sums[sums != 0].astype(np.int64)}
        )

    flat_indices, totals = (
        df.mapInArrow(sum_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
        .columns
    )
    sums = np.zeros(shape)
    sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return sums[:, :-1], sums[:, -1:]


def _unpack_vectors(packed: pa.Array) -> np.ndarray:
    return (
        np.frombuffer(b"".join(packed.to_pylist()), np.int8)
        .reshape(-1, DIMENSIONS)
        .astype(float)
    )
