"""Exact inner product range search, pruned with the angular triangle inequality.

The index stores each vector's norm and its angles to a few reference directions. If two vectors make the
angles a and b with a reference, the angle between them is at least ``|a - b|`` and at most the smaller of
``a + b`` and ``2 pi - a - b``. The tightest of these intervals, converted to cosines and multiplied by both norms,
bounds their inner product. A row is scored, in integer arithmetic, only if its bounds overlap a query window.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Margin added to the cosine bounds. The error of single-precision angles is below 1e-6, and that of the
# arc cosine of an almost parallel vector is below 2e-5 even with a million components.
COSINE_TOLERANCE = 1e-4
# Below this norm, all inner products and their bounds fit in 64 bits.
MAX_NORM = 2**31
KMEANS_ITERATIONS = 8
# Initial batch size and growth factor. Rows with the highest upper bounds are scored first.
FIRST_LOT, LOT_GROWTH = 64, 8

_NORM_OVERFLOW_MESSAGE = (
    "a vector is too long for exact scores in 64 bits; normalise it or lower the scale"
)


class QueryVector(NamedTuple):
    """A query vector with its norm and its angles to the reference directions."""

    vector: np.ndarray
    norm: float
    angles: np.ndarray


class IndexBlock:
    """Index rows held in memory by one task: ``vec_id``, ``label``, ``vector``, ``norm`` and ``angles``."""

    def __init__(self, table: pa.Table, dim: int) -> None:
        self.ids = table["vec_id"].to_numpy()
        self.labels = table["label"].to_numpy()
        self.norms = table["norm"].to_numpy()
        # No partial sum of an inner product exceeds the product of the norms, so 32 bits suffice for small norms.
        self.vectors = as_matrix(
            table["vector"], dim, np.int32 if self.norms.max() < 2**15 else np.int64
        )
        self.angles = (
            pc.list_flatten(table["angles"]).to_numpy().reshape(len(table), -1).T.copy()
        )

    def probe(self, row: int) -> QueryVector:
        """Return a row as a query vector for searching another block."""
        return QueryVector(
            self.vectors[row], self.norms[row], self.angles[:, row, None]
        )

    def score_bounds(
        self, query: QueryVector, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return integer lower and upper bounds on the inner product of the query with each row."""
        angles = self.angles.take(rows, axis=1)
        min_angle = np.abs(angles - query.angles).max(axis=0)
        min_angle_to_opposite = np.abs(angles - (np.pi - query.angles)).max(axis=0)
        norm_products = query.norm * self.norms[rows]
        lower = np.ceil(
            norm_products * (-np.cos(min_angle_to_opposite) - COSINE_TOLERANCE)
        )
        upper = np.floor(norm_products * (np.cos(min_angle) + COSINE_TOLERANCE))
        return lower.astype(np.int64), upper.astype(np.int64)

    def scores(self, query: QueryVector, rows: np.ndarray) -> np.ndarray:
        """Compute the exact inner product of the query with each row."""
        return np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query.vector)

    def best_in_windows(
        self, query: QueryVector, rows: np.ndarray, windows: np.ndarray, top_k: int
    ) -> list[tuple]:
        """Find the ``top_k`` rows by score in each inclusive (min, max) score window, breaking ties by smaller id.

        Once a window has ``top_k`` rows, its minimum is raised to their lowest score, which prunes more candidates.

        Returns:
            Tuples of window index, ``vec_id`` and score.
        """
        min_scores, max_scores = windows.T.copy()
        best = [np.empty((2, 0), np.int64)] * len(windows)
        pending = np.stack([rows, *self.score_bounds(query, rows)])
        batch_size = FIRST_LOT
        while True:
            _, lower, upper = pending
            overlaps = (upper >= min_scores[:, None]) & (lower <= max_scores[:, None])
            pending = pending.compress(
                overlaps[min_scores <= max_scores].any(axis=0), axis=1
            )
            if not pending.size:
                return [
                    (window, *hit)
                    for window, hits in enumerate(best)
                    for hit in hits.T.tolist()
                ]
            if pending.shape[1] > batch_size:
                pending = pending.take(np.argpartition(-pending[2], batch_size), axis=1)
            batch = pending[0, :batch_size]
            pending = pending[:, batch_size:]
            scored = np.stack([self.ids[batch], self.scores(query, batch)])
            for window, mask in enumerate(
                (scored[1] >= min_scores[:, None]) & (scored[1] <= max_scores[:, None])
            ):
                ids, scores = candidates = np.hstack(
                    [best[window], scored.compress(mask, axis=1)]
                )
                best[window] = candidates[:, np.lexsort((ids, -scores))[:top_k]]
                if best[window].shape[1] == top_k:
                    min_scores[window] = best[window][1, -1]
            batch_size *= LOT_GROWTH


def quantize(embeddings: pa.Array, scale: int) -> pa.Array:
    """Scale, floor and pack each embedding. Embeddings with a null or non-finite component become null."""
    components = (
        pc.list_flatten(embeddings)
        .cast(pa.float64(), safe=False)
        .to_numpy(zero_copy_only=False)
    )
    ends = np.cumsum(pc.list_value_length(embeddings).to_numpy()).tolist()
    vectors = (components[start:stop] for start, stop in pairwise([0, *ends]))
    return pa.array(
        [
            pack(np.floor(scale * vec)) if np.isfinite(vec).all() else None
            for vec in vectors
        ],
        pa.binary(),
    )


def pack(vector: np.ndarray) -> bytes:
    """Serialize integers so Spark moves them as one value: a byte for the component size, then the components."""
    max_abs = np.abs(vector).max(initial=0)
    if max_abs >= MAX_NORM:
        raise ValueError(_NORM_OVERFLOW_MESSAGE)
    item_size = 1 if max_abs < 2**7 else 2 if max_abs < 2**15 else 4
    return bytes([item_size]) + vector.astype(f"<i{item_size}").tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize a vector produced by :func:`pack`."""
    return np.frombuffer(packed[1:], f"<i{packed[0]}")


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type = np.int64
) -> np.ndarray:
    """Unpack vectors into the rows of a matrix, zero-padding those shorter than ``dim``."""
    matrix = np.zeros((len(vectors), dim), dtype)
    for row, vector in zip(matrix, map(unpack, vectors.to_pylist()), strict=True):
        row[: len(vector)] = vector
    return matrix


def choose_references(sample: np.ndarray, n_references: int) -> np.ndarray:
    """Compute unit centroids of a sample using spherical k-means with farthest-first initialization.

    The bounds are valid for any reference directions, and tight for vectors close to one of them.
    """
    directions = _normalize(sample[sample.any(axis=1)])
    if not len(directions):
        return np.eye(1, sample.shape[1])
    references = directions[:1]
    while len(references) < min(n_references, len(directions)):
        references = np.vstack(
            [references, directions[(directions @ references.T).max(axis=1).argmin()]]
        )
    for _ in range(KMEANS_ITERATIONS):
        nearest = (directions @ references.T).argmax(axis=1)
        sums = np.stack(
            [
                directions[nearest == cluster].sum(axis=0)
                for cluster in range(len(references))
            ]
        )
        references = np.where(
            sums.any(axis=1, keepdims=True), _normalize(sums), references
        )
    return references


def norms_and_angles(
    vectors: np.ndarray, references: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each vector's norm and angles to the references. The zero vector is orthogonal to all of them."""
    norms = np.linalg.norm(vectors, axis=1)
    if (norms >= MAX_NORM).any():
        raise ValueError(_NORM_OVERFLOW_MESSAGE)
    return norms, np.arccos(np.clip(_normalize(vectors) @ references.T, -1, 1)).astype(
        np.float32
    )


def _normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
