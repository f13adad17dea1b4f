"""Vectorised tokenisation and hashing of words and word shingles for a batch of texts.

A word is a sequence of ASCII letters, digits and non-ASCII characters. ASCII letters are lowercased.
"""

from __future__ import annotations

import re
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fishladder.llm.batches import enumerate_runs, row_offsets, splitmix64

SHINGLE_WORDS = 5

_WORD_BYTE = re.compile(rb"[0-9A-Za-z\x80-\xff]")
_NORMALIZATION_TABLE = b"".join(
    byte.lower() if _WORD_BYTE.match(byte) else b" "
    for byte in (bytes([code]) for code in range(256))
)
# The base of the rolling hash. It is odd, so it has an inverse modulo 2 ** 64.
_HASH_BASE = 0xD1342543DE82EF95


class WordBatch:
    """A batch of tokenised texts, with words indexed consecutively across the batch.

    Attributes:
        data: The concatenated texts, lowercased and with each separator replaced by a space.
        starts, stops: The byte range of each word in ``data``.
        offsets: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALIZATION_TABLE)
        is_word_byte = np.frombuffer(self.data, np.uint8) != ord(" ")
        self.starts, self.stops = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1).reshape(-1, 2).T
        )
        self.offsets = np.searchsorted(
            self.starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
        )
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            return splitmix64(
                chunks[starts]
                << (8 * np.maximum(starts + 8 - stops, 0)).astype(np.uint64)
            )

        hashes = hash_chunks(self.starts, self.stops)
        long_words = np.flatnonzero(self.stops - self.starts > 8)
        run_indices, chunk_indices = enumerate_runs(
            (self.stops[long_words] - self.starts[long_words] - 1) // 8
        )
        word_indices = long_words[run_indices]
        tail_hashes = hash_chunks(
            self.starts[word_indices] + 8 * (chunk_indices + 1),
            self.stops[word_indices],
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64(tail_hashes + chunk_indices.astype(np.uint64)),
        )
        return hashes

    def spell(self, start: int, stop: int) -> list[str]:
        """Decode the words with indices in ``[start, stop)``."""
        if start >= stop:
            return []
        return [
            word.decode(errors="replace")
            for word in self.data[self.starts[start] : self.stops[stop - 1]].split()
        ]


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def phrase_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a position-independent rolling hash of each phrase from ``word_hashes``."""
    powers = np.cumprod(np.full(len(word_hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(word_hashes), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
    )
    return splitmix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


class HashMultisets(NamedTuple):
    """Multisets of hashes, each stored as distinct ascending ``elements`` with their counts in ``weights``."""

    n_bags: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def spans(self) -> list[slice]:
        """Return the array slice for each multiset."""
        return [
            slice(*bounds)
            for bounds in pairwise(row_offsets(self.owners, self.n_bags).tolist())
        ]

    def totals(self) -> np.ndarray:
        """Return the size of each multiset, including duplicates."""
        return np.bincount(self.owners, self.weights, self.n_bags).astype(np.int64)


def build_multisets(
    row_indices: np.ndarray, hashes: np.ndarray, n_rows: int
) -> HashMultisets:
    """Count the occurrences of each hash per row. ``row_indices`` must be sorted in ascending order."""
    hashes = hashes.copy()
    for start, stop in pairwise(row_offsets(row_indices, n_rows).tolist()):
        hashes[start:stop].sort()
    is_run_start = np.ones(len(hashes), bool)
    is_run_start[1:] = (hashes[1:] != hashes[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    return HashMultisets(
        n_rows,
        row_indices[run_starts],
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
    )


def build_shingle_multisets(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> HashMultisets:
    """Build each text's multiset of case-insensitive shingles of ``shingle_words`` words.

    A shorter text yields a single shingle. So does a text with no words, which matches only exact duplicates.
    An empty text yields no shingles.
    """
    lowercased = encode_utf8(pc.utf8_lower(texts))
    # 0xFF never occurs in UTF-8, so the placeholder token for a text with no words cannot collide with a real word.
    words = WordBatch(
        [
            (
                b"\xff" + text.hex().encode()
                if text and not _WORD_BYTE.search(text)
                else text
            )
            for text in lowercased
        ]
    )
    widths = np.minimum(words.counts, shingle_words)
    text_indices, positions = enumerate_runs(words.counts - np.maximum(widths, 1) + 1)
    return build_multisets(
        text_indices,
        phrase_hashes(
            words.hashes(),
            words.offsets[text_indices] + positions,
            widths[text_indices],
        ),
        len(texts),
    )
