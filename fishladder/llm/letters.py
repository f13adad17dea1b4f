"""Character n-gram extraction for a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# An odd number near 2 ** 32 divided by the golden ratio, as in Knuth's multiplicative hashing.
_MULTIPLIER = np.uint32(2654435761)


def code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def is_letter(codes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the code points that are letters in any script."""
    return np.char.isalpha(
        np.arange(codes.max(initial=0) + 1, dtype=np.uint32).view("U1")
    ).take(codes)


class LetterBatch(NamedTuple):
    """Letter code points for a batch of texts, with a zero at each word boundary, and each entry's text index."""

    codes: np.ndarray
    owners: np.ndarray

    def hashed_grams(
        self, n: int, bits: int, across_words: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and ``bits``-bit hash of each n-gram.

        N-grams never span texts, and span words only if ``across_words`` is true.
        """
        count = max(len(self.codes) - n + 1, 0)
        hashes = np.full(count, n << 24, np.uint32)
        for offset in range(n):
            hashes += self.codes[offset : offset + count]
            hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint32(15)
        valid_mask = self.owners[:count] == self.owners[n - 1 :]
        for offset in () if across_words else range(1, n - 1):
            valid_mask &= self.codes[offset : offset + count] != 0
        return self.owners[:count][valid_mask], (
            hashes[valid_mask] * _MULTIPLIER
        ) >> np.uint32(32 - bits)


def extract_letters(texts: list[str]) -> LetterBatch:
    """Extract the letters from each text. A text without letters becomes a single zero."""
    codes = code_points("".join(f" {text} " for text in texts))
    lengths = np.array([len(text) + 2 for text in texts], np.int64)
    letter_mask = is_letter(codes)
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[np.cumsum(lengths) - lengths] = True
    return LetterBatch(
        (codes * letter_mask)[keep_mask],
        np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)[keep_mask],
    )
