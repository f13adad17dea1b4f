"""Text deobfuscation with a noisy channel model.

Filter evasion typically uses character substitution ("1d10t"), inserted separators ("i d i o t") or
repeated letters ("idiooot"). Each observed character has a few candidate decodings, each with a channel
cost, so a span of text forms a lattice. The Viterbi algorithm finds the path that minimizes the sum of
the channel cost and the character language model cost. Costs are in nats.

Unobfuscated words have a single path, so only suspicious spans are decoded. The language model is
trained on the unobfuscated words of the whole corpus. Words with a double letter are both used for
training and decoded: the model learns which doubles are common, and so distinguishes "fool" from "idiiot".
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from fishladder.llm.batches import count_codes, make_text_udf
from fishladder.llm.letters import code_points, extract_letters

# Candidate letters for each substitute character: leetspeak, a masking asterisk, and Cyrillic and Greek homoglyphs.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "у": "y",
    "х": "x",
    "ο": "o",
}
# Characters that may be inserted between the letters of a word.
SEPARATOR_CHARS = " .-_*/~"
# Substitute characters that are ordinary punctuation at the end of a word.
CLOSERS = "!|+(*"

SUBSTITUTION_COST = 2.5
SPACING_COST = 1.5
REPETITION_COST = 2.0
# Double letters are common in normal words, so collapsing one requires more evidence than collapsing a longer run.
DOUBLING_COST = 6.0
# Cost of decoding a substitute character inside a word as itself.
LITERAL_COST = 6.0

NGRAM_ORDER = 4
# Model vocabulary: the word boundary, the letters a to z, and one symbol for all other letters.
N_SYMBOLS = 28
_GAP, _OTHER = 0, 27
_N_CONTEXTS = N_SYMBOLS ** (NGRAM_ORDER - 1)
_SYMBOL_OF = np.array(
    [_GAP, *(code - 96 if 97 <= code <= 122 else _OTHER for code in range(1, 128))],
    np.int32,
)

_LATIN, _STAND_IN, _SPACER, _CLOSER, _BLANK = (1 << bit for bit in range(5))
_LATIN_LETTER = re.compile("[a-zß-öø-ɏ]")
_KIND_OF = np.array(
    [
        _LATIN * bool(_LATIN_LETTER.match(char))
        | _STAND_IN * (char in CHAR_SUBSTITUTIONS)
        | _SPACER * (char in SEPARATOR_CHARS)
        | _CLOSER * (char in CLOSERS)
        | _BLANK * char.isspace()
        for char in map(chr, range(ord(max(CHAR_SUBSTITUTIONS)) + 2))
    ],
    np.uint8,
)


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character n-gram model on ``text`` and return the cost of each symbol given each context.

    Contexts do not cross word boundaries. Counts are smoothed with Witten-Bell interpolation.
    An empty corpus yields uniform costs.
    """

    def extract_clean_ngrams(texts: pa.Array) -> np.ndarray:
        clean_texts = _rewrite_suspicious_spans(texts, lambda _: "", with_doubles=False)
        symbols = _SYMBOL_OF.take(extract_letters(clean_texts).codes, mode="clip")
        ngrams, in_word = symbols.copy(), True
        for lag in range(1, NGRAM_ORDER):
            lagged = np.roll(symbols, lag)
            in_word &= lagged != _GAP
            ngrams += lagged * in_word * N_SYMBOLS**lag
        return ngrams[ngrams != 0]

    observed = count_codes(docs, N_SYMBOLS**NGRAM_ORDER, extract_clean_ngrams).toArrow()
    counts = np.bincount(
        observed["code"].to_numpy(), observed["n"].to_numpy(), N_SYMBOLS**NGRAM_ORDER
    ).reshape([N_SYMBOLS] * NGRAM_ORDER)
    probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for order in range(1, NGRAM_ORDER + 1):
        ngram_counts = counts.sum(axis=tuple(range(NGRAM_ORDER - order)))
        n_distinct = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (ngram_counts + n_distinct * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    return -np.log(probs, dtype=np.float32).ravel()


def restore_texts(texts: pa.Array, model: np.ndarray) -> list[str]:
    """Lowercase and deobfuscate a batch of texts."""
    costs = memoryview(model)
    return _rewrite_suspicious_spans(
        texts, cache(lambda span: viterbi(span, costs)), with_doubles=True
    )


def deobfuscate(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Add ``restored_text``: the full text, lowercased and deobfuscated. Null becomes an empty string."""
    return docs.withColumn(
        "restored_text",
        map_restored_text(
            docs, model, lambda texts: pa.array(texts, pa.string()), "string"
        ),
    )


def map_restored_text(
    docs: DataFrame,
    model: np.ndarray,
    transform: Callable[[list[str]], pa.Array],
    return_type: str,
) -> Column:
    """Return a column that deobfuscates the texts and applies ``transform`` to them in the same UDF."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return make_text_udf(
        lambda texts: transform(restore_texts(texts, broadcast_model.value)),
        return_type,
    )("text")


def build_lattice(span: str) -> list[list[tuple[str, float]]]:
    """Return the (candidate, channel cost) pairs for each character. An empty candidate is a deletion."""
    word_start = len(span) - len(span.lstrip("([\"'"))
    word_end = len(span.rstrip(CLOSERS + ".,;:?)\"'"))
    lattice = []
    for pos, char in enumerate(span):
        in_word = word_start <= pos < word_end
        is_bracket = pos < word_start and ")" in span[word_end:]
        candidates = {
            letter: SUBSTITUTION_COST
            for letter in CHAR_SUBSTITUTIONS.get(char, "")
            if not is_bracket
        }
        candidates[char] = LITERAL_COST if candidates and in_word else 0.0
        if (
            in_word
            and (candidates[char] or char.isalpha())
            and span[pos - 1 : pos] == char
        ):
            is_double = (
                char.isalpha() and char * 3 not in span[max(pos - 2, 0) : pos + 2]
            )
            candidates |= {
                char: 0.0,
                "": DOUBLING_COST if is_double else REPETITION_COST,
            }
        if pos < word_end and char in SEPARATOR_CHARS:
            candidates[""] = SPACING_COST
        lattice.append(list(candidates.items()))
    return lattice


def symbol(char: str) -> int:
    """Return the language model's symbol id for a character."""
    return ord(char) - 96 if "a" <= char <= "z" else _OTHER if char.isalpha() else _GAP


def viterbi(span: str, costs: memoryview) -> str:
    """Return the minimum-cost decoding of a span delimited by word boundaries.

    Each state encodes the last symbols of the current word and stores its best path as a linked list.
    """
    states: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    for candidates in [*build_lattice(span), [(" ", 0.0)]]:
        next_states: dict[int, tuple[float, tuple | None]] = {}
        for candidate, channel_cost in candidates:
            emitted = symbol(candidate) if candidate else None
            for context, (path_cost, path) in states.items():
                path_cost += channel_cost
                if emitted or (emitted == _GAP and context):
                    ngram = context * N_SYMBOLS + emitted
                    path_cost += costs[ngram]
                    context = ngram % _N_CONTEXTS if emitted else 0
                if context not in next_states or path_cost < next_states[context][0]:
                    next_states[context] = (path_cost, (path, candidate))
        states = next_states
    chars, path = [], states[0][1][0]
    while path:
        path, candidate = path
        chars.append(candidate)
    return "".join(reversed(chars))


def _rewrite_suspicious_spans(
    texts: pa.Array, rewrite: Callable[[str], str], with_doubles: bool
) -> list[str]:
    """Lowercase the texts and apply ``rewrite`` to each suspicious span."""
    lowered = pc.utf8_lower(texts).to_pylist()
    joined = "\n".join(["", *lowered, ""])
    spans = _find_suspicious_spans(joined, with_doubles)
    ends = np.cumsum([len(text) + 1 for text in lowered])
    results, cursor = [], 1
    for end, text_spans in zip(
        ends.tolist(),
        np.split(spans, np.searchsorted(spans[:, 0], ends[:-1])),
        strict=True,
    ):
        segments = []
        for start, stop in text_spans.tolist():
            # Skip spans with no Latin letters: they are numbers such as 1.2.3, or use another script.
            if _LATIN_LETTER.search(joined, start, stop):
                segments += [joined[cursor:start], rewrite(joined[start:stop])]
                cursor = stop
        results.append("".join([*segments, joined[cursor:end]]))
        cursor = end + 1
    return results


def _find_suspicious_spans(text: str, with_doubles: bool) -> np.ndarray:
    """Return the (start, stop) offsets of each span of whole words that looks obfuscated.

    ``text`` must start and end with whitespace. Three consecutive identical letters count as repetition,
    or two if ``with_doubles`` is set.
    """
    codes = code_points(text)
    char_flags = _KIND_OF.take(codes, mode="clip")
    latin, substitute, separator, closer, whitespace = (
        char_flags & bit > 0 for bit in (_LATIN, _STAND_IN, _SPACER, _CLOSER, _BLANK)
    )

    def lead(values: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(values, -offset)

    substituted = substitute & (lead(latin) | lead(latin, -1) & ~closer)
    doubled = latin & (codes == lead(codes))
    repeated = doubled if with_doubles else doubled & lead(doubled)
    letter_like = latin | substitute & ~separator
    isolated = letter_like & ~lead(latin) & ~lead(letter_like, -1)
    # A spaced-out word has two or more consecutive separator runs, each between isolated letters.
    starts, stops = (np.flatnonzero(separator != lead(separator)) + 1).reshape(-1, 2).T
    between_isolated = isolated[starts - 1] & isolated[stops]
    starts = starts[between_isolated]
    stops = stops[between_isolated]
    consecutive = (stops + 1 == lead(starts)) | (starts - 1 == lead(stops, -1))
    edges = np.zeros(len(codes), bool)
    edges[starts[consecutive]] = edges[stops[consecutive]] = True
    spaced = np.logical_xor.accumulate(edges)
    infix_separator = separator & ~whitespace & lead(latin) & lead(latin, -1)

    flagged_positions = np.flatnonzero(
        substituted | repeated | spaced | infix_separator
    )
    boundaries = np.flatnonzero(whitespace & ~spaced)
    next_boundary_idx = np.unique(np.searchsorted(boundaries, flagged_positions))
    return np.column_stack(
        [boundaries[next_boundary_idx - 1] + 1, boundaries[next_boundary_idx]]
    )
