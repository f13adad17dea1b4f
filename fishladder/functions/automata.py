"""Regex matching with two small DFAs, so that a long string can be matched block by block.

Whether a match starts or continues at a character depends on the rest of the input. A reverse DFA therefore gives
each position a lookahead state (``outlook``): the set of forward states from which the remaining input can still
complete a match. The forward DFA uses it to match without backtracking. Both have finitely many states, so the
effect of a block on each is a small lookup table.

The built-in Java and Python regex engines can neither pause at a block boundary nor find the longest match.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Patterns whose DFAs exceed this many states, such as ".*U.{20}", are rejected.
MAX_STATES = 2000
# The forward state outside any match, and the lookahead state at the end of the input.
IDLE = AT_END = 0

_TOKEN = re.compile(r"\[\^?\w+]|\{\d+(?:,\d*)?}|\(\?:|.", re.DOTALL)
_REPEATS = {"*": (0, math.inf), "+": (1, math.inf), "?": (0, 1)}


class _Group(NamedTuple):
    options: tuple[_Sequence, ...]
    least: int = 1
    most: float = 1


# The remainder of a pattern: groups and character classes (strings of the allowed characters).
_Sequence = tuple[_Group | str, ...]


class Fragment(NamedTuple):
    """The part of a match within one block. ``opens`` is false if the match started in an earlier block."""

    start: int
    stop: int
    opens: bool


class Matcher:
    """Finds the non-overlapping, non-empty, leftmost-longest matches of a regular expression.

    The pattern may use characters from ``alphabet``, ``.``, ``[..]``, ``[^..]``, ``|``, ``(..)``, ``*``, ``+``,
    ``?`` and ``{m,n}``.
    """

    def __init__(self, pattern: str, alphabet: str) -> None:
        def step_forward(state: frozenset, char: str) -> frozenset:
            return frozenset(
                rest
                for sequence in state
                for rest in _partial_derivatives(sequence, char)
            )

        def step_backward(lookahead: frozenset, char: str) -> frozenset:
            return accepting.union(
                state
                for state, targets in enumerate(self._moves)
                if targets[char] in lookahead
            )

        states, self._moves = _build_transition_table(
            [frozenset(), frozenset([_parse(pattern, alphabet)])],
            step_forward,
            alphabet,
        )
        accepting = frozenset(
            state_id
            for state_id, state in enumerate(states)
            if any(map(_is_nullable, state))
        )
        self._outlooks, self._moves_back = _build_transition_table(
            [accepting], step_backward, alphabet
        )

    def outlooks_before(self, block: str) -> list[int]:
        """Map each lookahead state at the end of the block to the one at its start."""
        return [
            self._look_ahead(block, lookahead)[0]
            for lookahead in range(len(self._outlooks))
        ]

    def states_after(self, block: str, lookahead: int) -> list[int]:
        """Map each entry state of the block to its exit state, given the lookahead state at its end."""
        return [
            self.match(block, state, lookahead)[1] for state in range(len(self._moves))
        ]

    def match(
        self, block: str, state: int = IDLE, lookahead: int = AT_END
    ) -> tuple[list[Fragment], int]:
        """Return a block's match fragments and exit state, given its entry ``state`` and trailing ``lookahead``."""
        fragments: list[list] = []
        for pos, (char, next_lookahead) in enumerate(
            zip(block, self._look_ahead(block, lookahead)[1:], strict=True)
        ):
            live_states = self._outlooks[next_lookahead]
            starts_match = self._moves[state][char] not in live_states
            state = self._moves[1 if starts_match else state][char]
            if state not in live_states:
                state = IDLE
            elif starts_match or not fragments:
                fragments.append([pos, pos + 1, starts_match])
            else:
                fragments[-1][1] += 1
        return [Fragment(*fragment) for fragment in fragments], state

    def _look_ahead(self, block: str, lookahead: int) -> list[int]:
        lookaheads = [lookahead]
        for char in reversed(block):
            lookaheads.append(self._moves_back[lookaheads[-1]][char])
        return lookaheads[::-1]


def _build_transition_table(
    states: list[frozenset], step: Callable, alphabet: str
) -> tuple[list[frozenset], list[dict[str, int]]]:
    """Return all states reachable from ``states`` and, for each, the next state ID per character."""
    state_ids = {state: state_id for state_id, state in enumerate(states)}
    transitions = []
    while len(transitions) < len(states):
        successors = {char: step(states[len(transitions)], char) for char in alphabet}
        transitions.append(
            {
                char: state_ids.setdefault(state, len(state_ids))
                for char, state in successors.items()
            }
        )
        states = list(state_ids)
        if len(states) > MAX_STATES:
            raise ValueError(
                f"a rule needs more than {MAX_STATES} states; shorten its counted repeats"
            )
    return states, transitions


def _is_nullable(sequence: _Sequence) -> bool:
    return all(
        isinstance(term, _Group)
        and (not term.least or any(map(_is_nullable, term.options)))
        for term in sequence
    )


def _partial_derivatives(sequence: _Sequence, char: str) -> Iterator[_Sequence]:
    """Yield the partial derivatives of a sequence: its possible remainders after ``char`` (Antimirov, 1996)."""
    for pos, term in enumerate(sequence):
        suffix = sequence[pos + 1 :]
        if isinstance(term, str):
            yield from [suffix] if char in term else []
        elif term.most:
            repeat = (
                (_Group(term.options, max(term.least - 1, 0), term.most - 1),)
                if term.most > 1
                else ()
            )
            yield from (
                rest + repeat + suffix
                for branch in term.options
                for rest in _partial_derivatives(branch, char)
            )
        if not _is_nullable((term,)):
            return


def _parse(pattern: str, alphabet: str) -> _Sequence:
    group_stack: list[list[_Sequence]] = [[()]]
    is_repeatable = False
    for token in _TOKEN.findall(pattern):
        branches, token_chars, bounds = (
            group_stack[-1],
            set(token.strip("[^]")),
            _counts(token),
        )
        if token in ("(", "(?:"):
            group_stack.append([()])
        elif token == "|":
            branches.append(())
        elif token == ")" and len(group_stack) > 1:
            group_stack[-2][-1] += (_Group(tuple(group_stack.pop())),)
        elif bounds and is_repeatable and bounds[0] <= bounds[1]:
            branches[-1] = (*branches[-1][:-1], _Group((branches[-1][-1:],), *bounds))
        elif token == "." or (token_chars and token_chars <= set(alphabet)):
            is_negated = token.startswith((".", "[^"))
            branches[-1] += (
                "".join(
                    char for char in alphabet if (char in token_chars) != is_negated
                ),
            )
        else:
            raise ValueError(
                f"unexpected {token!r} in the rule {pattern!r} over the letters {alphabet}"
            )
        is_repeatable = not bounds and token[0] not in "(|"
    if len(group_stack) > 1:
        raise ValueError(f"unclosed bracket in the rule {pattern!r}")
    return (_Group(tuple(group_stack[0])),)


def _counts(token: str) -> tuple[int, float] | None:
    """Return the minimum and maximum repetitions of a quantifier, or None for any other token."""
    if len(token) > 1 and token.startswith("{"):
        bounds = token[1:-1].split(",")
        return int(bounds[0]), float(bounds[-1] or math.inf)
    return _REPEATS.get(token)
