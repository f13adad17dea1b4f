"""Find the minimum-cost edits that make message roles alternate, using the auction algorithm.

The edits form a lattice. A node is the number of messages processed plus the *state* reached, and an arc is
one edit with its integer cost. The algorithm (Bertsekas, "An auction algorithm for shortest paths",
1991) maintains a price for every node, such that no arc costs less than the price drop along it, and one
path of *tight* arcs, on which the two are equal. It extends the path by a tight arc if there is one.
Otherwise it raises the price of the path's last node and contracts the path.

Once the path reaches the end, the prices on it have converged to the remaining costs, and every
shortest path consists of tight arcs. Prices only rise, so a skipped arc never becomes tight
again: taking the first tight arc at each node gives the lexicographically smallest minimum-cost edits.

A message sequence is encoded as a *pattern* with one character per message: ``s``, ``u``, ``a`` or ``x`` for a
system, user, assistant or other message (uppercase if truncated), or ``UNUSABLE``. ``END`` follows the last
message of a conversation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

UNUSABLE, END = "-", "$"
# The state is the role of the last message. A non-empty conversation must end with the assistant.
NOBODY, SYSTEM, USER, ASSISTANT = STATES = range(4)
# Number of messages between auction origins. Prices are raised backwards from the end, because
# a single auction would traverse the whole sequence again for every unit of its cost.
ORIGIN_SPACING = 12

_ROLES = {USER: "user", ASSISTANT: "assistant"}


@dataclass(frozen=True)
class EditCosts:
    """Integer cost of each edit type. Keeping a message is free.

    Attributes:
        rerole: Cost of changing a message's role to user or assistant.
        delete: Cost of deleting a message.
        insert: Cost of inserting an empty user or assistant message.
        truncated: Penalty for each truncated message that is not deleted.
    """

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                f"no cost may be negative, and inserting may not be free: {self}"
            )


class Arc(NamedTuple):
    """A single edit. ``role`` is the role it assigns, and ``hop`` is the index offset to its target node."""

    edit: str
    role: str | None
    cost: int
    hop: int


class Lattice:
    """The edit lattice of one pattern. ``exit_prices`` are the remaining costs after it, indexed by final state."""

    def __init__(
        self, pattern: str, exit_prices: Sequence[int], costs: EditCosts
    ) -> None:
        arcs = {
            symbol: [list(_outgoing_arcs(symbol, state, costs)) for state in STATES]
            for symbol in set(pattern)
        }
        self.arcs = [outgoing for symbol in pattern for outgoing in arcs[symbol]]
        self.prices = [0] * len(self.arcs) + list(exit_prices)
        self._converged = [False] * len(self.arcs) + [True] * len(STATES)

        stop = len(self.arcs)
        for start in reversed(range(0, stop, ORIGIN_SPACING * len(STATES))):
            self.prices[start:stop] = [min(self.prices[stop : stop + len(STATES)])] * (
                stop - start
            )
            for state in STATES if start else ():
                self._auction(start + state)
            stop = start

    def cost_from(self, state: int) -> int:
        """Return the minimum cost of the pattern from ``state``, including the exit price."""
        self._auction(state)
        return self.prices[state]

    def edits_from(self, state: int) -> tuple[list[Arc], int]:
        """Return the minimum-cost edits from ``state`` and their final state, breaking ties lexicographically."""
        self._auction(state)
        node, path = state, []
        while node < len(self.arcs):
            tight_arcs = (
                arc
                for arc in self.arcs[node]
                if arc.cost + self.prices[node + arc.hop] == self.prices[node]
            )
            path.append(next(tight_arcs))
            node += path[-1].hop
        return [arc for arc in path if arc.edit], node % len(STATES)

    def _auction(self, origin: int) -> None:
        """Extend and contract a path from ``origin`` until it reaches a node whose price has converged."""
        path, prices = [origin], self.prices
        while not self._converged[node := path[-1]]:
            bids = [arc.cost + prices[node + arc.hop] for arc in self.arcs[node]]
            best_bid = min(bids)
            if prices[node] == best_bid:
                path.append(node + self.arcs[node][bids.index(best_bid)].hop)
            else:
                prices[node] = best_bid
                if node != origin:
                    path.pop()
        for node in path:
            self._converged[node] = True


def transition_costs(pattern: str, costs: EditCosts) -> list[list[int]]:
    """Return the minimum cost of the pattern from each start state (row) to each end state (column).

    For any continuation, the costs from two states differ by at most two insertions and a deletion. Ending in the
    wrong state incurs a larger penalty, which keeps all prices finite without changing any shortest path.
    """
    penalty = 2 * costs.insert + costs.delete + 1
    lattices = [
        Lattice(pattern, [penalty * (state != target) for state in STATES], costs)
        for target in STATES
    ]
    return [[lattice.cost_from(state) for lattice in lattices] for state in STATES]


def _outgoing_arcs(symbol: str, state: int, costs: EditCosts) -> Iterator[Arc]:
    """Yield a node's outgoing arcs sorted by edit name. The end-of-conversation arc is unnamed and comes first."""
    stride = len(STATES)
    next_state = ASSISTANT if state == USER else USER
    if symbol != END:
        yield Arc("delete", None, costs.delete, stride)
    elif state in (NOBODY, ASSISTANT):
        yield Arc("", None, 0, stride)
    yield Arc("insert", _ROLES[next_state], costs.insert, next_state - state)
    if symbol in (END, UNUSABLE):
        return
    truncation_penalty = costs.truncated if symbol.isupper() else 0
    if symbol.lower() == _ROLES[next_state][0]:
        yield Arc("keep", None, truncation_penalty, stride + next_state - state)
    elif symbol.lower() == "s" and state == NOBODY:
        yield Arc("keep", None, truncation_penalty, stride + SYSTEM - state)
    yield Arc(
        "rerole",
        _ROLES[next_state],
        costs.rerole + truncation_penalty,
        stride + next_state - state,
    )
