"""Pure-Python reference implementation of conversation repair, using best-first search over edit scripts."""

from __future__ import annotations

import heapq
import re
from itertools import pairwise

from fishladder.llm.auction import EditCosts

_ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}


def reference_repair(
    messages: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[tuple, str, list[tuple]]:
    """Repair one conversation given as (turn, role, text) rows.

    Return the fault counts and total cost, the edit script (one letter per edit), and the repaired messages.
    """
    messages = sorted(
        messages, key=lambda row: [(value is not None, value) for value in row]
    )
    faults = []
    for index, (_, role, text) in enumerate(messages):
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        is_duplicate = (role, text) in [row[1:] for row in messages[:index]]
        faults.append(
            "blank"
            if not stripped
            else (
                "duplicate"
                if is_duplicate
                else "truncated" * (stripped[-1] not in ".!?")
            )
        )

    turns = {turn for turn, *_ in messages} - {None}
    role_codes = [(role or "?")[0] for _, role, _ in messages]
    cost, script, repaired = _find_min_cost_edits(
        [(*row[1:], fault) for row, fault in zip(messages, faults, strict=True)], costs
    )
    summary = (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            previous + current not in ("su", "ua", "au")
            for previous, current in pairwise(role_codes)
        ),
        cost,
    )
    return summary, script, repaired


def _find_min_cost_edits(
    messages: list[tuple], costs: EditCosts
) -> tuple[int, str, list[tuple]]:
    """Return the minimum cost, its edit script and the repaired messages.

    Expand only the minimum-cost scripts reaching each search state, and at most one per script length.
    """
    queue = [(0, "", 0, "", [])]
    min_costs = {}
    visited = set()
    while True:
        cost, script, index, last_role, repaired = heapq.heappop(queue)
        if (
            min_costs.setdefault((index, last_role), cost) < cost
            or (index, last_role, len(script)) in visited
        ):
            continue
        visited.add((index, last_role, len(script)))
        if index == len(messages) and last_role in ("", "a"):
            return cost, script, repaired
        candidates = [
            ("I", costs.insert, 0, role, "") for role in ("user", "assistant")
        ]
        if index < len(messages):
            role, text, fault = messages[index]
            heapq.heappush(
                queue,
                (cost + costs.delete, script + "D", index + 1, last_role, repaired),
            )
            if fault in ("", "truncated"):
                penalty = costs.truncated * bool(fault)
                candidates += [
                    ("R", costs.rerole + penalty, 1, new_role, text)
                    for new_role in ("user", "assistant")
                ]
                candidates += [("K", penalty, 1, role, text)] if role else []
        for edit, edit_cost, n_consumed, role, text in candidates:
            if role[0] in _ROLE_TRANSITIONS[last_role]:
                heapq.heappush(
                    queue,
                    (
                        cost + edit_cost,
                        script + edit,
                        index + n_consumed,
                        role[0],
                        [*repaired, (role, text)],
                    ),
                )
