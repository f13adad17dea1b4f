"""BagMinHash: signatures whose slots match with probability equal to the weighted Jaccard similarity.

Based on Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Weights are
discretised into the levels 1, 2, 3 ..., which is exact for counts. Each element has a Poisson
process of rate 1 per level, seeded by its hash, and each point is assigned to a random signature
slot. A bag uses the levels up to the element's weight, and each slot keeps its earliest point. Two
bags therefore match in the slots where the earliest point of their union comes from their intersection.

Levels are not visited individually. A range of levels is treated as one process with their summed rate,
and is split in half only while its first point could still update the signature: a random bit assigns that
point to one half, and the other half continues from that time. The root ranges lie between
powers of two, so the common weight of 1 needs no splitting. Times are integer ticks, which makes a
signature independent of the other bags in its batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fishladder.llm.batches import enumerate_runs, splitmix64
from fishladder.llm.words import HashMultisets

_TICKS_PER_UNIT = 2.0**40
_INFINITE_TIME = np.iinfo(np.int64).max
# Number of low bits of a 64-bit draw reserved for choosing a slot or half of a range. The rest give a waiting time.
_CHOICE_BITS = 24


class _PoissonProcesses(NamedTuple):
    """Parallel arrays of each process's index into the bag elements, levels ``(low, high]`` and first arrival time."""

    entry: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        return _PoissonProcesses(*(field[mask] for field in self))

    def seeds(self, bags: HashMultisets) -> np.ndarray:
        """Derive each seed from the element hash and the range midpoint, which is unique within the hierarchy."""
        return splitmix64(
            bags.elements[self.entry] + (self.low + self.high).astype(np.uint64)
        )


def compute_signatures(bags: HashMultisets, size: int) -> np.ndarray:
    """Compute one signature row of ``size`` integers per bag. All empty bags have the same signature."""
    signatures = np.full((bags.n_bags, size), _INFINITE_TIME)
    processes = _root_processes(bags)
    while len(processes.entry):
        is_leaf = processes.high - processes.low == 1
        leaves = processes.where(is_leaf)
        _update_signatures(
            signatures, bags.owners[leaves.entry], leaves.seeds(bags), leaves.time
        )
        ranges = processes.where(~is_leaf)
        processes = _split_ranges(
            ranges.where(
                ranges.time < signatures.max(axis=1)[bags.owners[ranges.entry]]
            ),
            bags,
        )
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into LSH bands and hash each band together with its index."""
    keys = np.tile(splitmix64(np.arange(n_bands)), (len(signatures), 1))
    for band_values in np.split(
        signatures.view(np.uint64), signatures.shape[1] // n_bands, axis=1
    ):
        keys = splitmix64(keys + band_values)
    return keys.view(np.int64)


def weighted_jaccard(bags_a: HashMultisets, bags_b: HashMultisets) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of each pair of bags. Two empty bags have similarity 1."""
    intersections = np.zeros(bags_a.n_bags, np.int64)
    for pair, (span_a, span_b) in enumerate(
        zip(bags_a.spans(), bags_b.spans(), strict=True)
    ):
        _, idx_a, idx_b = np.intersect1d(
            bags_a.elements[span_a], bags_b.elements[span_b], True, return_indices=True
        )
        intersections[pair] = np.minimum(
            bags_a.weights[span_a][idx_a], bags_b.weights[span_b][idx_b]
        ).sum()
    unions = bags_a.totals() + bags_b.totals() - intersections
    return np.divide(
        intersections, unions, out=np.ones(bags_a.n_bags), where=unions > 0
    )


def _root_processes(bags: HashMultisets) -> _PoissonProcesses:
    entries, exponents = enumerate_runs(np.frexp(bags.weights - 1)[1] + 1)
    roots = _PoissonProcesses(
        entries, 1 << exponents >> 1, 1 << exponents, np.zeros_like(entries)
    )
    return roots._replace(
        time=_exponential_waits(roots.seeds(bags), roots.high - roots.low)
    )


def _split_ranges(ranges: _PoissonProcesses, bags: HashMultisets) -> _PoissonProcesses:
    """Split each range in half, dropping halves that lie entirely above the element's weight."""
    midpoint = (ranges.low + ranges.high) // 2
    point_in_lower = (ranges.seeds(bags) & np.uint64(1)).astype(bool)
    halves = _PoissonProcesses(
        *np.concatenate(
            [ranges._replace(high=midpoint), ranges._replace(low=midpoint)], axis=1
        )
    )
    waits = _exponential_waits(halves.seeds(bags), halves.high - halves.low)
    waits[np.concatenate([point_in_lower, ~point_in_lower])] = 0
    return halves._replace(time=halves.time + waits).where(
        halves.low < bags.weights[halves.entry]
    )


def _update_signatures(
    signatures: np.ndarray, bag_ids: np.ndarray, seeds: np.ndarray, times: np.ndarray
) -> None:
    """Update signatures in place, running each single-level process until it reaches its signature's maximum."""
    size = signatures.shape[1]
    n_drawn = 0
    while len(bag_ids):
        steps = np.arange(n_drawn, n_drawn + 1 + n_drawn // 2, dtype=np.uint64)
        draws = splitmix64(seeds + steps[:, None])
        waits = _exponential_waits(draws, 1)
        next_times = times + np.cumsum(waits, axis=0)
        slots = (draws.view(np.int64) & (2**_CHOICE_BITS - 1)) * size >> _CHOICE_BITS
        np.minimum.at(
            signatures.reshape(-1),
            (bag_ids * size + slots).ravel(),
            (next_times - waits).ravel(),
        )
        active = np.flatnonzero(next_times[-1] < signatures.max(axis=1)[bag_ids])
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        times = next_times[-1][active]
        n_drawn += len(steps)


def _exponential_waits(draws: np.ndarray, rates: np.ndarray | int) -> np.ndarray:
    """Convert random draws to exponentially distributed waiting times, in ticks."""
    uniform = ((draws >> np.uint64(_CHOICE_BITS)).view(np.int64) + 0.5) * 2.0 ** (
        _CHOICE_BITS - 64
    )
    return (np.log(uniform) * (-_TICKS_PER_UNIT / rates)).astype(np.int64)
