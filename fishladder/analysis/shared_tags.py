"""Split a tag number shared by many transponders into the fewest individual fish that explain its reads.

Each reader's reads are split into segments (``piece``) wherever a single fish could not have continued: after a
long gap or a jump over several antennas. A fish is a chain of segments, each starting near the antenna where the
previous one ended. Every link reduces the fish count by one, so a maximum matching of segment ends to later starts
gives the fewest fish, and the minimum-cost maximum matching gives the most likely assignment.

Reads are segmented and labelled in bounded blocks. The matching cannot be partitioned, since one link can change
all others, so one task holds a few values per segment of one reader, but neither the reads nor the full edge list.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishladder.functions.clock import SECOND_US
from fishladder.operators import tracks
from fishladder.operators.blocks import with_row_numbers
from fishladder.operators.skew import lookup
from fishladder.scratch import Workspace

# Maximum distance, in antennas, between consecutive reads of one fish.
MAX_STEP = 2
# Maximum number of distinct days on which one transponder is read, since fish are released within a week.
MAX_DAYS = 7

_UNMATCHED = -1
# An augmenting path as (length, last start, last end). The end is _UNMATCHED if that start begins a new fish.
_Path = tuple[float, int, int]
_READ_COLUMNS = ("seq", "antenna", "ts", "source_file")
_PIECE_COLUMNS = (
    "first_seq",
    "tag",
    "reader",
    "piece_start",
    "piece_stop",
    "n_reads",
    "fish",
    "n_fish",
    "total_cost",
)


class TagSplitResult(NamedTuple):
    """Result of splitting shared tags. ``fish`` numbers each reader's chains from 1, ordered by first segment.

    Attributes:
        pieces: One row per segment with its ``fish``, and its reader's ``n_fish`` and ``total_cost``.
        reads: Every read with its ``reader`` and ``fish``.
    """

    pieces: DataFrame
    reads: DataFrame


def find_most_read_tag(reads: DataFrame) -> int | None:
    """Return the tag with the most reads, breaking ties by lowest tag, or None if there are no reads."""
    top = reads.groupBy("tag").count().orderBy(F.desc("count"), "tag").first()
    return top.tag if top else None


def find_tags_exceeding_max_days(
    reads: DataFrame, max_days: int = MAX_DAYS
) -> DataFrame:
    """Return the tags read on more than ``max_days`` distinct days, the longest one fish spends in the tank."""
    days = reads.select("tag", F.col("ts").cast("date")).distinct()
    return days.groupBy("tag").count().where(F.col("count") > max_days).select("tag")


def split_into_fish(
    reads: DataFrame, gap_s: float, work: Workspace, max_step: int = MAX_STEP
) -> TagSplitResult:
    """Split each tag in ``reads`` into individual fish. A link costs its antenna distance plus ln(1 + gap seconds)."""
    is_segment_start = tracks.is_run_start(gap_s) | (
        F.abs(F.col("antenna").cast("long") - F.col("previous_antenna")) > max_step
    )
    numbered = tracks.compute_running_counts(
        tracks.with_previous_read_by_reader(reads),
        {"piece": is_segment_start},
        _READ_COLUMNS,
        work,
    )
    sort_key = F.struct("ts", "seq")
    segments = numbered.groupBy("tag.tag", "tag.reader", "piece").agg(
        F.min_by("seq", sort_key).alias("first_seq"),
        F.min("ts").alias("piece_start"),
        F.max("ts").alias("piece_stop"),
        F.count("*").alias("n_reads"),
        F.min_by("antenna", sort_key).alias("first_antenna"),
        F.max_by("antenna", sort_key).alias("last_antenna"),
    )

    def link_segments(reader_segments: pa.Table) -> pa.Table:
        return _assign_fish_ids(reader_segments.sort_by("piece"), max_step)

    output_schema = f"{segments.schema.toNullable().toDDL()}, fish long, n_fish long, total_cost double"
    linked = work.spool(
        segments.groupBy("tag", "reader").applyInArrow(link_segments, output_schema)
    )
    join_key = ["tag", "reader", "piece"]
    labelled = lookup(
        numbered.select("tag.*", "piece", *_READ_COLUMNS),
        linked.select(*join_key, "fish"),
        join_key,
        ["seq"],
    )
    return TagSplitResult(
        linked.select(*_PIECE_COLUMNS),
        labelled.select("tag", *_READ_COLUMNS, "reader", "fish"),
    )


def assign_synthetic_tags(
    reads: DataFrame, shared_tags: DataFrame, gap_s: float, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Split ``shared_tags`` and assign each fish a synthetic tag, so that downstream steps can distinguish them.

    Synthetic tags are negative and lower than every observed tag. They decrease in order of shared tag, reader and
    fish, so they are deterministic for the same input but may change when reads are added.

    Returns:
        All reads, with other tags unchanged; and each new ``tag`` mapped to its ``shared_tag``, ``reader`` and ``fish``.
    """
    shared_flags = work.spool(
        shared_tags.select("tag").distinct().withColumn("is_shared", F.lit(True))
    )
    flagged = lookup(
        reads.select("tag", *_READ_COLUMNS), shared_flags, ["tag"], ["seq"], "left"
    )
    split = split_into_fish(flagged.where("is_shared").drop("is_shared"), gap_s, work)

    fish_key = ["tag", "reader", "fish"]
    first_synthetic_tag = min(reads.agg(F.min("tag")).first()[0] or 0, 0) - 1
    numbered = with_row_numbers(
        split.pieces.select(*fish_key).distinct(), fish_key, work.spool
    )
    tag_mapping = work.spool(
        numbered.select(
            *fish_key, (first_synthetic_tag - F.col("row_no")).alias("own_tag")
        )
    )
    retagged = lookup(split.reads, tag_mapping, fish_key, ["seq"]).select(
        F.col("own_tag").alias("tag"), *_READ_COLUMNS
    )
    unshared = flagged.where(F.isnull("is_shared")).drop("is_shared")
    return unshared.unionByName(retagged), tag_mapping.toDF(
        "shared_tag", "reader", "fish", "tag"
    )


def _assign_fish_ids(segments: pa.Table, max_step: int) -> pa.Table:
    links = _LinkGraph(segments, max_step)
    fish_ids, n_fish, costs = [], 0, []
    for segment, predecessor in enumerate(
        _MinCostMatching(links, len(segments)).before
    ):
        if predecessor == _UNMATCHED:
            n_fish += 1
            fish_ids.append(n_fish)
        else:
            fish_ids.append(fish_ids[predecessor])
            costs.append(links.cost(predecessor, segment))
    new_columns = {
        "fish": fish_ids,
        "n_fish": [n_fish] * len(fish_ids),
        "total_cost": [math.fsum(costs)] * len(fish_ids),
    }
    return pa.table(
        dict(zip(segments.column_names, segments.columns, strict=True)) | new_columns
    )


class _LinkGraph:
    """Candidate links between one reader's segments, computed on demand."""

    def __init__(self, segments: pa.Table, max_step: int) -> None:
        self._starts, self._stops, self._entries, self.exits = (
            segments[name].cast(pa.int64()).to_numpy()
            for name in ("piece_start", "piece_stop", "first_antenna", "last_antenna")
        )
        self._max_step = max_step
        self._near = {
            entry: np.flatnonzero(abs(self.exits - entry) <= max_step)
            for entry in set(self._entries)
        }
        self.dearest = max_step + math.log1p(
            (self._starts[-1] - self._starts[0]) / SECOND_US
        )

    def exits_near(self, segment: int) -> range:
        """Return the antennas from which a fish can reach the start of ``segment``."""
        return range(
            self._entries[segment] - self._max_step,
            self._entries[segment] + self._max_step + 1,
        )

    def into(self, segment: int, budget: float) -> np.ndarray:
        """Return the candidate predecessors of ``segment``, except those whose time cost alone exceeds ``budget``."""
        max_gap_us = (
            math.ceil(math.expm1(min(budget, self.dearest)) * SECOND_US * (1 + 1e-9))
            + 1
        )
        min_index = self._stops.searchsorted(
            max(int(self._starts[segment]) - max_gap_us, int(self._stops[0]))
        )
        candidates = self._near[self._entries[segment]]
        return candidates[slice(*candidates.searchsorted([min_index, segment]))]

    def cost(self, predecessors: np.ndarray | int, segment: int) -> np.ndarray:
        """Return the cost of linking each of ``predecessors`` to ``segment``."""
        gap_s = (self._starts[segment] - self._stops[predecessors]) / SECOND_US
        return abs(self.exits[predecessors] - self._entries[segment]) + np.log1p(gap_s)


class _MinCostMatching:
    """Find each segment's predecessor (``before``) using shortest augmenting paths (Jonker and Volgenant, 1987).

    Starts are added one at a time. The new start is matched to an end, whose previous successor is rematched, and so
    on, until an unmatched end is reached or a start begins a new fish, which costs more than all links combined. Dual
    prices on starts and ends keep the reduced costs in Dijkstra's search non-negative. The search only looks back as
    far as a link could still beat the nearest unmatched end, so it stays short when fish return frequently.
    """

    def __init__(self, links: _LinkGraph, n_segments: int) -> None:
        self.before = [_UNMATCHED] * n_segments
        self._after = [_UNMATCHED] * n_segments
        self._links = links
        self._new_fish = n_segments * links.dearest + 1
        self._start_prices, self._end_prices = np.zeros((2, n_segments))
        self._distances = np.full(n_segments, np.inf)
        self._takers = np.zeros(n_segments, np.int64)
        self._passed_for = np.zeros(n_segments, np.int64)
        self._free_ends: defaultdict[int, list[int]] = defaultdict(list)
        for segment in range(1, n_segments):
            self._free_ends[links.exits[segment - 1]].append(segment - 1)
            visited: dict[int, float] = {}
            length, start, end = self._shortest_path(segment, visited)
            self._reprice(segment, length, visited)
            self._shift(start, end, segment)

    def _direct_paths(self, segment: int) -> Iterator[_Path]:
        """Yield the single-edge paths: to a new fish, and to the latest unmatched end at each nearby antenna."""
        yield self._new_fish, segment, _UNMATCHED
        for ends in map(self._free_ends.get, self._links.exits_near(segment)):
            while ends and self._after[ends[-1]] != _UNMATCHED:
                ends.pop()
            if ends:
                yield self._links.cost(ends[-1], segment), segment, ends[-1]

    def _shortest_path(self, segment: int, visited: dict[int, float]) -> _Path:
        """Find the shortest augmenting path, recording in ``visited`` the distance of each end closer than its length."""
        distances = self._distances
        best = min(self._direct_paths(segment))
        start = segment
        distance = 0.0
        min_index = segment - 1
        while True:
            base_cost = distance - self._start_prices[start]
            best = min(best, (base_cost + self._new_fish, start, _UNMATCHED))
            ends = self._links.into(start, budget=best[0] - base_cost)
            ends = ends[self._passed_for[ends] != segment]
            new_distances = (
                base_cost + self._links.cost(ends, start) - self._end_prices[ends]
            )
            improved = new_distances < distances[ends]
            distances[ends[improved]], self._takers[ends[improved]] = (
                new_distances[improved],
                start,
            )

            min_index = min([min_index, *ends[:1].tolist()])
            end = min_index + int(distances[min_index:segment].argmin())
            distance = distances[end]
            if distance < best[0] and self._after[end] == _UNMATCHED:
                best = distance, int(self._takers[end]), end
            if distance >= best[0]:
                distances[min_index:segment] = np.inf
                return best
            visited[end], distances[end], self._passed_for[end] = (
                distance,
                np.inf,
                segment,
            )
            start = self._after[end]

    def _reprice(self, segment: int, length: float, visited: dict[int, float]) -> None:
        self._start_prices[segment] = length
        for end, distance in visited.items():
            self._end_prices[end] -= length - distance
            self._start_prices[self._after[end]] += length - distance

    def _shift(self, start: int, end: int, segment: int) -> None:
        """Augment backwards along the path: match each start to its new end, freeing its old end for the previous start."""
        while True:
            old_end = self.before[start]
            self.before[start] = end
            if end != _UNMATCHED:
                self._after[end] = start
            if start == segment:
                return
            start, end = int(self._takers[old_end]), old_end
