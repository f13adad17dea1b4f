"""Nearest-neighbour search over run routes, using dynamic time warping (DTW) with lower-bound pruning.

Runs with identical routes are each other's nearest neighbours, so routes are deduplicated first, and only those with
too few runs become queries. Two lower bounds prune most pairs. Both are half a Manhattan distance:

- Between the counts of *crossings* from each antenna to the next, plus the first and last antenna. Wherever one
  route crosses and the other does not, they start or stop lying on different sides, which costs 1 per step.
- Between the counts of *visits* to each antenna. Each extra visit causes a mismatch, which involves two antennas.

Routes are partitioned into *tiles* of similar routes. Searching its own tile gives each query a radius. It is then
replicated only to tiles within that radius, filtered first by their *band* of total crossings, then by the bounding
box of their counts. Within a tile, DTW runs in order of increasing lower bound, until the bound exceeds the radius.
Distances are small integers, so most candidates can at best tie. Those that would lose the tie-break are skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.functions.numbers import int_div
from fishladder.operators.blocks import with_row_numbers
from fishladder.operators.skew import lookup, salted_join, task_count
from fishladder.scratch import Workspace

ROUTES_PER_TILE = 2048
# Within a band, total crossings differ by a factor of about 1 + 1 / BANDS_PER_E_FOLD.
BANDS_PER_E_FOLD = 4
# Approximate number of array elements per vectorized DTW batch.
MAX_CELLS_PER_BATCH = 1 << 17
# Minimum cells per diagonal for diagonal-wise DTW; below this, the per-step overhead dominates.
MIN_DIAGONAL_CELLS = 512

_COUNT_COLUMNS = ("crossings", "visits")
_INFINITE_DISTANCE = 2**60
_MAX_ID = 2**63 - 1


def similar_runs(
    legs: DataFrame, antennas: range, workspace: Workspace, top: int = 3
) -> DataFrame:
    """Return each run's ``top`` nearest neighbours, ranked by ``warp_distance`` and then ``first_seq``.

    Fewer are returned only if there are not enough other runs. The distance is the minimum sum of absolute
    differences over all alignments of two full routes, with no warping window.

    Args:
        legs: ``tag``, ``run``, ``leg``, ``route`` and ``first_seq``, as returned by ``tracks.build_route_legs``.
        antennas: Antennas counted in the lower bounds. Routes may visit others, which only slows the search.
    """
    route = F.flatten(F.sort_array(F.collect_list(F.struct("leg", "route")))["route"])
    run_routes = legs.groupBy("tag", "run").agg(
        F.max("first_seq").alias("first_seq"), route.alias("route")
    )
    runs = workspace.spool(
        run_routes.withColumn(
            "key", F.struct(*(F.xxhash64(F.lit(seed), "route") for seed in range(2)))
        )
    )

    # Only the first top + 1 runs of a route can be a neighbour of any run.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("first_seq"))
    earliest_runs = workspace.spool(
        runs.withColumn("place", row_number).where(F.col("place") <= top + 1)
    )
    routes = earliest_runs.groupBy("key").agg(
        F.min("first_seq").alias("id"),
        F.any_value("route").alias("route"),
        (F.count("*") <= top).alias("is_rare"),
    )
    tiled = _assign_tiles(routes, antennas, workspace)
    nearest = _nearest_routes(tiled, top, workspace).select(
        "key", "other_key", "distance"
    )

    other_runs = earliest_runs.select(
        F.col("key").alias("other_key"), "first_seq", "tag"
    )
    candidates = salted_join(
        nearest.union(tiled.selectExpr("key", "key", "0L")),
        other_runs,
        ["other_key"],
        ["key"],
    )
    top_candidates = F.slice(
        F.sort_array(F.collect_list(F.struct("distance", "first_seq", "tag"))),
        1,
        top + 1,
    )
    top_by_route = workspace.spool(
        candidates.groupBy("key").agg(top_candidates.alias("best"))
    )
    neighbours = F.slice(
        F.filter("best", lambda other: other["first_seq"] != F.col("first_seq")), 1, top
    )
    return (
        lookup(
            runs.select("key", "first_seq", "tag"), top_by_route, ["key"], ["first_seq"]
        )
        .select("first_seq", "tag", F.posexplode(neighbours).alias("place", "other"))
        .selectExpr(
            "first_seq",
            "tag",
            "place + 1 AS neighbour_rank",
            "other.first_seq AS neighbour_seq",
            "other.tag AS neighbour_tag",
            "other.distance AS warp_distance",
        )
    )


def _travel_band(travel: Column) -> Column:
    return F.floor(BANDS_PER_E_FOLD * F.log1p(F.greatest(travel, F.lit(0))))


def _assign_tiles(
    routes: DataFrame, antennas: range, workspace: Workspace
) -> DataFrame:
    """Add the lower-bound count vectors, ``travel`` (total crossings) and ``tile``. A tile never spans bands."""

    @F.arrow_udf("crossings array<long>, visits array<long>, travel long")
    def compute_counts(batch: pa.Array) -> pa.Array:
        return pa.array([_counts(route.values.to_numpy(), antennas) for route in batch])

    with_counts = routes.withColumn("counts", compute_counts("route")).select(
        *routes.columns, "counts.*"
    )
    sort_keys = {
        "band": _travel_band(F.col("travel")),
        "peak": F.array_max("route"),
        "end": F.element_at("route", -1),
    }
    numbered = with_row_numbers(
        workspace.spool(with_counts.withColumns(sort_keys)),
        [*sort_keys, "crossings", "id"],
        workspace.spool,
    )
    return numbered.select(
        *with_counts.columns,
        F.struct("band", int_div("row_no", ROUTES_PER_TILE)).alias("tile"),
    )


def _nearest_routes(tiled: DataFrame, top: int, workspace: Workspace) -> DataFrame:
    """Return the ``top`` nearest other routes per rare route ``key``, ranked by ``distance`` and then earliest run."""
    rare_routes = tiled.where("is_rare")
    no_limits = {"radius": _INFINITE_DISTANCE, "last_id": _MAX_ID}
    initial_columns = {
        name: F.lit(value).cast("long")
        for name, value in (no_limits | {"lot": 0}).items()
    }
    local_matches = workspace.spool(
        _search_tiles(rare_routes.withColumns(initial_columns), tiled, top)
    )
    farthest = F.max(
        F.struct(F.col("distance").alias("radius"), F.col("other_id").alias("last_id"))
    )
    limits = (
        local_matches.groupBy("key")
        .agg(F.when(F.count("*") == top, farthest).alias("worst"))
        .select("key", "worst.*")
    )
    queries = (
        rare_routes.join(limits, "key", "left")
        .fillna(no_limits)
        .withColumnRenamed("tile", "home")
    )

    max_l1 = 2 * F.col("radius")
    travel = F.col("travel")
    band_queries = queries.withColumn(
        "band",
        F.explode(
            F.sequence(_travel_band(travel - max_l1), _travel_band(travel + max_l1))
        ),
    )
    tile_queries = workspace.spool(
        salted_join(
            band_queries,
            workspace.spool(_tile_bounding_boxes(tiled)),
            ["band"],
            ["home"],
        )
        .where(
            (F.col("tile") != F.col("home"))
            & (F.greatest(*map(_distance_to_box, _COUNT_COLUMNS)) <= max_l1)
        )
        .select(*tiled.columns, *no_limits)
    )
    salt_counts = workspace.spool(
        tile_queries.groupBy("tile").agg(
            F.ceil(F.count("*") / ROUTES_PER_TILE).alias("n_lots")
        )
    )
    salted = lookup(tile_queries, salt_counts, ["tile"], ["id"]).withColumn(
        "lot", F.pmod(F.xxhash64("id"), "n_lots")
    )
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy("distance", "other_id")
    )
    return (
        local_matches.union(_search_tiles(salted, tiled, top))
        .withColumn("place", rank)
        .where(F.col("place") <= top)
    )


def _tile_bounding_boxes(tiled: DataFrame) -> DataFrame:
    """Return the element-wise minimum and maximum of each count vector per tile."""

    def box_corner(name: str, reducer: Callable[..., Column]) -> Column:
        return F.aggregate(
            name,
            F.col(name)[0],
            lambda acc, x: F.zip_with(acc, x, lambda a, b: reducer(a, b)),
        )

    tile_counts = tiled.groupBy("tile").agg(
        *(F.collect_list(name).alias(name) for name in _COUNT_COLUMNS)
    )
    reducers = {"least": F.least, "most": F.greatest}
    corners = (
        box_corner(name, reducer).alias(f"{side}_{name}")
        for name in _COUNT_COLUMNS
        for side, reducer in reducers.items()
    )
    return tile_counts.select("tile", "tile.band", *corners)


def _distance_to_box(name: str) -> Column:
    lower = F.col(f"least_{name}")
    upper = F.col(f"most_{name}")
    gaps = F.transform(
        name, lambda x, i: F.greatest(lower[i] - x, x - upper[i], F.lit(0))
    )
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def _search_tiles(queries: DataFrame, tiled: DataFrame, top: int) -> DataFrame:
    """Run a top-k search for each salt bucket (``lot``) of queries against the routes in its ``tile``."""
    group_keys = ["tile", "lot"]

    def search_group(table: pa.Table) -> pa.Table:
        is_query = table["radius"].is_valid()
        query_rows = table.filter(is_query)
        candidates = table.filter(pc.invert(is_query))
        query_idx, match_idx, distances = _top_k_within_radius(
            query_rows, candidates, top, query_rows["last_id"].to_numpy()
        )
        columns = [
            query_rows["key"].take(query_idx),
            candidates["key"].take(match_idx),
            candidates["id"].take(match_idx),
            distances,
        ]
        return pa.table(columns, ["key", "other_key", "other_id", "distance"])

    key_type = tiled.schema["key"].dataType.simpleString()
    combined = queries.unionByName(
        queries.select(*group_keys).distinct().join(tiled, "tile"),
        allowMissingColumns=True,
    )
    grouped = combined.repartition(task_count(tiled.sparkSession), *group_keys).groupBy(
        *group_keys
    )
    return grouped.applyInArrow(
        search_group,
        f"key {key_type}, other_key {key_type}, other_id long, distance long",
    )


class _PackedRoutes(NamedTuple):
    """Routes stored as one flat antenna array, with a start offset and length per route."""

    antennas: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, *tables: pa.Table) -> _PackedRoutes:
        routes = pa.concat_tables(tables)["route"]
        lengths = pc.list_value_length(routes).to_numpy()
        return cls(
            pc.list_flatten(routes).to_numpy().astype(np.int64),
            np.cumsum(lengths) - lengths,
            lengths,
        )

    def side_by_side(self, indices: np.ndarray) -> np.ndarray:
        """Return a matrix with one column per selected route. Shorter routes get arbitrary, unused padding."""
        return self.antennas.take(
            self.starts[indices] + np.arange(self.lengths[indices].max())[:, None],
            mode="clip",
        )


def _counts(route: np.ndarray, antennas: range) -> dict[str, object]:
    positions = route.clip(antennas[0], antennas[-1]) - antennas[0]
    lower, upper = np.sort([positions[:-1], positions[1:]], axis=0)
    crossings = np.cumsum(
        np.bincount(lower, minlength=len(antennas))
        - np.bincount(upper, minlength=len(antennas))
    )
    visits = np.bincount(
        positions[positions + antennas[0] == route], minlength=len(antennas)
    )
    return {
        "crossings": np.append(crossings[:-1], route[[0, -1]]),
        "visits": visits,
        "travel": crossings.sum(),
    }


def _smallest_int_dtype(max_value: int) -> type[np.signedinteger]:
    """Return the narrowest dtype whose maximum exceeds ``max_value``. Narrow integers sum several times faster."""
    return next(
        (
            dtype
            for dtype in (np.int8, np.int16, np.int32)
            if max_value < np.iinfo(dtype).max
        ),
        np.int64,
    )


def _lower_bounds(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Return a lower bound on the DTW distance from each query (row) to each candidate (column)."""

    def to_matrix(table: pa.Table, name: str) -> np.ndarray:
        return pc.list_flatten(table[name]).to_numpy().reshape(len(table), -1)

    return (
        np.maximum(
            *(
                _manhattan(to_matrix(queries, name), to_matrix(candidates, name))
                for name in _COUNT_COLUMNS
            )
        )
        + 1
    ) // 2


def _manhattan(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise Manhattan distances between the rows of two arrays, in chunks that fit the CPU cache."""
    stacked = np.vstack([ones, others])
    stacked -= stacked.min(axis=0)
    dtype = _smallest_int_dtype(stacked.max(axis=0).sum())
    ones, others = np.hsplit(stacked.T.astype(dtype, order="C"), [len(ones)])
    distances = np.zeros((ones.shape[1], others.shape[1]), dtype)
    chunk_rows = 1 + MAX_CELLS_PER_BATCH // distances.shape[1]
    for start in range(0, len(distances), chunk_rows):
        chunk = distances[start : start + chunk_rows]
        diffs = np.empty_like(chunk)
        for left, right in zip(
            ones[:, start : start + chunk_rows, None], others, strict=True
        ):
            chunk += np.abs(np.subtract(left, right, out=diffs), out=diffs)
    return distances


def _top_k_within_radius(
    queries: pa.Table,
    candidates: pa.Table,
    top: int,
    last_ids: np.ndarray | int = _MAX_ID,
) -> np.ndarray:
    """Return query index, candidate index and distance for the ``top`` matches within each query's radius.

    Ties go to the smaller id. At exactly the radius, only ids up to the query's entry in ``last_ids`` qualify.
    """
    routes = _PackedRoutes.of(queries, candidates)
    bounds = _lower_bounds(queries, candidates)
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    radii, last_ids = queries["radius"].to_numpy().copy(), np.full(
        len(queries), last_ids
    )

    def filter_pairs(
        ones: np.ndarray, others: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        is_within = (
            distances + (candidate_ids[others] > last_ids[ones]) <= radii[ones]
        ) & (candidate_ids[others] != query_ids[ones])
        return np.array([ones[is_within], others[is_within], distances[is_within]])

    top_matches = np.empty((3, 0), np.int64)
    max_bounds = bounds.max(axis=1)
    searched_to = bounds.min(axis=1).astype(np.int64) - 1
    step = 1
    while len(
        active_rows := np.flatnonzero(searched_to < np.minimum(radii, max_bounds))
    ):
        upper_limits = np.minimum(searched_to + step, np.minimum(radii, max_bounds))
        query_idx, match_idx = _indices_between(
            bounds, active_rows, searched_to, upper_limits
        )
        query_idx, match_idx, _ = filter_pairs(
            query_idx, match_idx, bounds[query_idx, match_idx]
        )
        matches = np.hstack(
            [
                top_matches,
                filter_pairs(
                    query_idx,
                    match_idx,
                    _warp_distances(routes, query_idx, len(queries) + match_idx),
                ),
            ]
        )
        matches = matches[
            :, np.lexsort((candidate_ids[matches[1]], matches[2], matches[0]))
        ]
        ranks = np.arange(matches.shape[1]) - matches[0].searchsorted(matches[0])
        top_matches, (query_idx, match_idx, distances) = (
            matches[:, ranks < top],
            matches[:, ranks == top - 1],
        )
        radii[query_idx], last_ids[query_idx] = distances, candidate_ids[match_idx]
        searched_to, step = upper_limits, 2 * step
    return top_matches


def _indices_between(
    bounds: np.ndarray,
    rows: np.ndarray,
    lower_limits: np.ndarray,
    upper_limits: np.ndarray,
) -> list[np.ndarray]:
    """Return the row and column indices of ``bounds`` in ``rows`` that fall in their row's (lower, upper] range."""
    lower, upper = (
        limits[rows, None].astype(bounds.dtype)
        for limits in (lower_limits, upper_limits)
    )
    row_bounds = bounds[rows]
    row_idx, columns = np.divmod(
        np.flatnonzero((lower < row_bounds) & (row_bounds <= upper)), bounds.shape[1]
    )
    return [rows[row_idx], columns]


def _warp_distances(
    routes: _PackedRoutes, ones: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """Compute the DTW distance of each pair of routes, batching pairs of similar lengths."""
    shorter, longer = np.where(
        routes.lengths[ones] <= routes.lengths[others], [ones, others], [others, ones]
    )
    length_buckets = np.frexp(routes.lengths)[1].astype(np.int16)
    bucket_keys = length_buckets[longer] << 8 | length_buckets[shorter]
    distances = np.empty(len(ones), np.int64)
    for bucket_key in np.flatnonzero(np.bincount(bucket_keys)).tolist():
        bucket_pairs = np.flatnonzero(bucket_keys == bucket_key)
        n_cells = len(bucket_pairs) * int(routes.lengths[longer[bucket_pairs]].max())
        for batch in np.array_split(
            bucket_pairs, min(len(bucket_pairs), 1 + n_cells // MAX_CELLS_PER_BATCH)
        ):
            use_diagonals = routes.lengths[shorter[batch]].sum() >= MIN_DIAGONAL_CELLS
            distances[batch] = (_dtw_by_diagonals if use_diagonals else _dtw_by_rows)(
                routes, shorter[batch], longer[batch]
            )
    return distances


def _dtw_by_diagonals(
    routes: _PackedRoutes, shorter: np.ndarray, longer: np.ndarray
) -> np.ndarray:
    """Compute DTW for a batch of pairs one anti-diagonal at a time. Each depends only on the previous two."""
    rows = routes.side_by_side(shorter)
    columns = routes.side_by_side(longer)
    height, width = len(rows), len(columns)
    min_antenna = int(min(rows.min(), columns.min()))
    max_antenna = int(max(rows.max(), columns.max()))
    # Every cell is reachable in at most `width` steps, which bounds the cumulative cost.
    dtype = _smallest_int_dtype((max_antenna - min_antenna) * width)
    rows = (rows - min_antenna).astype(dtype)
    reversed_columns = (columns[::-1] - min_antenna).astype(dtype)

    # Diagonals are indexed by row, from 1. Cells outside the cost matrix hold a sentinel too large to be the minimum.
    prev2, prev, current = np.full(
        (3, height + 1, len(shorter)), np.iinfo(dtype).max, dtype
    )
    prev[1] = np.abs(rows[0] - reversed_columns[-1])
    pairs = np.arange(len(shorter))
    last_row_idx = routes.lengths[shorter].astype(np.int64) * len(pairs) + pairs
    end_costs = [prev.take(last_row_idx)]
    for diagonal in range(1, height + width - 1):
        start = max(0, diagonal - width + 1)
        stop = min(height, diagonal + 1)
        shift = width - 1 - diagonal
        cells = np.minimum(
            prev[start:stop],
            prev[start + 1 : stop + 1],
            out=current[start + 1 : stop + 1],
        )
        np.minimum(cells, prev2[start:stop], out=cells)
        cells += np.abs(
            rows[start:stop] - reversed_columns[start + shift : stop + shift]
        )
        prev2, prev, current = prev, current, prev2
        end_costs.append(prev.take(last_row_idx))
    return np.array(end_costs)[
        routes.lengths[shorter] + routes.lengths[longer] - 2, pairs
    ]


def _dtw_by_rows(
    routes: _PackedRoutes, shorter: np.ndarray, longer: np.ndarray
) -> np.ndarray:
    """Compute DTW for a batch of pairs one row at a time. A cumulative minimum replaces the inner loop."""
    columns = routes.side_by_side(longer)
    end_idx = (routes.lengths[longer] - 1, np.arange(len(longer)))
    entry_costs = np.full_like(columns, _INFINITE_DISTANCE)
    entry_costs[0] = 0
    end_costs = []
    for antennas in routes.side_by_side(shorter):
        costs = np.abs(columns - antennas)
        prefix_sums = np.cumsum(costs, axis=0)
        row = prefix_sums + np.minimum.accumulate(entry_costs + costs - prefix_sums)
        end_costs.append(row[end_idx])
        entry_costs[0], entry_costs[1:] = row[0], np.minimum(row[1:], row[:-1])
    return np.array(end_costs)[routes.lengths[shorter] - 1, np.arange(len(shorter))]
