"""Find downloads whose reads are largely contained in another, using an exact containment join with prefix filtering.

If a download needs n matching reads, any download that contains that many must contain one outside its n - 1
most frequent reads (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins", 2006). So only
the rarer reads, its *prefix*, are joined to all downloads. The frequent reads are checked only against the few
resulting candidates. A read that appears in every download therefore generates no candidate pairs.

Identical downloads are deduplicated first and inherit the pairs of their canonical download at the end. Nearly
equal timestamps are bucketed into short *cells*; a read near a cell boundary is also assigned to the adjacent cell.
Reads are shuffled twice, in time ranges that compress well. Reads that are alone in a cell are dropped before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishladder.functions.clock import MINUTE_US, epoch_micros, from_epoch_micros
from fishladder.functions.numbers import floor_to, is_true, int_div
from fishladder.operators.blocks import running_frame
from fishladder.operators.reads import is_complete, with_membership_flag
from fishladder.operators.skew import (
    lookup,
    salted_join,
    task_count,
    estimate_task_count,
)
from fishladder.scratch import Workspace, spool

# Log timestamps have a resolution of 8.64 microseconds, so they differ from the archive's by up to half of that.
TOLERANCE_US = 5
# Cell width as a multiple of the tolerance. At this width, one read in sixteen is also assigned to a second cell.
CELL_WIDTH_IN_TOLERANCES = 32

_DOWNLOAD_KEY = ["origin", "source_file"]
_CELL_KEY = ["tag", "antenna", "cell"]
_READ_COLUMNS = ["id", "tag", "antenna", "time_us"]
_FINGERPRINT_COLUMNS = ["n_reads", "first_us", "last_us", "hash_0", "hash_1"]


def overlapping_downloads(
    rows: DataFrame, min_percent: int = 50, tolerance_us: int = TOLERANCE_US
) -> DataFrame:
    """Return ordered download pairs where at least ``min_percent`` of the first's reads have a match in the second.

    A download is identified by ``origin`` and ``source_file``, and its reads are its distinct complete rows. Reads
    match if they have the same tag and antenna and are at most ``tolerance_us`` apart. Each matched read counts once.
    ``first_ts`` and ``last_ts`` span the first download's matched reads.
    """
    with Workspace(rows.sparkSession, "overlaps", compact=True) as work:
        downloads, _, pairs = _find_overlaps(rows, min_percent, tolerance_us, work)
        canonical = downloads.where(F.col("id") == F.col("own_id"))
        self_pairs = canonical.selectExpr(
            "id", "id AS other", "n_reads AS n_shared", "first_us", "last_us"
        )
        return spool(
            _expand_pairs_to_copies(
                work.spool(pairs.unionByName(self_pairs)), downloads
            ),
            "overlaps",
        )


def flag_duplicate_reads(
    rows: DataFrame,
    work: Workspace,
    min_percent: int = 50,
    tolerance_us: int = TOLERANCE_US,
) -> DataFrame:
    """Add ``repeats_origin`` and ``repeats_file``: the download that already contains the row's read, or null.

    Downloads are prioritized by read count, descending, then by origin and file name. A read is a duplicate if it
    has a match in a higher-priority download that overlaps its own, as defined by :func:`overlapping_downloads`;
    the highest-priority such download is reported. The ordering has no cycles, so dropping all duplicates always
    leaves one copy. Incomplete rows are not flagged, nor are copies within one download, which are distinguished
    by ``seq``. Identical downloads are never joined pairwise, however many there are.
    """
    downloads, cells, pairs = _find_overlaps(rows, min_percent, tolerance_us, work)
    priority = F.struct((-F.col("n_reads")).alias("order"), *_DOWNLOAD_KEY)
    priorities = work.spool(
        downloads.groupBy("id").agg(F.min(priority).alias("leader"))
    )
    copy_of = F.when(F.col("leader") < priority, F.col("leader")).alias("copy_of")
    with_copy_of = lookup(downloads, priorities, ["id"], _DOWNLOAD_KEY).select(
        *_DOWNLOAD_KEY, "id", copy_of
    )
    sources = _find_duplicate_sources(cells, pairs, priorities, tolerance_us, work)
    affected_downloads = work.spool(
        with_membership_flag(with_copy_of, sources.select("id"), "is_held").where(
            "is_held OR copy_of IS NOT NULL"
        )
    )

    # Most downloads have no duplicate reads, so their rows bypass the read-level join.
    with_ids = lookup(
        rows.withColumn("time_us", epoch_micros("ts")),
        affected_downloads,
        _DOWNLOAD_KEY,
        ["seq"],
        "left",
    )
    with_source = lookup(
        with_ids.where("is_held"), sources, _READ_COLUMNS, ["seq"], "left"
    )
    flagged = with_source.unionByName(
        with_ids.where(~is_true("is_held")), allowMissingColumns=True
    )
    source = F.when(is_complete(), F.coalesce("holder", "copy_of"))
    return flagged.select(
        *rows.columns,
        source.origin.alias("repeats_origin"),
        source.source_file.alias("repeats_file"),
    )


def _find_overlaps(
    rows: DataFrame, min_percent: int, tolerance_us: int, work: Workspace
) -> tuple[DataFrame, ...]:
    """Return all downloads, the cells shared by canonical downloads, and the overlapping canonical pairs."""
    if not 0 < min_percent <= 100 or tolerance_us < 0:
        raise ValueError(
            "min_percent must be above 0 and at most 100, and the tolerance not negative"
        )
    min_shared = int_div(F.col("n_reads") * min_percent + 99, 100)
    complete = rows.where(is_complete()).select(
        *_DOWNLOAD_KEY, "tag", "antenna", epoch_micros("ts").alias("time_us")
    )
    # Each download lands in only a few partitions, so its totals are partially aggregated before the shuffle.
    by_hour = complete.withColumn("hour", int_div("time_us", 60 * MINUTE_US))
    reads = work.spool(
        by_hour.repartition(task_count(rows.sparkSession), *_DOWNLOAD_KEY, "hour")
        .distinct()
        .drop("hour")
    )
    downloads = _assign_canonical_ids(reads, work)
    canonical = downloads.where(F.col("id") == F.col("own_id")).select(
        *_DOWNLOAD_KEY, "id", "n_reads"
    )
    visits = lookup(
        work.spool(_explode_to_shared_cells(reads, tolerance_us)),
        canonical,
        _DOWNLOAD_KEY,
        ["tag", "time_us"],
    )
    cells = work.spool(
        _aggregate_shared_cells(visits.drop(*_DOWNLOAD_KEY), tolerance_us, work)
    )
    return (
        downloads,
        cells,
        _find_containment_pairs(cells, min_shared, tolerance_us, work),
    )


def _find_duplicate_sources(
    cells: DataFrame,
    pairs: DataFrame,
    priorities: DataFrame,
    tolerance_us: int,
    work: Workspace,
) -> DataFrame:
    """Return canonical reads matched in a higher-priority paired download, with the top such download as ``holder``."""
    ranked = lookup(
        work.spool(pairs.select("id", "other")), priorities, ["id"], ["other"]
    )
    ranked = lookup(ranked, priorities.toDF("other", "holder"), ["other"], ["id"])
    higher_priority = work.spool(
        ranked.where(F.col("holder") < F.col("leader")).drop("leader")
    )
    probes = lookup(
        cells.select("id", *_CELL_KEY, "own"), higher_priority, ["id"], _CELL_KEY
    )
    matches = probes.join(_alias_as_other(cells), ["other", *_CELL_KEY]).withColumn(
        "time_us", F.explode(_matching_times(tolerance_us))
    )
    return work.spool(
        matches.groupBy(*_READ_COLUMNS).agg(F.min("holder").alias("holder"))
    )


def _alias_as_other(cells: DataFrame) -> DataFrame:
    return cells.select(F.col("id").alias("other"), *_CELL_KEY, "near")


def _matching_times(tolerance_us: int) -> Column:
    """Filter a download's ``own`` timestamps in a cell to those within tolerance of one in the other download."""
    return F.filter(
        "own",
        lambda own_us: F.exists(
            "near", lambda other_us: F.abs(own_us - other_us) <= tolerance_us
        ),
    )


def _assign_canonical_ids(reads: DataFrame, work: Workspace) -> DataFrame:
    """Assign each download a unique ``own_id`` and an ``id`` shared by identical downloads, using a 128-bit hash."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "tag", "antenna", "time_us"))
        for seed in range(2)
    )
    fingerprints = reads.groupBy(*_DOWNLOAD_KEY).agg(
        F.count("*"), F.min("time_us"), F.max("time_us"), *hashes
    )
    downloads = work.spool(
        fingerprints.toDF(*_DOWNLOAD_KEY, *_FINGERPRINT_COLUMNS).withColumn(
            "own_id", F.monotonically_increasing_id()
        )
    )
    canonical_ids = downloads.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.min("own_id").alias("id")
    )
    return work.spool(
        salted_join(downloads, canonical_ids, _FINGERPRINT_COLUMNS, ["own_id"])
    )


def _cell_width(tolerance_us: int) -> int:
    return CELL_WIDTH_IN_TOLERANCES * max(tolerance_us, 1)


def _explode_to_shared_cells(reads: DataFrame, tolerance_us: int) -> DataFrame:
    """Explode distinct reads to one row per ``cell`` within tolerance, dropping cells with only one read.

    Cells are short enough that each holds at most a few reads per download.
    """
    time = F.col("time_us")
    width = _cell_width(tolerance_us)
    base_cell = floor_to(time, width)
    min_offset, max_offset = (
        floor_to(time + shift, width) - base_cell
        for shift in (-tolerance_us, tolerance_us)
    )
    cell = base_cell + F.col("step")
    window = Window.partitionBy("tag", "minute").orderBy("antenna", "cell")
    same_as_previous, same_as_next = (
        (offset_fn("cell").over(window) == F.col("cell"))
        & (offset_fn("antenna").over(window) == F.col("antenna"))
        for offset_fn in (F.lag, F.lead)
    )
    return (
        reads.withColumn(
            "step", F.explode(F.sequence(min_offset, max_offset, F.lit(width)))
        )
        .withColumn("minute", int_div(cell, MINUTE_US))
        .repartition(estimate_task_count(reads), "tag", "minute")
        .withColumn("cell", cell)
        .withColumn("has_company", same_as_previous | same_as_next)
        .where("has_company")
        .select(*reads.columns, "cell")
    )


def _aggregate_shared_cells(
    visits: DataFrame, tolerance_us: int, work: Workspace
) -> DataFrame:
    """Collect timestamps per download and shared cell: ``own`` (inside the cell) and ``near`` (all assigned to it).

    ``commonness`` is the floored base-2 logarithm of the number of reads in the cell.
    """
    time = F.col("time_us")
    width = _cell_width(tolerance_us)
    cells = visits.groupBy(*_CELL_KEY).agg(
        F.floor(F.log2(F.count("*"))).alias("commonness"),
        (F.min("id") < F.max("id")).alias("is_shared"),
    )
    return (
        lookup(visits, work.spool(cells.where("is_shared")), _CELL_KEY, ["id"])
        .groupBy("id", "n_reads", *_CELL_KEY, "commonness")
        .agg(
            F.collect_list(F.when(floor_to(time, width) == F.col("cell"), time)).alias(
                "own"
            ),
            F.collect_list(time).alias("near"),
        )
    )


def _prefix_filter_cutoffs(cells: DataFrame, min_shared: Column) -> DataFrame:
    """Return each download's commonness cutoff (``cut``) and the number of reads above it (``n_common``).

    Downloads with too few shared reads are omitted. The cutoff comes from a histogram, which avoids sorting reads.
    """
    most_common_first = running_frame(
        Window.partitionBy("id").orderBy(F.desc("commonness"))
    )
    return (
        cells.groupBy("id", "n_reads", "commonness")
        .agg(F.sum(F.size("own")).alias("n_here"))
        .withColumn("n_so_far", F.sum("n_here").over(most_common_first))
        .where(F.col("n_so_far") >= min_shared)
        .groupBy("id")
        .agg(
            F.max("commonness").alias("cut"),
            F.min(F.col("n_so_far") - F.col("n_here")).alias("n_common"),
        )
    )


def _find_containment_pairs(
    cells: DataFrame, min_shared: Column, tolerance_us: int, work: Workspace
) -> DataFrame:
    """Return the (``id``, ``other``) pairs with at least ``min_shared`` matching reads."""
    pair_key = ["id", "other", "n_reads", "n_common"]

    def aggregate_by_pair(partials: DataFrame) -> DataFrame:
        aggs = F.sum("n_shared"), F.min("first_us"), F.max("last_us")
        return partials.groupBy(*pair_key).agg(*aggs).toDF(*partials.columns)

    def summarize_matches(joined: DataFrame) -> DataFrame:
        return joined.withColumn("times", _matching_times(tolerance_us)).selectExpr(
            *pair_key,
            "bigint(size(times)) AS n_shared",
            "array_min(times) AS first_us",
            "array_max(times) AS last_us",
        )

    others = _alias_as_other(cells)
    with_cutoff = lookup(
        cells.drop("near").where(F.size("own") > 0),
        work.spool(_prefix_filter_cutoffs(cells, min_shared)),
        ["id"],
        _CELL_KEY,
    )
    in_prefix = F.col("commonness") <= F.col("cut")

    prefix_matches = aggregate_by_pair(
        summarize_matches(_meetings(with_cutoff.where(in_prefix), others))
    )
    candidates = work.spool(
        prefix_matches.where(F.col("n_shared") + F.col("n_common") >= min_shared)
    )
    probes = lookup(
        with_cutoff.where(~in_prefix),
        candidates.select("id", "other"),
        ["id"],
        _CELL_KEY,
    )
    verified = aggregate_by_pair(
        candidates.union(summarize_matches(probes.join(others, ["other", *_CELL_KEY])))
    )
    return verified.where(F.col("n_shared") >= min_shared).drop("n_reads", "n_common")


def _meetings(prefixes: DataFrame, others: DataFrame) -> DataFrame:
    return salted_join(others, prefixes, _CELL_KEY, ["other"]).where(
        F.col("id") != F.col("other")
    )


def _expand_pairs_to_copies(pairs: DataFrame, downloads: DataFrame) -> DataFrame:
    left = lookup(
        downloads.select("id", *_DOWNLOAD_KEY, "n_reads"), pairs, ["id"], _DOWNLOAD_KEY
    )
    right = downloads.selectExpr(
        "id AS other", "origin AS other_origin", "source_file AS other_file"
    )
    return (
        lookup(left, right, ["other"], _DOWNLOAD_KEY)
        .where("origin != other_origin OR source_file != other_file")
        .select(
            *_DOWNLOAD_KEY,
            "other_origin",
            "other_file",
            "n_reads",
            "n_shared",
            (F.col("n_shared") / F.col("n_reads")).alias("containment"),
            from_epoch_micros("first_us").alias("first_ts"),
            from_epoch_micros("last_us").alias("last_ts"),
        )
    )
