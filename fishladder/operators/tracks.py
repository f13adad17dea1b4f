"""Read-level tracks: steps between consecutive reads, and antenna visits.

These need every read in order, so slot summaries are not enough. To prevent skew from a hot tag, a busy
minute or many duplicates, each tag's reads are sorted in blocks. A block ends every minute and at each
quantile of the read timestamps. A timestamp that is itself a quantile, as any heavily duplicated one
will be, is split further by ``seq``, which here must be unique across downloads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fishladder.functions.clock import (
    epoch_micros,
    micros_between,
    seconds_between,
    to_micros,
)
from fishladder.functions.log_format import extract_reader
from fishladder.functions.numbers import is_true
from fishladder.operators.blocks import earlier, row_block, running_frame
from fishladder.operators.reads import LOAD, exclude_tags
from fishladder.operators.slots import summarize_slots, with_slot
from fishladder.scratch import Workspace, checkpoint

BLOCK_SECONDS = 60
# Use one quantile per shuffle partition, clamped to this range.
MIN_QUANTILES, MAX_QUANTILES = 256, 16_384
QUANTILE_SAMPLE = 0.01

_BLOCK_KEYS = ("slot", "chunk")


def _within_block_window() -> WindowSpec:
    return Window.partitionBy("tag", *_BLOCK_KEYS).orderBy("ts", "seq")


def _cross_block_window() -> WindowSpec:
    return Window.partitionBy("tag").orderBy(*_BLOCK_KEYS)


def with_blocks(reads: DataFrame) -> DataFrame:
    """Add the block keys ``slot`` and ``chunk``, which together increase monotonically over each tag's reads.

    Sampling only determines the block boundaries, which do not affect the results.
    """
    n_partitions = int(reads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_quantiles = min(max(n_partitions, MIN_QUANTILES), MAX_QUANTILES)
    probabilities_sql = ", ".join(f"{i} / {n_quantiles}" for i in range(1, n_quantiles))
    sampled_times = reads.sample(QUANTILE_SAMPLE, seed=0).select(
        epoch_micros("ts").alias("clock_us")
    )
    quantiles = sampled_times.selectExpr(
        f"percentile_approx(clock_us, array({probabilities_sql}), {10 * n_quantiles})"
    ).first()[0]
    quantiles_sql = ", ".join(
        f"{quantile}L" for quantile in sorted(set(quantiles or [0]))
    )
    boundaries = (
        reads.sparkSession.range(1, numPartitions=1)
        .selectExpr(f"explode(array({quantiles_sql})) AS instant")
        .selectExpr("explode(array(instant, instant + 1)) AS cut")
    )
    chunk = F.when(
        F.expr(f"clock_us IN ({quantiles_sql})"), row_block("seq")
    ).otherwise(0)
    return with_slot(reads, BLOCK_SECONDS, F.broadcast(boundaries)).withColumn(
        "chunk", chunk
    )


def with_previous_read(reads: DataFrame, excluded_tags: DataFrame) -> DataFrame:
    """Drop excluded tags and add ``previous_ts``, ``previous_antenna``, ``previous_seq`` and ``gap_us``.

    These are null on a tag's first read. Each block starts with a sentinel row: the previous block's last
    read, with a null ``seq``. ``excluded_tags`` get no sentinels and are filtered out on that basis. This
    avoids shuffling the reads by tag when the exclusion list is too large to broadcast and apply up front.
    """
    reads_with_blocks = with_blocks(reads)
    sentinel_rows = exclude_tags(
        summarize_slots(reads_with_blocks.drop(LOAD), split_by=["chunk"]), excluded_tags
    ).select(
        "tag",
        *_BLOCK_KEYS,
        F.lag("last_ts").over(_cross_block_window()).alias("ts"),
        F.lag("last_antenna").over(_cross_block_window()).alias("antenna"),
        F.lag("last_seq").over(_cross_block_window()).alias("previous_seq"),
    )
    current_columns = {
        "ts": F.col("ts"),
        "antenna": F.col("antenna"),
        "seq": F.coalesce("seq", "previous_seq"),
    }
    previous_columns = {
        f"previous_{name}": F.lag(column).over(_within_block_window())
        for name, column in current_columns.items()
    }
    has_sentinel = F.first("seq").over(running_frame(_within_block_window())).isNull()
    return (
        reads_with_blocks.unionByName(sentinel_rows, allowMissingColumns=True)
        .withColumns(previous_columns | {"is_fish": has_sentinel})
        .where(F.col("is_fish") & F.col("seq").isNotNull())
        .drop("is_fish")
        .withColumn("gap_us", micros_between("previous_ts", "ts"))
    )


def with_previous_read_by_reader(reads: DataFrame) -> DataFrame:
    """Apply :func:`with_previous_read` per reader; ``tag`` becomes a struct of the tag and the ``reader``."""
    keyed_by_reader = reads.withColumn(
        "tag", F.struct("tag", extract_reader("source_file").alias("reader"))
    )
    return with_previous_read(keyed_by_reader, keyed_by_reader.limit(0))


def is_run_start(gap_s: float) -> Column:
    """Return whether a read starts a new run."""
    return ~is_true(F.col("gap_us") <= to_micros(gap_s))


def compute_running_counts(
    steps: DataFrame,
    conditions: Mapping[str, Column],
    keep_columns: Sequence[str],
    workspace: Workspace,
) -> DataFrame:
    """Return ``tag``, ``keep_columns`` and a per-tag running count of the steps matching each condition.

    ``steps`` may be any subset of the output of :func:`with_previous_read`.
    """
    block_counts = (
        F.count_if(condition).over(running_frame(_within_block_window())).alias(name)
        for name, condition in conditions.items()
    )
    materialized = workspace.spool(
        steps.select("tag", *_BLOCK_KEYS, *keep_columns, *block_counts)
    )
    preceding_counts = (
        F.zeroifnull(F.sum(F.max(name)).over(earlier(_cross_block_window()))).alias(
            name
        )
        for name in conditions
    )
    block_offsets = materialized.groupBy("tag", *_BLOCK_KEYS).agg(
        F.struct(*preceding_counts).alias("before")
    )
    running_counts = (
        (F.col(name) + F.col("before")[name]).alias(name) for name in conditions
    )
    return materialized.join(block_offsets, ["tag", *_BLOCK_KEYS]).select(
        "tag", *keep_columns, *running_counts
    )


def build_route_legs(steps: DataFrame, gap_s: float, workspace: Workspace) -> DataFrame:
    """Return the antennas visited by each ``tag`` and ``run``, as one ``route`` per ``leg`` of bounded length.

    The first leg of a run has the ``first_seq`` and ``source_file`` of its first read; the others have nulls.
    """
    starts_run = F.col("opens")
    arrivals = steps.withColumn("opens", is_run_start(gap_s)).where(
        starts_run | F.expr("antenna != previous_antenna")
    )
    conditions = {"run": starts_run, "visit": F.lit(True)}
    visits = compute_running_counts(
        arrivals, conditions, ["antenna", "opens", "seq", "source_file"], workspace
    )
    return visits.groupBy("tag", "run", row_block("visit").alias("leg")).agg(
        F.sort_array(F.collect_list(F.struct("visit", "antenna")))["antenna"].alias(
            "route"
        ),
        F.max(F.when(starts_run, F.col("seq"))).alias("first_seq"),
        F.max(F.when(starts_run, F.col("source_file"))).alias("source_file"),
    )


def antenna_visits(steps: DataFrame, gap_s: float) -> DataFrame:
    """Aggregate the output of :func:`with_previous_read` into visits: a run's consecutive reads at one antenna.

    ``run`` is numbered from 1 per tag and ``visit`` from 1 per run. ``direction`` is ``first``, ``up``
    or ``down``.
    """
    partial_visits = checkpoint(_build_partial_visits(steps, gap_s))
    visit_offset = F.when(F.col("new_runs") == 0, F.col("visits_before")).otherwise(0)
    return (
        partial_visits.join(
            _compute_block_offsets(partial_visits), ["tag", *_BLOCK_KEYS]
        )
        .groupBy(
            "tag",
            (F.col("runs_before") + F.col("new_runs")).alias("run"),
            (visit_offset + F.col("new_visits")).alias("visit"),
            "antenna",
        )
        .agg(
            F.min("arrive_ts").alias("arrive_ts"),
            F.max("leave_ts").alias("leave_ts"),
            seconds_between(F.min("arrive_ts"), F.max("leave_ts")).alias("residence_s"),
            F.sum("n_reads").alias("n_reads"),
            label_direction(F.max("climb")).alias("direction"),
        )
    )


def label_direction(moved_up: Column) -> Column:
    """Label the direction in which a fish moved to reach an antenna; ``moved_up`` is null on a run's first visit."""
    return F.when(moved_up.isNull(), "first").when(moved_up, "up").otherwise("down")


def _build_partial_visits(steps: DataFrame, gap_s: float) -> DataFrame:
    """Aggregate reads into partial visits within each block, numbered from the start of that block.

    ``new_runs`` is the running count of runs started in the block, and ``new_visits`` that of the current
    run's visits started in it. Zero means that the run or visit started in an earlier block.
    """
    is_same_run = is_true(F.col("gap_us") <= to_micros(gap_s))
    antenna_changed = is_same_run & (F.col("antenna") != F.col("previous_antenna"))
    block_window = running_frame(_within_block_window())
    visits_before_run = F.max(
        F.when(~is_same_run, F.col("opened") - 1).otherwise(0)
    ).over(block_window)
    return (
        steps.withColumns(
            {
                "new_runs": F.count_if(~is_same_run).over(block_window),
                "opened": F.count_if(~is_same_run | antenna_changed).over(block_window),
            }
        )
        .withColumn("new_visits", F.col("opened") - visits_before_run)
        .groupBy("tag", *_BLOCK_KEYS, "new_runs", "new_visits", "antenna")
        .agg(
            F.min("ts").alias("arrive_ts"),
            F.max("ts").alias("leave_ts"),
            F.count("*").alias("n_reads"),
            F.max(
                F.when(antenna_changed, F.col("antenna") > F.col("previous_antenna"))
            ).alias("climb"),
        )
    )


def _compute_block_offsets(partial_visits: DataFrame) -> DataFrame:
    """For each block, count the tag's runs started before it and the visits so far in the last of those runs."""
    block_totals = partial_visits.groupBy("tag", *_BLOCK_KEYS).agg(
        F.max(F.struct("new_runs", "new_visits")).alias("end")
    )
    run_window = running_frame(Window.partitionBy("tag", "runs").orderBy(*_BLOCK_KEYS))
    return (
        block_totals.withColumn(
            "runs", F.sum("end.new_runs").over(running_frame(_cross_block_window()))
        )
        .withColumn("visits", F.sum("end.new_visits").over(run_window))
        .select(
            "tag",
            *_BLOCK_KEYS,
            F.lag("runs", default=0).over(_cross_block_window()).alias("runs_before"),
            F.lag("visits", default=0)
            .over(_cross_block_window())
            .alias("visits_before"),
        )
    )
