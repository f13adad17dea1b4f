"""Scalability tests for query plans: bounded group sizes, few shuffles of reads and no nested loop joins."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from fishladder import Study
from fishladder.analysis import gaps, movement
from fishladder.jobs.ingest import ParsedDownloads
from fishladder.operators import graph, skew, tracks
from fishladder.operators.calendar import DAY_KEYS, assign_periods, explode_period_days
from fishladder.operators.slots import summarize_slots, with_slot
from fishladder.plans import attempts
from fishladder.scratch import create_small_df
from fishladder.sources import study_folder
from tests.support import (
    at_time,
    make_detections,
    make_period,
    rows_of,
    get_sample_study_dir,
    make_reads,
    write_study,
)


def create_hot_tag_df(spark, n_reads: int, seconds_expr: str):
    """Create reads for a single tag, offset from 09:00 by ``seconds_expr`` (a SQL expression over ``id``)."""
    ts_expr = f"TIMESTAMP_NTZ '2022-08-03 09:00:00' + INTERVAL 1 SECOND * ({seconds_expr}) AS ts"
    return spark.range(n_reads).selectExpr(
        "id AS seq", "1L AS tag", "int(id % 12) + 1 AS antenna", ts_expr
    )


def capture_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_hot_tag_aggregates_to_one_row_per_slot(spark):
    slots_df = summarize_slots(
        with_slot(create_hot_tag_df(spark, 360_000, "id / 100"), gap_s=40)
    )
    assert rows_of(slots_df.agg(F.count("*"), F.sum("n_reads"))) == [
        (3600 / 40, 360_000)
    ]


@pytest.mark.parametrize(
    "seconds", ["id / 10", "id / 10000", "0"], ids=["tag", "minute", "instant"]
)
def test_block_size_is_bounded_under_skew(spark, seconds):
    counts_df = (
        tracks.with_blocks(create_hot_tag_df(spark, 30_000, seconds))
        .groupBy("tag", "slot", "chunk")
        .count()
    )
    assert counts_df.agg(F.max("count")).first()[0] <= 300


def test_reads_are_scanned_once_and_partially_aggregated_before_shuffle(
    no_guessing, capsys
):
    plan = capture_query_plan(
        Study.open(no_guessing, get_sample_study_dir("sf0.001")).attempt_rate(), capsys
    )
    above_scan, scan = plan.split("detections.parquet")

    assert "partial_" in above_scan.rsplit("Exchange hashpartitioning", 1)[1]
    assert (
        "IsNotNull(ts)" in scan.splitlines()[0]
        and "source_file" not in scan.splitlines()[0]
    )
    assert not re.search(
        r"hashpartitioning\(tag#\w+, (presence|configuration|trial_date)", plan
    )
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plan)


def test_slots_are_shuffled_twice(no_guessing, awkward_study, capsys):
    plan = capture_query_plan(
        Study.open(no_guessing, awkward_study).presences(), capsys
    )
    assert plan.split("detections.parquet")[0].count("Exchange hashpartitioning") == 2


def test_excluded_tags_are_dropped_before_reads_are_shuffled(
    no_guessing, awkward_study, monkeypatch, capsys
):
    gaps_df = attempts.read_gaps(no_guessing, awkward_study)
    *above_scans, _ = capture_query_plan(gaps_df, capsys).split("detections.parquet")
    assert all(
        "LeftAnti" in fragment.rsplit("Exchange hashpartitioning", 1)[1]
        for fragment in above_scans
    )

    monkeypatch.setattr(study_folder, "SMALL_SHEET_BYTES", 0)
    assert rows_of(attempts.read_gaps(no_guessing, awkward_study)) == rows_of(gaps_df)


def test_only_downloads_that_may_need_repair_are_sorted(spark, awkward_study, capsys):
    study = Study.open(spark, awkward_study)
    plan = capture_query_plan(
        ParsedDownloads.parse(study.folder.log_lines(), study.config).reads(), capsys
    )
    repair_branch, passthrough_branch = re.split(r"\n   \+- ", plan)
    assert "Window" in repair_branch and not re.search(
        "Window|hashpartitioning", passthrough_branch
    )


def test_manifest_join_uses_broadcast(no_guessing, awkward_study, capsys):
    study = Study.open(no_guessing, awkward_study)
    plan = capture_query_plan(
        ParsedDownloads.parse(study.folder.log_lines(), study.config).reads(), capsys
    )
    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}


def test_labelling_duplicate_reads_is_balanced_across_partitions(
    no_guessing, awkward_study
):
    no_guessing.conf.set("spark.sql.adaptive.enabled", "false")
    study = Study.open(no_guessing, awkward_study).with_rows(
        create_hot_tag_df(no_guessing, 8000, "0")
    )
    partition_sizes_df = (
        study.spread_to_reads(study.presences()).groupBy(F.spark_partition_id()).count()
    )
    assert all(800 < size < 1200 for (size,) in rows_of(partition_sizes_df, "count"))


def test_lookup_above_broadcast_limit_spreads_hot_key_across_partitions(
    no_guessing, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    no_guessing.conf.set("spark.sql.adaptive.enabled", "false")
    df = no_guessing.range(8000).selectExpr("id", "IF(id < 7990, 0, id) AS key")
    joined_df = skew.lookup(
        df,
        create_small_df(no_guessing, [(0, 1), (7999, 2)], "key long, n int"),
        ["key"],
        ["id"],
        "left",
    )
    assert rows_of(joined_df.groupBy("n").count()) == [(1, 7990), (2, 1), (None, 9)]
    assert max(rows_of(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < (
        2500,
    )


def test_calendar_explode_is_bounded_for_mistyped_century(spark, tmp_path):
    mistyped_period = make_period(
        11, "100", "09:00", "12:00", trial_stop=at_time("12:00", date(9999, 8, 3))
    )
    reads = make_detections(
        make_reads(1, "08:00@1 10:00@1"), make_reads(1, "08:00@1", date(2500, 1, 1))
    )
    study = Study.open(
        spark, write_study(tmp_path, periods=[mistyped_period], detections=reads)
    )
    assert explode_period_days(study.calendar()).count() == DAY_KEYS
    assert rows_of(assign_periods(study.reads(), study.calendar()), "seq", "trial") == [
        (1, None),
        (2, 11),
        (3, 11),
    ]


def test_oversized_calendar_falls_back_to_shuffle_join(
    no_guessing, awkward_study, monkeypatch, capsys
):
    broadcast_df = attempts.presence_starts(no_guessing, awkward_study)
    monkeypatch.setattr(study_folder, "SMALL_SHEET_BYTES", 0)
    shuffled_df = attempts.presence_starts(no_guessing, awkward_study)

    assert "Broadcast" in capture_query_plan(broadcast_df, capsys)
    assert not re.search("Broadcast|Cartesian", capture_query_plan(shuffled_df, capsys))
    assert rows_of(shuffled_df) == rows_of(broadcast_df)


def test_routes_tied_at_top_n_cutoff_are_pruned_before_building_strings(
    spark, monkeypatch
):
    rng = random.Random(0)
    routes = [
        rng.choices([1, 2, 10, 11, 12], k=rng.randint(6, 30)) for _ in range(300)
    ] + [[10], [10, 1], [9], [9]]
    rows = [
        (tag, 1, *visit)
        for tag, route in enumerate(routes)
        for visit in enumerate(route, start=1)
    ]
    candidates, original = [], movement._contenders
    monkeypatch.setattr(movement, "OPENING_CHARS", 5)
    monkeypatch.setattr(
        movement,
        "_contenders",
        lambda *args: candidates.append(original(*args)) or candidates[0],
    )

    top_routes_df = movement.common_paths(
        create_small_df(spark, rows, "tag long, run long, visit long, antenna int"),
        top=8,
    )
    counts = Counter(">".join(map(str, route)) for route in routes)
    expected = sorted(counts, key=lambda route: (-counts[route], route))[:8]
    assert rows_of(top_routes_df, "route_rank", "route") == list(
        enumerate(expected, start=1)
    )
    assert 8 < candidates[0].count() < 30


def test_connected_components_converges_quickly_on_long_chains_and_hubs(
    spark, monkeypatch
):
    chain = random.Random(0).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, spoke) for spoke in range(2000, 2500)),
        (7000, 7001),
    ]
    contract_calls, original = [], graph._contract
    monkeypatch.setattr(
        graph, "_contract", lambda *args: contract_calls.append(args) or original(*args)
    )

    components_df = graph.connected_components(
        create_small_df(spark, edges, "node bigint, neighbour bigint")
    )
    sizes_df = components_df.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    assert rows_of(sizes_df, "least", "size") == [(0, 1000), (2000, 501), (7000, 2)]
    assert len(contract_calls) < 25


def test_threshold_sweep_splits_hot_tag_across_partitions_and_merges_runs_across_midnight(
    spark, monkeypatch
):
    def merge_runs_spy(df, *args):
        max_partition_sizes.append(
            max(rows_of(df.groupBy(F.spark_partition_id()).count(), "count"))[0]
        )
        return original(df, *args)

    max_partition_sizes = []
    original = gaps.merge_runs
    monkeypatch.setattr(gaps, "merge_runs", merge_runs_spy)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    sweep_df = gaps.threshold_sweep(
        summarize_slots(with_slot(create_hot_tag_df(spark, 4000, "id * 600"), gap_s=7)),
        [7, 600],
    )
    assert rows_of(sweep_df, "threshold_s", "n_runs", "mean_duration_s") == [
        (7, 4000, 0),
        (600, 1, 3999 * 600),
    ]
    assert max(max_partition_sizes) < 2000
