"""Test sketch, sampling and bootstrap estimates against exact results."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from fishladder.analysis.exceptions import stratified_sample
from fishladder.analysis.rates import bootstrap_rate
from fishladder.analysis.tags import active_tags, daily_tag_sketches, dominant_tags
from fishladder.plans import diagnostics
from fishladder.scratch import create_small_df
from tests.support import rows_of, fetch_sql_records


def test_gap_quantiles_have_bounded_rank_error(spark, awkward_study):
    gaps_by_antenna = defaultdict(list)
    for read in fetch_sql_records(awkward_study, "read_gaps"):
        if read["gap_s"] is not None:
            gaps_by_antenna[read["antenna"]].append(read["gap_s"])

    quantiles = rows_of(diagnostics.approx_gap_quantiles(spark, awkward_study))
    assert len(quantiles) == 5 * len(gaps_by_antenna)
    for antenna, permille, n_gaps, gap_s in quantiles:
        exact_gaps = np.array(gaps_by_antenna[antenna])
        assert n_gaps == len(exact_gaps) and gap_s in exact_gaps
        assert (exact_gaps < gap_s).sum() <= (permille + 1) / 1000 * n_gaps + 1
        assert (exact_gaps <= gap_s).sum() >= (permille - 1) / 1000 * n_gaps - 1


def test_active_tags_counts_distinct_tags_per_time_bucket(spark, awkward_study):
    reads = fetch_sql_records(awkward_study, "reads")
    season_start = min(read["ts"] for read in reads).date()
    tags_by_group = defaultdict(list)
    for read in reads:
        day = read["ts"].date()
        for time_bucket in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("season", season_start),
        ):
            tags_by_group[(*time_bucket, read["antenna"])].append(read["tag"])

    estimates = rows_of(diagnostics.approx_active_tags(spark, awkward_study))
    assert [row[:4] for row in estimates] == sorted(
        (*key, len(tags)) for key, tags in tags_by_group.items()
    )
    assert all(abs(row[4] - len(set(tags_by_group[row[:3]]))) <= 2 for row in estimates)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    reads_df = spark.range(400_000).selectExpr(
        "id % 250000 AS tag",
        "1 AS antenna",
        "TIMESTAMP_NTZ '2022-08-01' + make_dt_interval(int(id div 200000)) AS ts",
    )
    sketches_df = daily_tag_sketches(reads_df)
    assert all(len(row.tags) < 20_000 for row in sketches_df.collect())
    estimates = [
        row[1] for row in rows_of(active_tags(sketches_df), "grain", "approx_tags")
    ]
    assert estimates == pytest.approx([200_000, 200_000, 250_000, 250_000], rel=0.05)


def test_finds_dominant_tags_when_cardinality_exceeds_sketch_capacity(spark):
    tag_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 99 = 1 THEN -2 WHEN id % 240 = 2 THEN -3 WHEN id > 9 THEN id END"
    detections_df = spark.range(297_000).selectExpr(f"{tag_expr} AS tag")
    excluded_df = create_small_df(spark, [(-2,), (-2,)], "tag bigint")
    actual = rows_of(dominant_tags(detections_df, excluded_df))

    total = detections_df.dropna().count()
    assert [(row[0], *row[2:]) for row in actual] == [
        (-2, total, True),
        (-1, total, False),
    ]
    assert [row[1] for row in actual] == pytest.approx(
        [3_000, 99_000], abs=0.005 * total
    )


def test_bootstrap_matches_numpy_resampling(spark):
    rng = np.random.default_rng(3)
    hours = rng.uniform(1, 9, 200)
    events = rng.poisson(hours * rng.gamma(1, 0.5, 200))
    intervals = [
        (tag, "R", "100", int(events[tag]), 60 * hours[tag]) for tag in range(200)
    ] + [(999, "K", "100", 2, 60.0)]
    schema = "tag bigint, species string, flow string, event int, gap_stop_min double"
    single_tag_row, multi_tag_row = rows_of(
        bootstrap_rate(create_small_df(spark, intervals, schema))
    )

    sample_indices = rng.integers(0, 200, (20_000, 200))
    rates = events[sample_indices].sum(axis=1) / hours[sample_indices].sum(axis=1)
    assert multi_tag_row[2:4] == (200, pytest.approx(events.sum() / hours.sum()))
    assert multi_tag_row[4] == pytest.approx(rates.std(), rel=0.2)
    assert (
        0.004 < (rates < multi_tag_row[5]).mean() < 0.07
        and 0.93 < (rates < multi_tag_row[6]).mean() < 0.996
    )
    assert single_tag_row[2:] == pytest.approx((1, 2, 0, 2, 2))
