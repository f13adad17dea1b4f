"""Edge cases of the sessionization rules that group reads into attempts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from fishladder import Study
from fishladder.plans import attempts
from tests.support import (
    at_time,
    make_detections,
    make_period,
    rows_of,
    make_reads,
    write_study,
)


def test_only_gap_above_threshold_starts_new_run(spark, tmp_path):
    study = write_study(
        tmp_path,
        detections=make_detections(
            make_reads(1, "09:00:00@1 09:00:40@2 09:01:20.000001@1")
        ),
    )
    assert rows_of(attempts.plain_attempts(spark, study), "run", "n_reads") == [
        (1, 2),
        (2, 1),
    ]


def test_load_order_breaks_ties_and_runs_span_source_files(spark, tmp_path):
    detections = make_detections(
        make_reads(1, "09:00@3 09:00@2", source_file="A"),
        make_reads(1, "09:00:13@5 09:00:13@4", source_file="B"),
    )
    runs = attempts.plain_attempts(
        spark, write_study(tmp_path, detections=reversed(detections))
    )
    assert rows_of(runs, "first_antenna", "last_antenna", "source_file") == [
        (3, 4, "A")
    ]


def test_read_gaps_ignore_daylight_saving_time(spark, tmp_path):
    study = write_study(
        tmp_path,
        detections=make_detections(
            make_reads(1, "01:59:50@1 02:00:10@2 03:00:10@3", date(2022, 3, 13))
        ),
    )
    assert rows_of(attempts.read_gaps(spark, study), "seq", "gap_s") == [
        (1, None),
        (2, 20),
        (3, 3600),
    ]


def test_calendar_gaps_are_filled_per_tag(spark, tmp_path):
    study = write_study(
        tmp_path,
        periods=[make_period(11, "100", "09:00:05", "09:00:10", configuration=500)],
        detections=make_detections(
            make_reads(1, "09:00:04@2 09:00:05@2 09:00:10@2 09:05:00@2"),
            make_reads(2, "09:00:11@1"),
        ),
    )
    assert rows_of(
        attempts.presence_labels(spark, study), "seq", "trial", "presence", "holding"
    ) == [
        (1, None, 1, False),
        (2, 11, 1, False),
        (3, 11, 1, False),
        (4, 11, 2, False),
        (5, None, 1, False),
    ]

    (tmp_path / "study.toml").write_text("fill_periods = false")
    assert rows_of(
        attempts.presence_labels(spark, study).dropna(subset="trial"), "seq"
    ) == [(2,)]


def test_changed_configurations_and_excluded_pairs_drop_reads(spark, tmp_path):
    study = write_study(
        tmp_path,
        periods=[
            make_period(11, "100", "09:00", "10:00"),
            make_period(13, "100", "10:00", "11:00", configuration=212),
        ],
        detections=make_detections(
            make_reads(1, "09:59:50@1 10:00:05@6"), make_reads(2, "09:30@1 10:30@2")
        ),
        excluded_pairs=[(2, 0), (2, 0)],
    )
    attempts_df = attempts.attempt_table(spark, study)
    assert rows_of(attempts_df, "tag", "presence", "max_antenna", "trial_attempt") == [
        (1, 1, 1, 1),
        (2, 2, 2, 1),
    ]


def test_null_predicates_are_treated_as_false(spark, tmp_path):
    study = write_study(
        tmp_path,
        detections=make_detections(
            make_reads(1, "09:00@1 09:05@4 09:05:01@2 09:10@5 09:20@3")
        ),
    )
    result = attempts.custom_rule_attempts(
        spark,
        study,
        gap_s=10,
        stitch_when=F.when(F.col("antenna_step") > 0, True),
        drop_when="CASE WHEN antenna = 4 THEN true END",
    )
    assert rows_of(result) == [
        (1, 1, at_time("09:00"), at_time("09:10"), 5, 3, 1),
        (1, 2, at_time("09:20"), at_time("09:20"), 3, 1, 0),
    ]


def test_attempts_are_independent_of_row_order_and_other_tags(spark, awkward_study):
    study = Study.open(spark, awkward_study)
    detections_df = study.table("detections")
    extra_tag_df = detections_df.withColumns(
        {"tag": F.lit(42).cast("bigint"), "seq": F.col("seq") + 10**12}
    )
    combined_study = study.with_rows(
        detections_df.unionByName(extra_tag_df).repartition(13)
    )
    assert rows_of(combined_study.attempts().where(F.col("tag") != 42)) == rows_of(
        study.attempts()
    )
