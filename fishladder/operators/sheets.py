"""Validation of manually maintained sheets to prevent broken joins and join fan-out."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fishladder.operators.blocks import earlier
from fishladder.schemas import SHEET_KEYS, TABLE_SCHEMAS

ACCEPTED = "accepted"


def get_accepted_rows(sheet_name: str, df: DataFrame) -> DataFrame:
    """Return the rows of a sheet that are safe to join, one per key."""
    return (
        _validate_consistent_keys(sheet_name, df)
        .where(F.col("verdict") == ACCEPTED)
        .drop("verdict")
    )


def validate_rows(sheet_name: str, df: DataFrame) -> DataFrame:
    """Return each distinct row of a sheet with a ``verdict`` and the row count for that verdict, ``n_rows``.

    Verdicts are ``accepted``; ``null_key``; ``conflict``, for different rows with the same key;
    ``bad_span`` and ``overlap``, for periods; and ``repeat``, for exact duplicates after the first.
    """
    keys = list(SHEET_KEYS[sheet_name])
    columns = list(TABLE_SCHEMAS[sheet_name])
    has_null_key = F.array_contains(
        F.array(*(F.col(name).isNull() for name in keys)), True
    )
    verdict = F.coalesce(
        "verdict", F.when(has_null_key, "null_key").otherwise("conflict")
    )
    verdict_counts = F.create_map(
        verdict, F.lit(1), F.lit("repeat"), F.col("count") - 1
    )
    return (
        _nan_to_null(sheet_name, df)
        .groupBy(*columns)
        .count()
        .join(
            _validate_consistent_keys(sheet_name, df).select(*keys, "verdict"),
            keys,
            "left",
        )
        .select(*columns, F.explode(verdict_counts).alias("verdict", "n_rows"))
        .where(F.col("n_rows") > 0)
    )


def validate_sheets(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the validation results of several sheets, with each ``row`` serialized as JSON."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    results = (
        validate_rows(sheet_name, df).select(
            F.lit(sheet_name).alias("sheet"),
            "verdict",
            "n_rows",
            F.to_json(F.struct(*TABLE_SCHEMAS[sheet_name]), json_options).alias("row"),
        )
        for sheet_name, df in sheets.items()
    )
    return reduce(DataFrame.unionByName, results)


def _nan_to_null(sheet_name: str, df: DataFrame) -> DataFrame:
    return df.select(
        *(
            (
                F.when(~F.isnan(name), F.col(name)).alias(name)
                if data_type == "double"
                else name
            )
            for name, data_type in TABLE_SCHEMAS[sheet_name].items()
        )
    )


def _validate_consistent_keys(sheet_name: str, df: DataFrame) -> DataFrame:
    """Return one row with a verdict for each non-null key that has no conflicting rows."""
    keys = list(SHEET_KEYS[sheet_name])
    row_struct = F.struct(*TABLE_SCHEMAS[sheet_name])
    non_null_key_rows = _nan_to_null(sheet_name, df).dropna(subset=keys)
    if len(keys) == len(TABLE_SCHEMAS[sheet_name]):
        deduplicated = non_null_key_rows.distinct()
    else:
        value_columns = (
            f"lowest.{name}" for name in TABLE_SCHEMAS[sheet_name] if name not in keys
        )
        min_max_rows = non_null_key_rows.groupBy(*keys).agg(
            F.min(row_struct).alias("lowest"), F.max(row_struct).alias("highest")
        )
        deduplicated = min_max_rows.where(F.col("lowest") == F.col("highest")).select(
            *keys, *value_columns
        )
    return (
        _validate_spans(deduplicated)
        if sheet_name == "periods"
        else deduplicated.withColumn("verdict", F.lit(ACCEPTED))
    )


def _validate_spans(periods: DataFrame) -> DataFrame:
    """Flag empty or invalid intervals, and both intervals of any overlapping pair.

    Once sorted by start time, an interval only needs comparing with the maximum preceding stop and the next start.
    """
    start = F.col("trial_start")
    stop = F.col("trial_stop")
    window = Window.partitionBy("calendar", "has_span").orderBy(start, "trial")
    has_overlap = (F.max(stop).over(earlier(window)) > start) | (
        F.lead(start).over(window) < stop
    )
    verdict = F.when(
        F.col("has_span"), F.when(has_overlap, "overlap").otherwise(ACCEPTED)
    ).otherwise("bad_span")
    return periods.withColumn("has_span", start < stop).select(
        *periods.columns, verdict.alias("verdict")
    )
