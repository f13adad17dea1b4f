"""Declared schemas of the tables in a study folder."""

from __future__ import annotations

from collections.abc import Mapping

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "log_lines": {"source_file": "string", "line_no": "bigint", "line": "string"},
    "detections": {
        "seq": "bigint",
        "tag": "bigint",
        "antenna": "int",
        "ts": "timestamp_ntz",
        "source_file": "string",
    },
    "periods": {
        "calendar": "string",
        "trial": "bigint",
        "trial_date": "date",
        "trial_start": "timestamp_ntz",
        "trial_stop": "timestamp_ntz",
        "risk_origin": "timestamp_ntz",
        "flow": "string",
        "configuration": "int",
        "temp": "double",
    },
    "subjects": {
        "tag": "bigint",
        "species": "string",
        "fork_length": "double",
        "weight": "double",
        "capture_ts": "timestamp_ntz",
    },
    "roster": {"tag": "bigint", "trial": "bigint"},
    "cameras": {"trial": "bigint", "video_start": "timestamp_ntz"},
    "antennas": {"antenna": "int", "distance": "double"},
    "excluded_tags": {"tag": "bigint", "reason": "string"},
    "excluded_pairs": {"tag": "bigint", "configuration": "int"},
}

# Unique key columns of each manually maintained sheet.
SHEET_KEYS: dict[str, tuple[str, ...]] = {
    "periods": ("calendar", "trial"),
    "subjects": ("tag",),
    "roster": ("tag", "trial"),
    "cameras": ("trial", "video_start"),
    "antennas": ("antenna",),
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
