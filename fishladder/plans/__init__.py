"""Named queries: functions of a session and a study folder that return one table.

A query that writes tables takes an ``output_dir``. Without one it uses a new folder in the
session's shared scratch space. Queries that have a plain SQL statement keep it in ``sql/``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fishladder.plans import (
    archive,
    attempts,
    diagnostics,
    logs,
    models,
    movement,
    statistics,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query by its name."""
    return {
        name: function
        for module in (
            logs,
            archive,
            attempts,
            diagnostics,
            statistics,
            movement,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
