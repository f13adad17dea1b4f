"""Spark analytics for tagged fish swimming up a flume past a line of antennas."""

import sys

from pyspark import cloudpickle

from fishladder.config import StudyConfig
from fishladder.jobs.exports import run_study
from fishladder.sources.tables import StoredTable
from fishladder.study import Study

__all__ = ["StoredTable", "Study", "StudyConfig", "run_study"]

# Pickle the few functions that run in Python workers by value,
# so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
