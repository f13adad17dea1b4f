"""Structured Streaming jobs that keep tables up to date while a study is running."""

from fishladder.streaming.ascents import BestAscents, FullPassages
from fishladder.streaming.attempts import LivePresences, LiveRuns
from fishladder.streaming.base import LiveJob
from fishladder.streaming.ingest import DistinctReads, LiveLogIngest
from fishladder.streaming.monitoring import AntennaActivity, OffRosterAlerts
from fishladder.streaming.unseen import UnseenAlerts

__all__ = [
    "AntennaActivity",
    "BestAscents",
    "DistinctReads",
    "FullPassages",
    "LiveJob",
    "LiveLogIngest",
    "LivePresences",
    "LiveRuns",
    "OffRosterAlerts",
    "UnseenAlerts",
]
