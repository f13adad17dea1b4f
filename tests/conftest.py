"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fishladder.operators import blocks, tracks
from fishladder.session import build_session
from fishladder.sources import downloads
from tests.awkward import generate_edge_case_tables
from tests.support import write_study


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The optimising JIT compiler costs more than it saves on small test data.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m "
            "-XX:TieredStopAtLevel=1",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def small_blocks() -> Iterator[None]:
    """Reduce block sizes so that small inputs cross as many block boundaries as large ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "ROWS_PER_BLOCK", 4)
        patch.setattr(downloads, "LINES_PER_CHUNK", 7)
        patch.setattr(tracks, "QUANTILE_SAMPLE", 1.0)
        yield


@pytest.fixture(scope="session")
def awkward_study(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_study(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_study(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_study(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_guessing(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, to simulate a large study."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session
