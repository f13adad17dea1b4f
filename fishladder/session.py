"""Spark session setup for the command line and tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Downloads are a few kilobytes each; the default 4 MB would pack only 32 of them into a task.
    "spark.sql.files.openCostInBytes": "16k",
    # Avoid launching one task per path when listing a batch of files or a table's partitions.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Condensed rows are expensive to process for their size, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The queries share most of their stages. These settings let them reuse the compiled code as well.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it.

    The library works in any session and never modifies its configuration. The defaults only improve performance.
    """
    builder = SparkSession.builder.appName("fishladder").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
