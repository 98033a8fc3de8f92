"""SparkSession configuration tuned for the warehouse jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A single product or customer can account for a third of all sales, so split skewed join partitions
    # even when that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime statistics show the partitions fit in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, in local mode if `cores` is given and otherwise on the spark-submit master."""
    builder = SparkSession.builder.appName("tillhouse").config(map=SETTINGS)
    if cores:
        builder = builder.master(f"local[{cores}]").config(
            map=_single_machine_settings(cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def _single_machine_settings(cores: int) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # All tasks share one JVM, so a larger codegen cache lets later queries reuse compiled code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.buffer.pageSize": "4m",
        # Listing local files on the driver is faster than launching a partition discovery job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
