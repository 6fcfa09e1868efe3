"""SparkSession defaults tuned for these jobs. The library also works with your own session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # One group can hold a third of all facts, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load runs a few dozen small query plans, and a stream reruns them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.buffer.pageSize": "4m",
    # Fact partitions are calendar-based and bounded in number, so avoid a distributed listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("sheetmart").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
