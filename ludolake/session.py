"""Spark session builder with defaults tuned for these jobs. The library also runs on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even when the next stage could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cleaning is expensive per byte, so even small shuffles are worth parallelizing across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs share most of their generated code. These two settings let it be compiled once and cached for reuse.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("ludolake").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
