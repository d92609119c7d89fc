"""SparkSession setup with recommended settings for these jobs. None of them affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Up to this many partitions, listing serially on the driver is faster than a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
    # Arrow batches are already limited by row count. This value skips the per-row size check.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # Each streaming query runs in its own session. With isolation enabled, it would recompile all
    # generated code and launch new Python workers on every start.
    "spark.sql.artifact.isolation.enabled": "false",
    # The jobs in a single update generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for each column expression dominates build time for wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("candlemill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
