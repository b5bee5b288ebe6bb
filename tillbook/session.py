"""SparkSession builder tuned for the jobs, which also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark remove a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JVM case mappings suffice for product codes; ICU's take seconds to load on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Keep generated code cached across micro-batches, even with several streams running.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A few MB of Parquet hold enough item scans to justify one task per row group.
    "spark.sql.files.openCostInBytes": "1m",
    # No stream emits rows when its watermark advances, so state eviction can wait for new data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
