"""SparkSession factory with defaults tuned for this project's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Logs are small files and card tables compress very well, so even a few megabytes justify several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Cap listing parallelism; otherwise Spark launches one task per file in a page just to get its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    # Lets an ingest task write both verdict partitions of one or two splits without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "5",
    # The JVM does not JIT-compile longer methods, and interpreted bytecode is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Iterative jobs checkpoint every iteration; let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tricktally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster sizing come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
