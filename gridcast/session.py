"""SparkSession builders for the CLI, scripts and tests. The library works with any session."""

import os
import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Readings are far larger in memory than in Parquet; scale broadcast size estimates to match.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Avoid recompilation: a job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Readings compress so well that Spark's default minimum partition sizes leave most cores idle.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Without its native library, Hadoop spawns a process for every local file and directory it creates.
if sys.platform == "linux":
    LOCAL_SETTINGS["spark.driver.defaultJavaOptions"] = (
        "-Djdk.lang.Process.launchMechanism=VFORK"
    )


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session using the master configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("gridcast")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int | None = None,
    memory: str = "4g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a local-mode session, using all CPU cores by default."""
    cores = cores or os.cpu_count()
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**LOCAL_SETTINGS, **resource_settings, **(settings or {})})
