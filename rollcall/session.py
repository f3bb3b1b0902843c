"""Spark session configuration and a helper for running actions concurrently."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These options affect only performance, disk usage and data exposure, never query results.
SESSION_OPTIONS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints; long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job overflows the default 100-class codegen cache, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Disable the Spark UI because these jobs process patient records.
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 32


def get_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``options`` or spark-submit."""
    spark_conf = {**SESSION_OPTIONS, **(options or {})}
    return SparkSession.builder.appName("rollcall").config(map=spark_conf).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
