"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# For dedicated sessions only: JVM case mappings save executors the seconds it takes to load ICU.
NEW_SESSION_SETTINGS = {"spark.sql.icu.caseMappings.enabled": "false"}
MAX_CONCURRENT_ACTIONS = 8

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply :data:`RUNTIME_DEFAULTS` and parallelism defaults that avoid launching unnecessary tasks."""
    if runs_locally(spark):
        set_defaults(
            spark, {_SHUFFLE_PARTITIONS_SETTING: spark.sparkContext.defaultParallelism}
        )
    return set_defaults(
        spark,
        RUNTIME_DEFAULTS
        | {_LISTING_PARALLELISM_SETTING: get_shuffle_partitions(spark)},
    )


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def set_defaults(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Apply settings without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps executors busy during an action's straggler tasks. All actions finish before any error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
