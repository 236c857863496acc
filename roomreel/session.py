"""Spark session configuration and helpers for running independent steps concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Config key for the target rows per task in sorts and aggregations whose row count is known.
TASK_ROWS_SETTING = "spark.roomreel.taskRows"
_DEFAULT_TASK_ROWS = 1_000_000

# Performance tuning only: these do not affect results or override values already set on the session.
_DEFAULTS = {
    # Split skewed join partitions above twice the median size, even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Cap listing parallelism: inputs arrive as thousands of files or directories, which would get one task each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

# Static configs, which can only be set at session startup.
_STARTUP_SETTINGS = {
    # Capturing each column's call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches repeat plans whose generated classes overflow the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each of `settings` unless it is already explicitly set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the default settings to an existing session."""
    set_defaults(spark, _DEFAULTS)
    return spark


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from `settings` or from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased as needed to stay within the target rows per task."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    return max(get_shuffle_partitions(spark), math.ceil(row_count / rows_per_task))


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]], max_workers: int = 4
) -> list[Result]:
    """Run independent steps, up to `max_workers` at a time, so that straggler tasks do not leave the cluster idle.

    Steps are started and results returned in input order. Errors are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
