"""SparkSession configuration and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

ADAPTIVE_SETTINGS = {
    # Split skewed join partitions even if a later stage could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ledger rows take about ten bytes each in a shuffle, so Spark's defaults would let a partition
    # grow to tens of millions of rows before it is treated as skewed.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Use a shuffled hash join to avoid sorting when every partition of one side fits a hash table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("levyline").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Recording the Python call site of every expression makes plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Multi-report runs far exceed the default codegen cache size of 100 classes, and
            # per-session class loaders would force each class to be recompiled.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            # Adaptive execution renders the plan for the event log after every stage.
            "spark.sql.ui.explainMode": "simple",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    apply_adaptive_settings(spark)
    return spark


def apply_adaptive_settings(spark: SparkSession) -> None:
    """Apply `ADAPTIVE_SETTINGS` without overriding values already set on the session."""
    for key, value in ADAPTIVE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs can use idle executors."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
