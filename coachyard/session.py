"""Helpers for creating a Spark session and sharing it between jobs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results never depend on these settings. Adaptive query execution (AQE) splits skewed partitions in joins and
# date-partitioned writes, so it should stay enabled in any session that runs the library on large data.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Small shuffle partitions can be expensive, e.g. if each row creates a file. Coalesce less to use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Iterations and micro-batches run the same generated code repeatedly. These settings let them reuse it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

_overrides_lock = Lock()
_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is taken from `spark-submit`."""
    builder = SparkSession.builder.appName("coachyard").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit.

    Overrides are reference-counted and may overlap across threads. A setting is restored when the last one exits.
    """
    with _overrides_lock:
        for key, value in settings.items():
            if not _override_counts[spark, key]:
                _original_settings[spark, key] = spark.conf.get(key, None)
            spark.conf.set(key, value)
            _override_counts[spark, key] += 1
    try:
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                _override_counts[spark, key] -= 1
                if not _override_counts[spark, key]:
                    _restore_setting(spark, key)


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run a few independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def _restore_setting(spark: SparkSession, key: str) -> None:
    value = _original_settings.pop((spark, key))
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
