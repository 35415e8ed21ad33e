"""Spark sessions for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only. These settings do not affect job results.
SPARK_TUNING_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


def build_session(
    local_cores: int | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with `local_cores` threads, or use the spark-submit master if it is None."""
    builder = SparkSession.builder.appName("ambit").config(map=SPARK_TUNING_CONF)
    if local_cores:
        local_conf = {
            "spark.sql.shuffle.partitions": local_cores,
            "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
        }
        builder = builder.master(f"local[{local_cores}]").config(map=local_conf)
    return builder.config(map=options or {}).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def once[T](step: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe memoized `step`: the first caller runs it and the rest get the cached result."""
    lock, cached_step = Lock(), cache(step)

    def wrapper() -> T:
        with lock:
            return cached_step()

    return wrapper
