"""SparkSession setup and concurrent execution of independent Spark actions."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings only affect performance. The jobs produce the same results in any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session on the cluster specified by ``spark-submit``, with ``settings`` overriding the defaults."""
    return (
        SparkSession.builder.appName("clubledger")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session tuned for a single machine."""
    # Short tasks spend much of their time allocating fresh memory, so reuse a small young generation instead.
    java_options = "-XX:+UseParallelGC -Xmn512m"
    if sys.platform == "linux":
        # Without its native library, Hadoop spawns a process for every local file that it writes.
        java_options += " -Djdk.lang.Process.launchMechanism=VFORK"
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": java_options,
        "spark.buffer.pageSize": "2m",
    }
    return get_session({**local_settings, **(settings or {})})


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so that a small write doesn't leave the cluster idle.

    Returns the results in argument order. Waits for all actions to finish before raising any exception.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
