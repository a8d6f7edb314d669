"""SparkSession setup for the CLI, and configuration that jobs need in any session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Results do not depend on any of these settings.
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A page can be 700 KB, so the default batch of 4,096 rows could use gigabytes of memory per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The JVM does not JIT-compile methods above 8,000 bytes, which whole-stage codegen over 71 columns can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every Column call slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. If ``master`` is omitted, ``spark-submit`` sets it."""
    if active := SparkSession.getActiveSession():
        return active
    builder = SparkSession.builder.appName("porchlight").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    With Spark's default of 64 MB, each task uses several times that much memory. On some kernels, a task and its
    worker also deadlock if both write megabytes to each other at the same time.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "384k")


def run_concurrently[T](
    spark: SparkSession, *actions: Callable[[], T], at_once: int | None = None
) -> list[T]:
    """Run independent actions concurrently to use idle cores, at most ``at_once`` at a time (default: all).

    Results are in input order. Actions inherit the caller's job group, and all finish before any error is raised.
    """
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
