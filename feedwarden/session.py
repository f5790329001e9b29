"""Create a Spark session tuned for these jobs and run independent jobs concurrently."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

# These settings affect performance only, never results.
WIDE_ROW_SETTINGS = {
    # A filter over many typed columns would make Spark infer an exponential number of constraints.
    "spark.sql.constraintPropagation.enabled": "false",
    # The JVM does not JIT-compile methods above this size, which parsing forty columns exceeds. Have Spark split them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
SETTINGS = WIDE_ROW_SETTINGS | {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loading ICU case mappings takes seconds per JVM, and the built-in ones are sufficient for codes and headers.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A run generates several hundred classes. Cache and share them so that the next run can reuse them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Contracts produce wide plans, for which call sites and long plan descriptions are expensive to record.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:-DontCompileHugeMethods",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
)

MAX_PARALLEL_JOBS = 8

# Number of active `wide_row_settings` blocks using each temporary setting, keyed by session and config key.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the configured Spark master, applying `overrides` on top of `SETTINGS`."""
    return (
        SparkSession.builder.appName("feedwarden")
        .config(map=SETTINGS | dict(overrides or {}))
        .getOrCreate()
    )


def local_settings(
    cores: int, memory: str = "8g", brief: bool = False
) -> dict[str, str]:
    """Return `start_session` settings for running Spark in local mode.

    `brief` disables the JVM's optimizing compiler. Use it for small data, where runs are too short to benefit from it.
    """
    jvm_options = [
        *LOCAL_JVM_OPTIONS,
        f"-Xms{memory}",
        *(["-XX:TieredStopAtLevel=1"] if brief else []),
    ]
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(jvm_options),
        # This JVM is configured to JIT-compile methods of any size, which is even faster than splitting them.
        "spark.sql.codegen.hugeMethodLimit": "65535",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def apply_wide_row_settings(spark: SparkSession) -> None:
    """Apply `WIDE_ROW_SETTINGS` to an externally created session without overriding explicitly set values."""
    for key, value in WIDE_ROW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def wide_row_settings(spark: SparkSession) -> Iterator[None]:
    """Call `apply_wide_row_settings` for the actions in a `with` block, then restore the session config.

    Blocks may nest or overlap across threads; the last one to exit unsets the settings.
    """
    with _setting_ref_counts_lock:
        managed_keys = [
            key
            for key in WIDE_ROW_SETTINGS
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        apply_wide_row_settings(spark)
        _setting_ref_counts.update((spark, key) for key in managed_keys)
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    if spark.conf.get(key, None) == WIDE_ROW_SETTINGS[key]:
                        spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently, so that small jobs use the cores that large ones leave idle.

    Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
