"""Spark session setup and concurrent execution of independent Spark actions."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings that must be applied before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative and streaming jobs repeat their query plans, so avoid recompiling the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that the cluster or the caller can override. They do not affect results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # JSON bodies compress tenfold and are costly to parse, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.parquet.compression.codec": "zstd",
    # Unlike Spark's default INT96, this type has min/max statistics, so timestamp filters can skip whole files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_OPEN_FILES_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 8
# Spark reads the setting both when planning and when executing a write, so no thread may reset it in between.
_open_files_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured for the jobs. `master` defaults to the one passed to spark-submit."""
    settings = settings or {}
    builder = SparkSession.builder.appName("shelflake").config(
        map={**STARTUP_SETTINGS, **settings}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configured_keys = {*settings, *dict(spark.sparkContext.getConf().getAll())}
    for key, value in DEFAULT_SETTINGS.items():
        if key not in configured_keys:
            spark.conf.set(key, value)
    return spark


@contextmanager
def unsorted_subfolders(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so that `partitionBy` writes skip the per-task sort.

    Each task then holds one write buffer per output partition instead of its whole uncompressed input. It falls
    back to sorting if it exceeds the writer limit. A limit already configured on the session takes precedence.
    """
    with _open_files_lock:
        is_configured = spark.conf.get(_OPEN_FILES_CONFIG_KEY, None) is not None
        if not is_configured:
            spark.conf.set(_OPEN_FILES_CONFIG_KEY, _MAX_OPEN_FILES)
        try:
            yield
        finally:
            if not is_configured:
                spark.conf.unset(_OPEN_FILES_CONFIG_KEY)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
