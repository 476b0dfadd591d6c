"""Spark session configuration and shared scratch directories for intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from offermart import files

T = TypeVar("T")
R = TypeVar("R")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default encoding, INT96, has no statistics, which prevents data skipping on arrival time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Sketches are aggregated per site and domain, which exceeds the default limit of 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A nightly run has more distinct stages than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which only affect performance."""
    builder = SparkSession.builder.appName("offermart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for a short `with` block and restore the previous values on exit.

    A lock is held throughout so that one thread cannot restore another's temporary overrides.
    """
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T], max_workers: int
) -> list[R]:
    """Apply `func` to each item in a thread pool, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each call separately so threads don't share one set of Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory accessible to all executors. It is deleted on application exit."""
    scratch_dir = f"{_get_shared_root_dir(spark).rstrip('/')}/offermart-{uuid4().hex}"
    fs, path = files.resolve(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory and delete it when the `with` block exits."""
    scratch_dir = create_scratch_dir(spark)
    try:
        yield scratch_dir
    finally:
        fs, path = files.resolve(spark, scratch_dir)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def _get_shared_root_dir(spark: SparkSession) -> str:
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )
