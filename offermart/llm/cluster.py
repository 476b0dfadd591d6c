"""Cluster utilities for corpus jobs: staging, broadcasting and shipping this library to workers."""

from __future__ import annotations

import io
import pickle
import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from offermart import files
from offermart.operators.staging import staged
from offermart.session import scoped_settings, create_scratch_dir

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_shipped_to: set[str] = set()
_broadcasts: WeakKeyDictionary[Any, dict[str, Broadcast]] = WeakKeyDictionary()


class CompressedPickle:
    """A wrapper that stores a value compressed and unpickles as the original value."""

    def __init__(self, value: Any):
        sink = pa.BufferOutputStream()
        with pa.CompressedOutputStream(sink, "zstd") as stream:
            pickle.dump(value, stream)
        self._content = sink.getvalue().to_pybytes()

    def __reduce__(self) -> tuple:
        return _decompress_and_unpickle, (self._content,)


def share(spark: SparkSession, value: Any, compress: bool = True) -> Broadcast:
    """Compress and broadcast an object once per application. It must not be mutated afterwards.

    Every broadcast leaves a copy on each executor's disk. Disable `compress` for an object that is
    already compressed, to avoid an extra in-memory copy.
    """
    sc = spark.sparkContext
    broadcasts_by_app = _broadcasts.setdefault(value, {})
    if sc.applicationId not in broadcasts_by_app:
        broadcasts_by_app[sc.applicationId] = sc.broadcast(
            CompressedPickle(value) if compress else value
        )
    return broadcasts_by_app[sc.applicationId]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that stages DataFrames in shared storage until the `with` block exits.

    A staged result is never recomputed, so its shuffle files are cleaned up once it is written.
    An operator therefore needs disk space for its largest step rather than for all steps combined.
    """
    with scoped_settings(spark, _SHUFFLE_CLEANUP_CONF), ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(df))


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the Python workers, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # A package that isn't a directory was submitted as an archive, which Spark already distributes.
    if sc.applicationId in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    fs, archive_path = files.resolve(
        spark, f"{create_scratch_dir(spark)}/{package_dir.name}-library.zip"
    )
    stream = fs.create(archive_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(fs.makeQualified(archive_path).toUri().toString())
    _shipped_to.add(sc.applicationId)


def _decompress_and_unpickle(content: bytes) -> Any:
    with pa.CompressedInputStream(pa.BufferReader(content), "zstd") as stream:
        return pickle.load(stream)
