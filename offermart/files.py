"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import re
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`. Hadoop and Spark readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching the glob `pattern` under `folder`, relative to it."""
    return list(_glob_statuses(spark, folder, pattern))


def get_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file matching `pattern`, keyed by relative path."""
    return {
        path: status.getLen()
        for path, status in _glob_statuses(spark, folder, pattern).items()
    }


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise FileExistsError if it already exists."""
    fs, hadoop_path = resolve(spark, path)
    _, temp_path = resolve(spark, f"{path}.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _glob_statuses(
    spark: SparkSession, folder: str, pattern: str
) -> dict[str, JavaObject]:
    fs, glob = resolve(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = {
        status.getPath().toString(): status for status in fs.globStatus(glob) or []
    }
    depth = pattern.count("/") + 1
    return {
        "/".join(path.split("/")[-depth:]): statuses[path] for path in sorted(statuses)
    }
