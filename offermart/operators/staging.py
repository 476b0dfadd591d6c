"""Materialize intermediate results in the cluster's shared checkpoint directory.

A staged result survives executor loss, truncates the lineage of iterative plans and gives the
planner accurate size statistics for deciding whether to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from offermart.session import create_scratch_dir, temporary_folder

SMALL_INPUT_SETTING = "spark.offermart.smallInputBytes"
_SMALL_INPUT_BYTES = 32 << 20


def stage(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read it back. The result is valid until the application ends."""
    return _write_and_read(rows, f"{create_scratch_dir(rows.sparkSession)}/rows")


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `stage`, but the result is valid only inside the `with` block."""
    with temporary_folder(rows.sparkSession) as temp_dir:
        yield _write_and_read(rows, f"{temp_dir}/rows")


class StagedIterations:
    """The staged results of an iterative algorithm, which can be read together in a single scan."""

    def __init__(self, first: DataFrame):
        self._folder = create_scratch_dir(first.sparkSession)
        self._paths: list[str] = []
        self.add(first)

    def add(self, rows: DataFrame) -> None:
        """Stage the next iteration's result and store it as `latest`."""
        self._paths.append(f"{self._folder}/pass-{len(self._paths)}")
        self.latest = _write_and_read(rows, self._paths[-1])

    def so_far(self) -> DataFrame:
        """Return the union of all iterations, including the latest."""
        return self.latest.sparkSession.read.schema(self.latest.schema).parquet(
            *self._paths
        )


def input_bytes(rows: DataFrame) -> int:
    """Return the largest input table's size in bytes from plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small_input(rows: DataFrame) -> bool:
    """Return whether every input table of `rows` is small enough for a single task."""
    limit = rows.sparkSession.conf.get(SMALL_INPUT_SETTING, str(_SMALL_INPUT_BYTES))
    return input_bytes(rows) < int(limit)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
