"""Compaction of the small files produced by appends. Table contents are unchanged."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermart.sinks.table import StoredTable

TARGET_FILE_BYTES = 128 << 20

_MAX_WRITES_PER_PARTITION = 16
# Small files shrink when merged, so a single pass may still leave more files than needed.
_MAX_PASSES = 3


def compact(table: StoredTable, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite partitions with too many or oversized files and return the number rewritten.

    Afterwards, a partition's files average at least half of `target_bytes` (unless it has only one)
    and none exceeds twice `target_bytes`. Other partitions are untouched, and commits are atomic.
    Replaced directories are deleted if `table` itself wrote them; others are left as `superseded`.
    """
    rewritten_partitions = set()
    for _ in range(_MAX_PASSES):
        sizes_by_partition = table.file_sizes()
        file_counts = {
            partition: math.ceil(sum(file_sizes) / target_bytes)
            for partition, sizes_by_dir in sizes_by_partition.items()
            if _needs_compaction(
                file_sizes := list(chain(*sizes_by_dir.values())), target_bytes
            )
        }
        if not file_counts:
            break
        dirs_to_compact = [
            path for partition in file_counts for path in sizes_by_partition[partition]
        ]
        table.rewrite(
            dirs_to_compact,
            lambda df, file_counts=file_counts: _repartition_by_file_counts(
                df, table, file_counts
            ),
        )
        rewritten_partitions |= file_counts.keys()
    table.free_own_superseded()
    return len(rewritten_partitions)


def compact_recent_writes(table: StoredTable) -> None:
    """Compact the most recent writes in each partition that has too many.

    Compaction starts at the oldest write no larger than all later writes combined, falling back to
    the last two. Each row is therefore rewritten a logarithmic number of times, and the bulk of
    the table only once the accumulated changes reach its size.
    """
    if table.most_writes() <= _MAX_WRITES_PER_PARTITION:
        return
    dirs_to_compact = []
    for sizes_by_dir in table.file_sizes().values():
        if len(sizes_by_dir) > _MAX_WRITES_PER_PARTITION:
            dir_sizes = [sum(file_sizes) for file_sizes in sizes_by_dir.values()]
            start_indices = (
                i for i, size in enumerate(dir_sizes) if size <= sum(dir_sizes[i + 1 :])
            )
            dirs_to_compact += list(sizes_by_dir)[
                next(start_indices, len(dir_sizes) - 2) :
            ]
    table.rewrite(dirs_to_compact)


def _needs_compaction(file_sizes: Sequence[int], target_bytes: int) -> bool:
    return (
        len(file_sizes) > max(1, 2 * sum(file_sizes) // target_bytes)
        or max(file_sizes) > 2 * target_bytes
    )


def _repartition_by_file_counts(
    df: DataFrame, table: StoredTable, file_counts: Mapping[tuple, int]
) -> DataFrame:
    """Repartition `df` so each table partition is written by `file_counts[partition]` tasks."""
    spark = table.spark
    partition_by = list(table.spec.partition_by)
    row_hash = F.xxhash64(F.spark_partition_id(), F.to_json(F.struct(*df.columns)))
    if not partition_by:
        return df.repartition(file_counts[()])
    task_offsets = accumulate(file_counts.values(), initial=0)
    plan_df = spark.createDataFrame(
        [
            (partition, count, offset)
            for (partition, count), offset in zip(file_counts.items(), task_offsets)
        ],
        f"_partition {df.select(*partition_by).schema.simpleString()}, _files int, _first int",
    )
    num_tasks = spark.sparkContext.defaultParallelism + sum(
        n for n in file_counts.values() if n > 1
    )
    # Safe to broadcast: the plan has one row per directory, as does the version file.
    joined_df = df.join(
        F.broadcast(plan_df), F.struct(*partition_by) == F.col("_partition")
    )
    task_id = (F.col("_first") + F.pmod(row_hash, F.col("_files"))).cast("int")
    return joined_df.repartitionById(num_tasks, task_id).select(*df.columns)
