"""Upserts and delta merges that write only the affected rows or partitions of a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offermart.functions.measures import sum_columns
from offermart.operators.staging import staged
from offermart.sinks.compaction import compact_recent_writes
from offermart.sinks.table import (
    CommitMetadata,
    PartitionFilter,
    StoredTable,
    everything,
    nothing,
)


def upsert(
    table: StoredTable, rows: DataFrame, marks: CommitMetadata | None = None
) -> None:
    """Upsert `rows`, which must be unique on the table's key. Key matching is null-safe.

    Uses merge-on-read: only `rows` are written, readers take the latest row per key, and writes
    are compacted periodically.
    """
    if not table.spec.key:
        raise ValueError(f"{table.spec.name} has no key")
    table.append(rows, marks)
    compact_recent_writes(table)


def merge_deltas(
    table: StoredTable,
    deltas_df: DataFrame,
    keys: Sequence[str],
    marks: CommitMetadata | None = None,
) -> None:
    """Add the measures in `deltas_df` to the stored totals by `keys`. Key matching is null-safe.

    This is not idempotent, so callers record applied deltas in `marks` to avoid double counting.
    """
    measures = [column for column in table.spec.columns if column not in keys]
    with staged(deltas_df) as staged_df:
        partition_filter = get_affected_partition_filter(table, staged_df)
        merged_df = (
            table.read(partition_filter)
            .unionByName(staged_df)
            .groupBy(*keys)
            .agg(*sum_columns(measures))
        )
        table.replace(merged_df, partition_filter, marks)


def get_affected_partition_filter(
    table: StoredTable, rows: DataFrame
) -> PartitionFilter:
    """Return a filter for the partitions present in `rows`. Collects one row per partition."""
    if not table.spec.partition_by:
        return nothing if rows.isEmpty() else everything
    affected_partitions = {
        tuple(row) for row in rows.select(*table.spec.partition_by).distinct().collect()
    }
    return lambda *partition: partition in affected_partitions
