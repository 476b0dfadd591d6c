"""Nightly jobs that each compute one plan for a run date and write it with their own strategy.

Every job updates its table in one atomic commit, which also records the run date as complete.
"""

from __future__ import annotations

from datetime import date

from offermart.jobs import targets
from offermart.params import Params
from offermart.plans import (
    advisors,
    cancellations,
    catalog,
    forced,
    orders,
    products,
    supply,
)
from offermart.sinks.table import CommitMetadata, PartitionFilter, StoredTable
from offermart.sources.warehouse import Warehouse

_COMPLETED_RUNS_KEY = "finished_run_dates"


def is_run_complete(table: StoredTable, params: Params) -> bool:
    """Return whether the table's job has completed for this run date."""
    return params.run_date.isoformat() in table.marks.get(_COMPLETED_RUNS_KEY, [])


def build_completion_marks(table: StoredTable, params: Params) -> CommitMetadata:
    """Build commit metadata that adds this run date to the table's completed runs."""
    return {
        _COMPLETED_RUNS_KEY: sorted(
            {*table.marks.get(_COMPLETED_RUNS_KEY, []), params.run_date.isoformat()}
        )
    }


def build_truncated_completion_marks(
    table: StoredTable, params: Params
) -> CommitMetadata:
    """Build the same metadata as `build_completion_marks`, but drop later run dates.

    Use this when a write deletes the rows of later runs, so that those runs become pending again.
    """
    run_date = params.run_date.isoformat()
    return {
        _COMPLETED_RUNS_KEY: [
            day
            for day in build_completion_marks(table, params)[_COMPLETED_RUNS_KEY]
            if day <= run_date
        ]
    }


def store_product_snapshot(
    warehouse: Warehouse, table: StoredTable, params: Params
) -> None:
    """Overwrite the full snapshot and write malformed parent ids to a sibling table."""
    malformed_table = table.sibling(targets.MALFORMED_PARENTS)
    malformed_table.replace(catalog.malformed_parents(warehouse))
    catalog.warn_of_malformed_parents(malformed_table.read())
    table.replace(
        products.product_snapshot(warehouse, params),
        marks=build_truncated_completion_marks(table, params),
    )


def store_readiness_history(
    warehouse: Warehouse, table: StoredTable, params: Params
) -> None:
    """Overwrite yesterday's partition of the product readiness history."""
    df = products.readiness(warehouse, params)
    table.replace(
        df, _partition_equals(params.yesterday), build_completion_marks(table, params)
    )


def store_orders_mart(warehouse: Warehouse, table: StoredTable, params: Params) -> None:
    """Overwrite yesterday's partition of the orders mart with detail rows and site totals."""
    df = orders.orders_mart(warehouse, params)
    table.replace(
        df, _partition_equals(params.yesterday), build_completion_marks(table, params)
    )


def store_sellers_listings(
    warehouse: Warehouse, table: StoredTable, params: Params
) -> None:
    """Drop yesterday's partition and append the last 31 days; the other 30 accumulate duplicates.

    Consumers of this mart expect the duplicates. `refresh_sellers_listings` stores each day once.
    """
    df = supply.sellers_listings(warehouse, params)
    table.replace(
        df, _partition_equals(params.yesterday), build_completion_marks(table, params)
    )


def refresh_sellers_listings(
    warehouse: Warehouse, table: StoredTable, params: Params
) -> None:
    """Overwrite the last 31 days and any later partitions of the sellers and listings mart."""
    df = supply.sellers_listings(warehouse, params)
    window = params.last_days(supply.WINDOW_DAYS)
    table.replace(
        df,
        _partitions_on_or_after(window.first),
        build_truncated_completion_marks(table, params),
    )


def store_cancellations(
    warehouse: Warehouse, table: StoredTable, params: Params
) -> None:
    """Overwrite the last 90 days and any later partitions of the cancellations mart.

    The lookback window lets late-arriving issues be attributed to their original sale date.
    """
    df = cancellations.cancellations_mart(warehouse, params)
    window = params.last_days(cancellations.WINDOW_DAYS)
    table.replace(
        df,
        _partitions_on_or_after(window.first),
        build_truncated_completion_marks(table, params),
    )


def store_forced_status_history(
    warehouse: Warehouse, table: StoredTable, params: Params
) -> None:
    """Append yesterday's forced listing counts. Not idempotent: a rerun appends duplicates."""
    table.append(
        forced.status_counts(warehouse, params), build_completion_marks(table, params)
    )


def store_advisor_targets(
    warehouse: Warehouse, table: StoredTable, params: Params
) -> None:
    """Overwrite the advisors' target list with a full refresh."""
    table.replace(
        advisors.advisor_targets(warehouse, params),
        marks=build_truncated_completion_marks(table, params),
    )


def store_forced_orders_report(
    warehouse: Warehouse, table: StoredTable, params: Params
) -> None:
    """Overwrite the sales report for forced listings."""
    table.replace(
        forced.orders_report(warehouse, params),
        marks=build_truncated_completion_marks(table, params),
    )


def store_forced_claims_report(
    warehouse: Warehouse, table: StoredTable, params: Params
) -> None:
    """Overwrite the claims report for forced listings."""
    table.replace(
        forced.claims_report(warehouse, params),
        marks=build_truncated_completion_marks(table, params),
    )


def _partition_equals(partition_date: date) -> PartitionFilter:
    return lambda day: day == partition_date


def _partitions_on_or_after(start_date: date) -> PartitionFilter:
    return lambda day: day >= start_date
