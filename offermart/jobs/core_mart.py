"""Jobs that maintain the core mart and the standalone order counters table."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import functions as F

from offermart.jobs.marts import build_completion_marks
from offermart.jobs.targets import ORDER_FACTS
from offermart.operators.joins import filter_by_keys, null_safe_anti_join
from offermart.operators.staging import staged
from offermart.params import DayRange, Params
from offermart.plans import core, counters
from offermart.sinks.compaction import compact_recent_writes
from offermart.sinks.merges import merge_deltas
from offermart.sinks.table import CommitMetadata, StoredTable
from offermart.sources.schemas import ORDER
from offermart.sources.warehouse import Warehouse

_ARRIVAL_WATERMARK_KEY = "arrivals_counted_until"


def store_core_mart(warehouse: Warehouse, table: StoredTable, params: Params) -> None:
    """Overwrite yesterday's partition and refresh the order counters for every stored date."""
    _rebuild_days(
        warehouse,
        table,
        params,
        params.last_days(1),
        build_completion_marks(table, params),
    )


def backfill_core_mart(
    warehouse: Warehouse, table: StoredTable, params: Params, days: DayRange
) -> None:
    """Backfill `days` in one pass over the sources, for example after an outage or a correction.

    Counters are computed as of the day after the mart's latest date, regardless of
    `params.run_date`, so backfilling an old range never rolls them back.
    """
    if days.first > days.last:
        raise ValueError(
            f"The first day, {days.first}, is after the last, {days.last}."
        )
    latest_day = max([days.last, *(day for (day,) in table.partitions())])
    _rebuild_days(
        warehouse, table, replace(params, run_date=latest_day + timedelta(1)), days, {}
    )


def advance_order_counters(
    warehouse: Warehouse, table: StoredTable, params: Params
) -> None:
    """Update the counters with rows that arrived or entered the date range since the last run.

    The first run counts everything that arrived before its run date. Later runs read only new
    source rows, look up order history in a narrow fact table stored alongside the counters, and
    rewrite only the affected date partitions. An already processed run date is a no-op. Orders keep
    the product and domain they were first counted under; after a change in the catalog's scope,
    start a new table to restate history.
    """
    run_date = params.run_date
    watermark = table.marks.get(_ARRIVAL_WATERMARK_KEY)
    previous_run = date.fromisoformat(watermark) if watermark else None
    if previous_run and previous_run >= run_date:
        return
    facts = table.sibling(ORDER_FACTS)
    if previous_run and not facts.version:
        raise FileNotFoundError(
            f"{facts.path} is gone, so earlier rows of orders would be missed"
        )
    new_facts = counters.get_incremental_facts(
        warehouse, params, previous_run
    ).withColumn("run_date", F.lit(run_date))
    # Overwrite any facts newer than the watermark, since they were left by an incomplete run.
    facts.replace(new_facts, lambda day: day > (previous_run or date.min))

    changed_orders = facts.read(lambda day: day == run_date).select(ORDER).distinct()
    with staged(changed_orders) as changed_orders:
        # When order IDs increase over time, a range filter lets the scan skip older files.
        in_range = F.col(ORDER).between(
            *changed_orders.agg(F.min(ORDER), F.max(ORDER)).first()
        )
        order_history = (
            filter_by_keys(facts.read().filter(in_range), changed_orders)
            if previous_run
            else facts.read()
        )
        with staged(
            order_history.withColumn("is_old", F.col("run_date") < run_date)
        ) as order_history:
            deltas = counters.compute_counter_deltas(warehouse, order_history)
            merge_deltas(
                table, deltas, core.KEY, {_ARRIVAL_WATERMARK_KEY: run_date.isoformat()}
            )


def _rebuild_days(
    warehouse: Warehouse,
    table: StoredTable,
    params: Params,
    days: DayRange,
    metadata: CommitMetadata,
) -> None:
    """Overwrite `days` and write changed counters for other dates to the mart's annex table.

    Counters are written first because they are also valid for the existing rows, and the commit
    metadata is only recorded when the mart rows are written.
    """
    annex = table.annex()
    stored_days = {day for (day,) in table.partitions()}
    latest_counters = counters.order_counters(
        warehouse, params, stored_days | set(days.days())
    )
    existing = annex.read(lambda day: day not in days)
    updates = null_safe_anti_join(
        latest_counters.dropna(subset=core.KEY), existing, existing.columns
    )
    annex.replace(updates, lambda day: day in days)
    table.replace(
        core.build_daily_rows(warehouse, params, days),
        lambda day: day in days,
        metadata,
    )
    compact_recent_writes(annex)
