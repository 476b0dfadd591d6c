"""Simulations that run jobs over several run dates, including reruns, against isolated targets.

They show what a job would write for a set of sources before it runs against production tables.
Each treats `params.run_date` as the final run date and returns the final stored result. Tables are
written to a new scratch directory, or to a `target_dir` that contains no tables yet.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart import files
from offermart.audits.builds import compare_builds
from offermart.functions.dates import utc_midnight
from offermart.functions.measures import line_value, total
from offermart.jobs import (
    bids_load,
    core_mart,
    dimensions,
    marts,
    nightly,
    publishing,
    targets,
)
from offermart.params import DEFAULTS, DayRange, Params
from offermart.session import create_scratch_dir
from offermart.sinks.compaction import compact
from offermart.sinks.table import CommitMetadata, StoredTable, TableSpec
from offermart.sources.schemas import ARRIVAL_TIME, SALE_DAY
from offermart.sources.warehouse import Warehouse

# Run schedules as day offsets from the run date; a repeated offset is a rerun.
_TWO_NIGHTS = (-1, 0)
_THREE_NIGHTS_AND_A_RERUN = (-2, -1, 0, 0)

_INCREMENTAL_TABLES = ("bids", "purchase_orders", "payments", "order_issues")


def _resolve_target_dir(spark: SparkSession, target_dir: str | None) -> str:
    if target_dir and files.find(spark, str(target_dir), "*/versions"):
        raise FileExistsError(
            f"{target_dir} holds stored tables, which a rehearsal would change"
        )
    return target_dir or create_scratch_dir(spark)


class _JobSimulation:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        target_dir: str | None,
        spec: TableSpec,
    ):
        self.warehouse = Warehouse(spark, source_dir)
        self.table = StoredTable(spark, _resolve_target_dir(spark, target_dir), spec)

    def play(
        self, store_fn: nightly.StoreFunction, params: Params, offsets: Iterable[int]
    ) -> StoredTable:
        for offset in offsets:
            store_fn(self.warehouse, self.table, params.shifted(offset))
        return self.table


def core_mart_job(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Return the core mart after three nightly runs and a rerun.

    The result covers three days, all with the latest counters.
    """
    simulation = _JobSimulation(spark, source_dir, target_dir, targets.CORE_MART)
    return simulation.play(
        core_mart.store_core_mart, params, _THREE_NIGHTS_AND_A_RERUN
    ).read()


def core_mart_backfill(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
    days: DayRange | None = None,
) -> DataFrame:
    """Return the core mart after one run and a backfill of `days` (default: month to date)."""
    simulation = _JobSimulation(spark, source_dir, target_dir, targets.CORE_MART)
    table = simulation.play(core_mart.store_core_mart, params, [0])
    core_mart.backfill_core_mart(
        simulation.warehouse, table, params, days or params.month_to_date
    )
    return table.read()


def order_counters_incremental(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Return the order counters after one full load, three incremental runs and a rerun."""
    simulation = _JobSimulation(spark, source_dir, target_dir, targets.ORDER_COUNTERS)
    offsets = (-3, *_THREE_NIGHTS_AND_A_RERUN)
    return simulation.play(core_mart.advance_order_counters, params, offsets).read()


def product_snapshot_job(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Return the product snapshot after two nightly runs; the second overwrites the first."""
    simulation = _JobSimulation(spark, source_dir, target_dir, targets.PRODUCT_SNAPSHOT)
    return simulation.play(marts.store_product_snapshot, params, _TWO_NIGHTS).read()


def readiness_history_job(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Return the product readiness history after three nightly runs and a rerun."""
    simulation = _JobSimulation(
        spark, source_dir, target_dir, targets.READINESS_HISTORY
    )
    return simulation.play(
        marts.store_readiness_history, params, _THREE_NIGHTS_AND_A_RERUN
    ).read()


def orders_mart_job(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Return the orders mart after three nightly runs and a rerun."""
    simulation = _JobSimulation(spark, source_dir, target_dir, targets.ORDERS_MART)
    return simulation.play(
        marts.store_orders_mart, params, _THREE_NIGHTS_AND_A_RERUN
    ).read()


def sellers_listings_job(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Return the sellers and listings mart after two runs, with overlapping days stored twice."""
    simulation = _JobSimulation(spark, source_dir, target_dir, targets.SELLERS_LISTINGS)
    return simulation.play(marts.store_sellers_listings, params, _TWO_NIGHTS).read()


def sellers_listings_window_refresh(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Return the sellers and listings mart after two nightly runs and two window refreshes.

    Refreshing the 31-day window removes the duplicated days.
    """
    simulation = _JobSimulation(spark, source_dir, target_dir, targets.SELLERS_LISTINGS)
    simulation.play(marts.store_sellers_listings, params, _TWO_NIGHTS)
    return simulation.play(marts.refresh_sellers_listings, params, (0, 0)).read()


def cancellations_job(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Return the cancellations mart after a normal run, a future-dated run and a corrective run."""
    simulation = _JobSimulation(spark, source_dir, target_dir, targets.CANCELLATIONS)
    return simulation.play(marts.store_cancellations, params, (-2, 1, 0)).read()


def forced_status_history_job(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Return the forced listing history after two runs and a rerun that duplicates the last day."""
    simulation = _JobSimulation(
        spark, source_dir, target_dir, targets.FORCED_STATUS_HISTORY
    )
    return simulation.play(
        marts.store_forced_status_history, params, (*_TWO_NIGHTS, 0)
    ).read()


def advisor_targets_job(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Return the advisors' target list after two nightly runs; the second overwrites the first."""
    simulation = _JobSimulation(spark, source_dir, target_dir, targets.ADVISOR_TARGETS)
    return simulation.play(marts.store_advisor_targets, params, _TWO_NIGHTS).read()


def nightly_run(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Run all nightly jobs once and return the control totals of the eight reporting tables."""
    target_dir = _resolve_target_dir(spark, target_dir)
    nightly.run_nightly(Warehouse(spark, source_dir), target_dir, params)
    return nightly.control_totals(spark, target_dir)


def nightly_run_restart(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Return daily control totals after one complete run and a second that fails and is resumed.

    The failure is injected at the worst-case point: the two non-idempotent jobs have completed,
    and the core mart has written its files but not published them.
    """
    warehouse = Warehouse(spark, source_dir)
    target_dir = _resolve_target_dir(spark, target_dir)
    jobs = {job.name: job for job in nightly.JOBS}
    nightly.run_nightly(warehouse, target_dir, params.shifted(-1))

    failing_job = replace(jobs["core_mart"], store=_store_core_mart_with_failure)
    first_attempt_jobs = [
        jobs["sellers_listings"],
        jobs["forced_status_history"],
        failing_job,
    ]
    try:
        nightly.run_nightly(warehouse, target_dir, params, first_attempt_jobs)
    except nightly.NightlyRunError as exc:
        if not isinstance(exc.__cause__, _SimulatedFailure):
            raise

    nightly.run_nightly(warehouse, target_dir, params)
    jobs["core_mart"] = replace(jobs["core_mart"], control="orders_totales")
    return nightly.daily_control_totals(spark, target_dir, list(jobs.values()))


def marts_sql_dashboard(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Return the dashboard after two nightly runs, using views published between the runs."""
    warehouse = Warehouse(spark, source_dir)
    target_dir = _resolve_target_dir(spark, target_dir)
    nightly.run_nightly(warehouse, target_dir, params.shifted(-1))
    publishing.publish_targets(spark, target_dir)
    nightly.run_nightly(warehouse, target_dir, params)
    return publishing.dashboard(spark, params.yesterday)


def mart_build_comparison(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Compare a build from the sources as of midnight with a rerun that includes late rows."""
    warehouse, target_dir = Warehouse(spark, source_dir), _resolve_target_dir(
        spark, target_dir
    )
    warehouse.check()
    is_before_cutoff = F.col(ARRIVAL_TIME) < utc_midnight(params.run_date)
    sources_at_cutoff = {
        table: warehouse[table].filter(is_before_cutoff)
        for table in _INCREMENTAL_TABLES
    }
    old_dir, new_dir = (
        _resolve_target_dir(spark, f"{target_dir}/{build}") for build in ("old", "new")
    )
    nightly.run_nightly(warehouse.with_tables(sources_at_cutoff), old_dir, params)
    nightly.run_nightly(warehouse, new_dir, params)
    return compare_builds(spark, old_dir, new_dir, target_dir)


def bids_daily_load(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Return landed bid totals per slice after a load as of 15 days ago, one today and a rerun."""
    simulation = _JobSimulation(spark, source_dir, target_dir, bids_load.LANDED_BIDS)
    for arrived_before in (utc_midnight(params.run_date - timedelta(15)), None, None):
        bids_load.load_bids(
            simulation.table, simulation.warehouse["bids"], arrived_before
        )
    return bids_load.slice_totals(bids_load.read_bids(simulation.table), params)


def landed_bids_compaction(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Return file counts and totals per snapshot and day after four bid loads with compaction."""
    simulation = _JobSimulation(spark, source_dir, target_dir, bids_load.LANDED_BIDS)
    table = simulation.table
    bids_df = simulation.warehouse["bids"]
    for days_ago in (15, 7, 0):
        bids_load.load_bids(
            table, bids_df, utc_midnight(params.run_date - timedelta(days_ago))
        )
    compact(table)
    bids_load.load_bids(table, bids_df)
    compact(table)
    compact(table)
    return (
        table.read()
        .withColumn("file", F.input_file_name())
        .groupBy("photo_id", SALE_DAY)
        .agg(
            F.count_distinct("file").alias("file_count"),
            F.count("*").alias("row_count"),
            total("bid_quantity_ok").alias("si"),
            total(line_value("bid_base_current_price")).alias("gmv"),
        )
    )


def product_status_upsert(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Return current product statuses after upserting out-of-order and repeated monthly batches."""
    simulation = _JobSimulation(
        spark, source_dir, target_dir, dimensions.CURRENT_STATUS
    )
    month_start = params.month_to_date.first
    is_this_month = F.col(ARRIVAL_TIME) >= utc_midnight(month_start)
    is_older = F.col(ARRIVAL_TIME) < utc_midnight(
        (month_start - timedelta(1)).replace(day=1)
    )
    is_last_month = ~is_this_month & ~is_older
    for batch_filter in (is_older, is_this_month, is_last_month, is_this_month):
        batch_df = simulation.warehouse["product_status"].filter(batch_filter)
        dimensions.merge_product_status(simulation.table, batch_df)
    return simulation.table.read()


def listing_photo_merge(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
    old_snapshot_id: str = "M-1",
) -> DataFrame:
    """Merge the current listing snapshot into a stored older one and return the change log."""
    simulation = _JobSimulation(spark, source_dir, target_dir, dimensions.LISTING_PHOTO)
    table = simulation.table
    listings_df = simulation.warehouse["listings"]
    table.replace(dimensions.get_listing_snapshot(listings_df, old_snapshot_id))
    return dimensions.merge_listing_snapshot(table, listings_df, params.photo)


class _SimulatedFailure(Exception):
    """The failure injected by the restart simulation."""


class _FailOnPublishTable(StoredTable):
    def publish(self, folders: list[str], marks: CommitMetadata) -> None:
        raise _SimulatedFailure(
            f"rehearsal: {self.spec.name} stopped before publishing its files"
        )


def _store_core_mart_with_failure(
    warehouse: Warehouse, table: StoredTable, params: Params
) -> None:
    failing_table = _FailOnPublishTable(table.spark, table.folder, table.spec)
    core_mart.store_core_mart(warehouse, failing_table, params)
