"""Orchestrate the nightly run of all eight reporting tables and both reports for one run date."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart import files
from offermart.functions.measures import total
from offermart.jobs import marts, targets
from offermart.jobs.core_mart import store_core_mart
from offermart.operators.bags import union_all
from offermart.params import Params
from offermart.session import map_concurrently
from offermart.sinks.table import StoredTable, TableSpec
from offermart.sources.schemas import SALE_DAY, SITE
from offermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

StoreFunction = Callable[[Warehouse, StoredTable, Params], None]


@dataclass(frozen=True)
class Job:
    """A target table, the function that writes it, and the column summed for its control total."""

    target: TableSpec
    store: StoreFunction
    control: str | None = None

    @property
    def name(self) -> str:
        return self.target.name


JOBS = (
    Job(targets.CORE_MART, store_core_mart, "si_site"),
    Job(targets.PRODUCT_SNAPSHOT, marts.store_product_snapshot, "si"),
    Job(targets.CANCELLATIONS, marts.store_cancellations, "orders_domains_active"),
    Job(targets.SELLERS_LISTINGS, marts.store_sellers_listings, "ll"),
    Job(targets.ORDERS_MART, marts.store_orders_mart, "si_ts"),
    Job(targets.ADVISOR_TARGETS, marts.store_advisor_targets, "optineable"),
    Job(targets.READINESS_HISTORY, marts.store_readiness_history, "bb_ready"),
    Job(targets.FORCED_STATUS_HISTORY, marts.store_forced_status_history, "items"),
    Job(targets.FORCED_ORDERS_REPORT, marts.store_forced_orders_report),
    Job(targets.FORCED_CLAIMS_REPORT, marts.store_forced_claims_report),
)


@dataclass(frozen=True)
class JobResult:
    """The result of a job run. `state` is 'stored', 'skipped' (already complete) or 'failed'."""

    job: str
    state: str
    seconds: float
    error: Exception | None = None


class NightlyRunError(RuntimeError):
    """Raised when any nightly job fails. Successful jobs stay committed; rerun to resume."""

    def __init__(self, results: Sequence[JobResult]):
        self.outcomes = results
        failed_jobs = ", ".join(result.job for result in results if result.error)
        super().__init__(f"Failed jobs: {failed_jobs}")


def run_nightly(
    warehouse: Warehouse,
    target_dir: str,
    params: Params,
    jobs: Sequence[Job] = JOBS,
    *,
    redo: bool = False,
    concurrency: int = 5,
) -> list[JobResult]:
    """Validate all source schemas, then run `jobs` for `params.run_date`.

    The jobs are independent, so they run concurrently and one failure doesn't stop the rest.
    Jobs that have already completed for this date are skipped unless `redo` is set. The
    results are logged, returned, and written to `<target_dir>/runs/<run date>`.

    Raises:
        NightlyRunError: After all jobs have ended, if any of them failed.
    """
    warehouse.check()
    run_job = partial(_run_job, warehouse, target_dir, params, redo)
    results = map_concurrently(warehouse.spark, run_job, jobs, concurrency)
    _write_run_log(warehouse.spark, target_dir, params, results)
    errors = [result.error for result in results if result.error]
    if errors:
        raise NightlyRunError(results) from errors[0]
    return results


def control_totals(
    spark: SparkSession, target_dir: str, jobs: Sequence[Job] = JOBS
) -> DataFrame:
    """Return the row count, date range and control total per target, including empty targets."""
    return union_all(
        _read_control_rows(spark, target_dir, job).agg(
            F.lit(job.name).alias("target"),
            F.count("*").alias("row_count"),
            F.min("tim_day").alias("first_day"),
            F.max("tim_day").alias("last_day"),
            total("control").alias("control_total"),
        )
        for job in jobs
        if job.control
    )


def daily_control_totals(
    spark: SparkSession,
    target_dir: str,
    jobs: Sequence[Job] = JOBS,
    *,
    by_site: bool = False,
) -> DataFrame:
    """Return the row count and control total by target, day and optionally site."""
    control_df = union_all(
        _read_control_rows(spark, target_dir, job) for job in jobs if job.control
    )
    return control_df.groupBy("target", "tim_day", *([SITE] if by_site else [])).agg(
        F.count("*").alias("row_count"), total("control").alias("control_total")
    )


def _run_job(
    warehouse: Warehouse, target_dir: str, params: Params, redo: bool, job: Job
) -> JobResult:
    start_time = time.monotonic()
    state = "stored"
    error = None
    try:
        table = StoredTable(warehouse.spark, target_dir, job.target)
        if marts.is_run_complete(table, params) and not redo:
            state = "skipped"
        else:
            job.store(warehouse, table, params)
    except Exception as exc:
        state, error = "failed", exc
    seconds = round(time.monotonic() - start_time, 1)
    level = logging.ERROR if error else logging.INFO
    log.log(
        level,
        "%s for %s: %s, %s s",
        job.name,
        params.run_date,
        state,
        seconds,
        exc_info=error,
    )
    return JobResult(job.name, state, seconds, error)


def _write_run_log(
    spark: SparkSession, target_dir: str, params: Params, results: Sequence[JobResult]
) -> None:
    log_dir = f"{target_dir}/runs/{params.run_date}"
    attempt = len(files.find(spark, log_dir, "*.json")) + 1
    results_json = json.dumps(
        [vars(result) for result in results], indent=1, default=repr
    )
    files.create_text(spark, f"{log_dir}/attempt-{attempt}.json", results_json)


def _read_control_rows(spark: SparkSession, target_dir: str, job: Job) -> DataFrame:
    date_cols = (
        F.col(name) for name in ("tim_day", SALE_DAY) if name in job.target.columns
    )
    df = StoredTable(spark, target_dir, job.target).read()
    return df.select(
        F.lit(job.name).alias("target"),
        next(date_cols, F.lit(None).cast("date")).alias("tim_day"),
        SITE,
        F.col(job.control).cast("bigint").alias("control"),
    )
