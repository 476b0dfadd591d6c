"""Replay historical data through a streaming job to simulate a live source.

A replay splits the source tables into batches by time, writes each batch to a landing directory,
and starts the job once per batch, so every batch after the first restarts from the checkpoint.
Use it to check how a job handles real data before connecting it to a live source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offermart.functions.measures import line_value, total
from offermart.params import DEFAULTS, Params
from offermart.session import create_scratch_dir, temporary_folder
from offermart.sinks.table import StoredTable, TableSpec
from offermart.sources.schemas import ARRIVAL_TIME, SALE_DAY, SITE
from offermart.sources.warehouse import Warehouse
from offermart.streaming import bids, issues, optin, payments, winners
from offermart.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    read_source_stream,
)

DEFAULT_NUM_BATCHES = 3


def replay_sources(
    warehouse: Warehouse,
    sources: Sequence[str],
    spec: TableSpec,
    start_query: Callable[..., StreamingQuery],
    num_batches: int,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StoredTable:
    """Replay tables through `start_query(*streams, table, options=...)` and return the target table.

    All `sources` share the same time boundaries, chosen to split the first into similar-sized batches.
    """
    spark = warehouse.spark
    target_dir = create_scratch_dir(spark)
    with temporary_folder(spark) as landing_dir:
        for batch_filter in _build_batch_filters(warehouse[sources[0]], num_batches):
            for source in sources:
                warehouse[source].filter(batch_filter).write.mode("append").parquet(
                    f"{landing_dir}/{source}"
                )
            streams = (
                read_source_stream(spark, f"{landing_dir}/{source}", source)
                for source in sources
            )
            table = StoredTable(spark, target_dir, spec)
            start_query(*streams, table, options=options).awaitTermination()
    return StoredTable(spark, target_dir, spec)


def stream_site_totals(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    num_batches: int = DEFAULT_NUM_BATCHES,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Replay all bids and return the daily unit and value totals per site."""
    warehouse = Warehouse(spark, source_dir)
    start_query = partial(bids.start_site_totals, params=params)
    return replay_sources(
        warehouse, ["bids"], bids.SITE_TOTALS, start_query, num_batches, options
    ).read()


def stream_orders_mart(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    num_batches: int = DEFAULT_NUM_BATCHES,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Replay all bids and return the orders mart detail for every day."""
    warehouse = Warehouse(spark, source_dir)
    start_query = partial(bids.start_orders_detail, warehouse=warehouse, params=params)
    return replay_sources(
        warehouse, ["bids"], bids.ORDERS_DETAIL, start_query, num_batches, options
    ).read()


def stream_bids_dedup(
    spark: SparkSession,
    source_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Replay and deduplicate bids, then return row count, units and value per photo, day and site."""
    warehouse = Warehouse(spark, source_dir)
    table = replay_sources(
        warehouse,
        ["bids"],
        bids.DISTINCT_BIDS,
        bids.start_distinct_bids,
        num_batches,
        options,
    )
    return (
        table.read()
        .groupBy("photo_id", SALE_DAY, SITE)
        .agg(
            F.count("*").alias("row_count"),
            total("bid_quantity_ok").alias("si"),
            total(line_value("bid_base_current_price")).alias("gmv"),
        )
    )


def stream_order_payments(
    spark: SparkSession,
    source_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Replay orders and payments together and return the orders joined to their settled payments."""
    warehouse = Warehouse(spark, source_dir)
    sources = ["purchase_orders", "payments"]
    # The replay runs in time order, so there is no late data.
    start_query = partial(payments.start_order_payments, max_delay_days=0)
    return replay_sources(
        warehouse, sources, payments.ORDER_PAYMENTS, start_query, num_batches, options
    ).read()


def stream_winner_changes(
    spark: SparkSession,
    source_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Replay all status rows and return each product's current winner and change count."""
    warehouse = Warehouse(spark, source_dir)
    start_query = winners.start_winner_changes
    table = replay_sources(
        warehouse,
        ["product_status"],
        winners.WINNERS,
        start_query,
        num_batches,
        options,
    )
    return winners.read_winners(table)


def stream_optin_progress(
    spark: SparkSession,
    source_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Replay the full opt-in history and return each listing's catalog opt-in milestones."""
    warehouse = Warehouse(spark, source_dir)
    start_query = optin.start_optin_progress
    return replay_sources(
        warehouse,
        ["optin_history"],
        optin.OPTIN_PROGRESS,
        start_query,
        num_batches,
        options,
    ).read()


def stream_forced_issue_windows(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    num_batches: int = DEFAULT_NUM_BATCHES,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Replay all order issues and return issue counts for forced listings per seven-day window."""
    warehouse = Warehouse(spark, source_dir)
    start_query = partial(
        issues.start_forced_issue_windows, warehouse=warehouse, params=params
    )
    return replay_sources(
        warehouse,
        ["order_issues"],
        issues.ISSUE_WINDOWS,
        start_query,
        num_batches,
        options,
    ).read()


def _build_batch_filters(df: DataFrame, num_batches: int) -> list[Column]:
    """Return `num_batches` range filters covering all time, or fewer if `df` has few distinct times."""
    if ARRIVAL_TIME in df.columns:
        time_col, to_epoch, from_epoch = (
            F.col(ARRIVAL_TIME),
            F.unix_micros,
            F.timestamp_micros,
        )
    else:
        time_col, to_epoch, from_epoch = (
            F.col("tim_day"),
            F.unix_date,
            F.date_from_unix_date,
        )
    fractions = [n / num_batches for n in range(1, num_batches + 1)]
    (quantiles,) = df.agg(
        F.percentile_approx(to_epoch(time_col), fractions, 100)
    ).first()
    boundaries = [
        from_epoch(F.lit(quantile)) for quantile in sorted(set((quantiles or [])[:-1]))
    ]
    lower_filters = [F.lit(True), *(time_col >= boundary for boundary in boundaries)]
    upper_filters = [*(time_col < boundary for boundary in boundaries), F.lit(True)]
    filters = [
        lower & upper for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]
    # A table without arrival times may deliver its days out of order, so replay the oldest last.
    return filters if ARRIVAL_TIME in df.columns else filters[1:] + filters[:1]
