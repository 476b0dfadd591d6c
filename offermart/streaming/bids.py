"""Tables maintained from the bids stream. Late-arriving bids are never dropped, however old."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offermart.functions.dates import utc_date
from offermart.functions.measures import in_catalog, line_value, total
from offermart.jobs.targets import ORDERS_MART
from offermart.operators.joins import null_safe_anti_join
from offermart.params import Params
from offermart.plans import orders
from offermart.sinks.merges import merge_deltas, upsert
from offermart.sinks.table import CommitMetadata, StoredTable, TableSpec
from offermart.sources.schemas import (
    ARRIVAL_TIME,
    MONEY_TYPE,
    SALE_DAY,
    SITE,
    SOURCE_SCHEMAS,
)
from offermart.sources.slices import filter_qualifying_sales
from offermart.sources.warehouse import Warehouse
from offermart.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    start_stream,
)

SITE_TOTALS = TableSpec(
    "live_site_totals",
    {
        SALE_DAY: "date",
        SITE: "string",
        "line_count": "bigint",
        "si_ts": "bigint",
        "gmv_ts": MONEY_TYPE,
        "gmv_bb": MONEY_TYPE,
    },
    key=(SALE_DAY, SITE),
)
ORDERS_DETAIL = TableSpec(
    "live_orders_detail", ORDERS_MART.columns, partition_by=(SALE_DAY,)
)
DISTINCT_BIDS = TableSpec(
    "distinct_bids",
    {**SOURCE_SCHEMAS["bids"], "arrival_day": "date"},
    partition_by=("arrival_day",),
)


def start_site_totals(
    bids: DataFrame,
    table: StoredTable,
    params: Params,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Maintain line count, units and GMV per day and site. The state holds one row per group."""
    line_gmv = line_value("bid_current_price")
    totals_df = (
        filter_qualifying_sales(bids, params)
        .groupBy(*SITE_TOTALS.key)
        .agg(
            F.count("*").alias("line_count"),
            total("bid_quantity_ok").alias("si_ts"),
            total(line_gmv).alias("gmv_ts"),
            total(line_gmv, in_catalog()).alias("gmv_bb"),
        )
    )
    return start_stream(totals_df, table, partial(upsert, table), options, "update")


def start_orders_detail(
    bids: DataFrame,
    table: StoredTable,
    warehouse: Warehouse,
    params: Params,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Maintain the orders mart detail, enriched with domains, sellers and apps from `warehouse`.

    Each micro-batch runs through the nightly job's plan and is merged into the affected partitions.
    """

    def write_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        merge_deltas(
            table, orders.detail_rows(warehouse, params, batch_df), orders.KEY, metadata
        )

    return start_stream(bids, table, write_batch, options)


def start_distinct_bids(
    bids: DataFrame, table: StoredTable, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> StreamingQuery:
    """Deduplicate bids into `table`, however late the duplicates are delivered.

    Duplicates share an arrival time, so each micro-batch is anti-joined only against stored rows in
    its own partitions and arrival time range. Using the target table avoids unbounded stream state.
    """

    def write_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        arrival_micros = F.unix_micros(ARRIVAL_TIME)
        bounds_df = batch_df.agg(
            F.collect_set("arrival_day"), F.min(arrival_micros), F.max(arrival_micros)
        )
        arrival_days, earliest, latest = bounds_df.first()
        existing_df = table.read(lambda day: day in arrival_days).filter(
            F.col(ARRIVAL_TIME).between(
                *(F.timestamp_micros(F.lit(bound)) for bound in (earliest, latest))
            )
        )
        table.append(
            null_safe_anti_join(batch_df.distinct(), existing_df, batch_df.columns),
            metadata,
        )

    return start_stream(
        bids.withColumn("arrival_day", utc_date(ARRIVAL_TIME)),
        table,
        write_batch,
        options,
    )
