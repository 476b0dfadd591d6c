"""Counts of cancellations, cases and claims on forced-listing orders, in seven-day sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offermart.operators.bags import count_by
from offermart.operators.joins import skew_join
from offermart.operators.staging import stage
from offermart.params import Params
from offermart.plans import forced
from offermart.sinks.merges import merge_deltas
from offermart.sinks.table import CommitMetadata, StoredTable, TableSpec
from offermart.sources.schemas import ORDER, SITE
from offermart.sources.warehouse import Warehouse
from offermart.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    start_stream,
)

WINDOW_DAYS = 7

ISSUE_WINDOWS = TableSpec(
    "forced_issue_windows",
    {
        "window_start": "date",
        "window_end": "date",
        SITE: "string",
        "issue_kind": "string",
        "issue_count": "bigint",
    },
)

_WINDOW_KEY = ["window_start", "window_end", SITE, "issue_kind"]


def start_forced_issue_windows(
    issues: DataFrame,
    table: StoredTable,
    warehouse: Warehouse,
    params: Params,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Count each issue on a forced-listing order in the seven windows containing its open date.

    Each micro-batch is pre-aggregated by order before the join, and by day before being exploded
    into windows. Counts are stored in the table, so every window can still accept late issues.
    """
    forced_orders_df = warehouse.shared(
        f"forced_orders for {params}",
        lambda: stage(_get_forced_orders(warehouse, params)),
    )
    window_starts = F.sequence(F.date_sub("opened_dt", WINDOW_DAYS - 1), "opened_dt")

    def write_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        windows_df = (
            count_by(batch_df, ORDER, SITE, "issue_kind", "opened_dt")
            .join(forced_orders_df, [ORDER, SITE])
            .groupBy(SITE, "issue_kind", "opened_dt")
            .agg(F.sum("copies").alias("issue_count"))
            .withColumn("window_start", F.explode(window_starts))
            .withColumn("window_end", F.date_add("window_start", WINDOW_DAYS - 1))
        )
        merge_deltas(table, windows_df.drop("opened_dt"), _WINDOW_KEY, metadata)

    return start_stream(
        issues.select(ORDER, SITE, "issue_kind", "opened_dt"),
        table,
        write_batch,
        options,
    )


def _get_forced_orders(warehouse: Warehouse, params: Params) -> DataFrame:
    listings_df = forced.forced_listings(warehouse, params).selectExpr(
        SITE, "ite_item_id AS sold_item"
    )
    sales_df = forced.tracked_sales(warehouse, params).select(SITE, "sold_item", ORDER)
    return (
        skew_join(sales_df, listings_df, [SITE, "sold_item"], "left_semi")
        .select(ORDER, SITE)
        .distinct()
    )
