"""Streaming join of orders and settled payments that handles out-of-order and arbitrarily late rows.

Spark's stream-stream join drops rows behind the watermark and sends all of an order's rows to one
task. This job instead buffers rows in a state table partitioned by arrival week. Each micro-batch
reads only the partitions within its join window, and its joins salt that batch's hot keys.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offermart.functions.dates import MICROS_PER_DAY, utc_date
from offermart.operators.bags import union_all
from offermart.operators.joins import filter_by_keys, skew_join
from offermart.operators.staging import staged
from offermart.sinks.compaction import compact_recent_writes
from offermart.sinks.table import CommitMetadata, StoredTable, TableSpec
from offermart.sources.schemas import ARRIVAL_TIME, ORDER, SITE
from offermart.sources.slices import is_settled
from offermart.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    LAST_BATCH_KEY,
    StreamOptions,
    start_stream,
)

JOIN_WINDOW_DAYS = 90

_ORDER_COLUMNS = {SITE: "string", "odr_created_dt": "date", "odr_status_id": "string"}
_PAYMENT_COLUMNS = {"pay_status_id": "string", "pay_move_date": "date"}

ORDER_PAYMENTS = TableSpec(
    "order_payments",
    {
        "odr_order_id": "bigint",
        **_ORDER_COLUMNS,
        "pay_status_id": "string",
        "days_to_pay": "int",
        "paired_at": "timestamp",
    },
)
JOIN_STATE = TableSpec(
    "order_payments_waiting",
    {
        ORDER: "bigint",
        ARRIVAL_TIME: "timestamp",
        "is_order": "boolean",
        **_ORDER_COLUMNS,
        **_PAYMENT_COLUMNS,
        "batch": "bigint",
        "arrival_week": "date",
    },
    partition_by=("arrival_week",),
)

_LATEST_ARRIVAL_KEY = "newest_arrival_day"
_COMPLETE_FROM_KEY = "complete_from_day"


def start_order_payments(
    orders: DataFrame,
    payments: DataFrame,
    table: StoredTable,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    *,
    max_delay_days: int | None = None,
) -> StreamingQuery:
    """Append a row per settled payment whose order arrived up to 90 days before or after it.

    Args:
        max_delay_days: Maximum number of days a row's arrival day may lag the latest one seen.
            State partitions that no row within this bound can match are evicted, and a row that
            needs one fails the stream. If unset, old partitions stay on disk, unread unless needed.
    """
    orders_df = orders.selectExpr(
        f"odr_order_id AS {ORDER}", ARRIVAL_TIME, "true AS is_order", *_ORDER_COLUMNS
    )
    settled_df = payments.filter(is_settled()).selectExpr(
        ORDER, ARRIVAL_TIME, "false AS is_order", *_PAYMENT_COLUMNS
    )
    events_df = union_all([orders_df, settled_df]).dropna(subset=[ORDER, ARRIVAL_TIME])
    state_table = table.sibling(JOIN_STATE)

    def write_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        batch_id = metadata[LAST_BATCH_KEY]
        (arrival_days,) = batch_df.agg(F.collect_set(utc_date(ARRIVAL_TIME))).first()
        if arrival_days and batch_id > state_table.marks.get(LAST_BATCH_KEY, -1):
            tagged_df = batch_df.withColumn("batch", F.lit(batch_id).cast("long"))
            _update_join_state(
                state_table, tagged_df, arrival_days, metadata, max_delay_days
            )

        def overlaps_join_window(week: date) -> bool:
            return any(
                -JOIN_WINDOW_DAYS <= (day - week).days <= JOIN_WINDOW_DAYS + 6
                for day in arrival_days
            )

        with (
            staged(batch_df.select(ORDER).distinct()) as order_ids_df,
            staged(
                filter_by_keys(state_table.read(overlaps_join_window), order_ids_df)
            ) as candidates_df,
        ):
            table.append(_get_new_matches(candidates_df, batch_id), metadata)

    stream_df = events_df.withColumn(
        "arrival_week", F.trunc(utc_date(ARRIVAL_TIME), "week")
    )
    return start_stream(stream_df, table, write_batch, options)


def _update_join_state(
    state_table: StoredTable,
    batch_df: DataFrame,
    arrival_days: list[date],
    metadata: CommitMetadata,
    max_delay_days: int | None,
) -> None:
    """Append a micro-batch covering `arrival_days` to the join state and evict expired partitions."""
    join_window = timedelta(JOIN_WINDOW_DAYS)
    latest_day = date.fromisoformat(
        state_table.marks.get(_LATEST_ARRIVAL_KEY, min(arrival_days).isoformat())
    )
    complete_from = date.fromisoformat(
        state_table.marks.get(_COMPLETE_FROM_KEY, date.min.isoformat())
    )
    if min(arrival_days) - join_window < complete_from:
        raise ValueError(
            f"A row of {min(arrival_days)} is too late: its partners may have been let go"
        )
    if max_delay_days is not None:
        complete_from = max(
            complete_from,
            min(latest_day - timedelta(max_delay_days), *arrival_days) - join_window,
        )
    progress = {
        _LATEST_ARRIVAL_KEY: max(latest_day, *arrival_days).isoformat(),
        _COMPLETE_FROM_KEY: complete_from.isoformat(),
    }
    state_table.replace(
        batch_df, lambda week: (complete_from - week).days > 6, {**metadata, **progress}
    )
    compact_recent_writes(state_table)


def _get_new_matches(df: DataFrame, batch_id: int) -> DataFrame:
    """Return the order-payment matches in `df` whose later side was delivered in batch `batch_id`."""
    orders_df = df.filter("is_order").selectExpr(
        ORDER,
        *_ORDER_COLUMNS,
        f"{ARRIVAL_TIME} AS order_arrival",
        "batch AS order_batch",
    )
    payments_df = df.filter("NOT is_order").select(
        ORDER, *_PAYMENT_COLUMNS, ARRIVAL_TIME, "batch"
    )
    arrival_gap_micros = F.abs(
        F.unix_micros(ARRIVAL_TIME) - F.unix_micros("order_arrival")
    )
    return (
        skew_join(payments_df, orders_df, [ORDER], "inner")
        .filter(F.greatest("batch", "order_batch") == batch_id)
        .filter(arrival_gap_micros <= JOIN_WINDOW_DAYS * MICROS_PER_DAY)
        .select(
            F.col(ORDER).alias("odr_order_id"),
            *_ORDER_COLUMNS,
            "pay_status_id",
            F.datediff("pay_move_date", "odr_created_dt").alias("days_to_pay"),
            F.greatest("order_arrival", ARRIVAL_TIME).alias("paired_at"),
        )
    )
