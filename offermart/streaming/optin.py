"""Opt-in milestones (eligible, ready, competing) per listing, from the daily opt-in stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offermart.functions.measures import is_set
from offermart.sinks.merges import upsert
from offermart.sinks.table import StoredTable, TableSpec
from offermart.sources.schemas import LISTING_KEY, SITE
from offermart.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    start_stream,
)

OPTIN_PROGRESS = TableSpec(
    "optin_progress",
    {
        SITE: "string",
        "ite_item_id": "bigint",
        "first_seen": "date",
        "last_seen": "date",
        "first_eligible": "date",
        "first_ready": "date",
        "first_competing": "date",
        "days_to_compete": "int",
        "competing_now": "boolean",
    },
    key=tuple(LISTING_KEY),
)


def start_optin_progress(
    history: DataFrame,
    table: StoredTable,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Maintain the opt-in milestones of each listing.

    The state is six dates per listing, each a min or max aggregate, so out-of-order and duplicate
    rows don't affect the result.
    """
    first_ready = F.min(_day_if_flag_set("ite_var_opt_ready_for_optin"))
    competing_day = _day_if_flag_set("ite_var_opt_competing")
    progress_df = history.groupBy(*LISTING_KEY).agg(
        F.min("tim_day").alias("first_seen"),
        F.max("tim_day").alias("last_seen"),
        F.min(_day_if_flag_set("ite_opt_elegible")).alias("first_eligible"),
        first_ready.alias("first_ready"),
        F.min(competing_day).alias("first_competing"),
        F.datediff(F.min(competing_day), first_ready).alias("days_to_compete"),
        F.max(competing_day).eqNullSafe(F.max("tim_day")).alias("competing_now"),
    )
    return start_stream(progress_df, table, partial(upsert, table), options, "update")


def _day_if_flag_set(flag: str) -> Column:
    return F.when(is_set(flag), F.col("tim_day"))
