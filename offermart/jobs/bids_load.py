"""Incremental loads and reads of the bids fact table, partitioned by snapshot and sale date."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermart.functions.dates import utc_date, utc_midnight, within
from offermart.functions.measures import line_value, total
from offermart.params import DayRange, Params
from offermart.sinks.merges import get_affected_partition_filter
from offermart.sinks.table import StoredTable, TableSpec
from offermart.sources.schemas import ARRIVAL_TIME, SALE_DAY, SITE, SOURCE_SCHEMAS

LANDED_BIDS = TableSpec(
    "bids", SOURCE_SCHEMAS["bids"], partition_by=("photo_id", SALE_DAY)
)

_SOURCE_ARRIVALS_KEY = "offered_by_arrival_day"


def load_bids(
    table: StoredTable, bids: DataFrame, arrived_before: datetime | None = None
) -> None:
    """Append the bids missing from the table, limited to arrivals before `arrived_before` if given.

    `bids` may be the full source or any subset, however old. Duplicate rows are kept up to the
    highest count seen in a single batch. A row count and checksum per arrival date are committed
    with the data, so only changed dates are compared row by row and the load is idempotent.
    Late-arriving rows are appended as new files in their sale date partitions.
    """
    if arrived_before is not None:
        bids = bids.filter(F.col(ARRIVAL_TIME) < arrived_before)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*bids.columns, *(F.isnull(name) for name in bids.columns))
    checksum = F.concat_ws(" ", F.count("*"), F.sum(row_hash.cast("decimal(20,0)")))
    source_checksums = dict(
        bids.groupBy(utc_date(ARRIVAL_TIME).cast("string")).agg(checksum).collect()
    )
    stored_checksums = table.marks.get(_SOURCE_ARRIVALS_KEY, {})
    changed_days = [
        day
        for day in source_checksums
        if source_checksums[day] != stored_checksums.get(day)
    ]
    if not changed_days:
        return
    new_rows = bids.filter(
        _arrived_on([day for day in changed_days if day not in stored_checksums])
    )
    if reloaded_days := [day for day in changed_days if day in stored_checksums]:
        incoming = bids.filter(_arrived_on(reloaded_days))
        existing = table.read(get_affected_partition_filter(table, incoming)).filter(
            _arrived_on(reloaded_days)
        )
        new_rows = new_rows.unionByName(
            incoming.exceptAll(existing.select(*bids.columns))
        )
    table.append(new_rows, {_SOURCE_ARRIVALS_KEY: stored_checksums | source_checksums})


def read_bids(
    table: StoredTable, snapshot_id: str | None = None, days: DayRange | None = None
) -> DataFrame:
    """Read the loaded bids, pruning partitions by snapshot and date range if given."""

    def partition_filter(partition_snapshot_id: str, day: date) -> bool:
        return snapshot_id in (None, partition_snapshot_id) and (
            days is None or day in days
        )

    return table.read(partition_filter)


def slice_totals(bids: DataFrame, params: Params) -> DataFrame:
    """Aggregate row count, units and GMV by snapshot, site and mart date range in a single scan."""
    slices = {
        "day": params.last_days(1),
        "last_31": params.last_days(31),
        "last_90": params.last_days(90),
        "since_launch": params.since_launch,
    }
    labels = (F.when(within(SALE_DAY, days), name) for name, days in slices.items())
    daily_totals = bids.groupBy("photo_id", SITE, SALE_DAY).agg(
        F.count("*").alias("row_count"),
        F.sum("bid_quantity_ok").alias("si"),
        F.sum(line_value("bid_base_current_price")).alias("gmv"),
    )
    return (
        daily_totals.withColumn(
            "slice_name", F.explode(F.array_compact(F.array(F.lit("all"), *labels)))
        )
        .groupBy("slice_name", "photo_id", SITE)
        .agg(*(total(name).alias(name) for name in ("row_count", "si", "gmv")))
    )


def _arrived_on(days: list[str]) -> Column:
    """Check whether a row arrived on one of `days`, with a range filter for predicate pushdown."""
    if not days:
        return F.lit(False)
    dates = [date.fromisoformat(day) for day in days]
    in_range = F.col(ARRIVAL_TIME).between(
        utc_midnight(min(dates)), utc_midnight(max(dates) + timedelta(1))
    )
    return in_range & utc_date(ARRIVAL_TIME).isin(dates)
