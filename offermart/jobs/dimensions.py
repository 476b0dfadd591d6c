"""Merge jobs that keep the product status and listing dimension tables up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermart.operators.joins import filter_by_keys
from offermart.operators.ranking import top_n_per_group
from offermart.operators.staging import staged
from offermart.sinks.merges import upsert
from offermart.sinks.table import StoredTable, TableSpec
from offermart.sources.schemas import (
    ARRIVAL_TIME,
    DOMAIN,
    LISTING_KEY,
    PRICE_TYPE,
    PRODUCT_KEY,
    SITE,
    SOURCE_SCHEMAS,
)

CURRENT_STATUS = TableSpec(
    "current_product_status", SOURCE_SCHEMAS["product_status"], key=tuple(PRODUCT_KEY)
)
LISTING_PHOTO = TableSpec("listing_photo", SOURCE_SCHEMAS["listings"])
LISTING_CHANGES = TableSpec(
    "listing_changes",
    {
        SITE: "string",
        "ite_item_id": "bigint",
        "change_kind": "string",
        "changed_columns": "string",
        "old_price": PRICE_TYPE,
        "new_price": PRICE_TYPE,
        "from_version": "string",
    },
    partition_by=("from_version",),
)

# Rank by latest arrival time. The other columns break ties, so batch order never affects the result.
_STATUS_ORDER_COLUMNS = [
    ARRIVAL_TIME,
    "ite_item_id_winner",
    "ite_price_winner",
    "status",
    DOMAIN,
]


def get_latest_status(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest status row per product and any additional `group_cols`."""
    order_by = [F.desc(name) for name in _STATUS_ORDER_COLUMNS]
    return top_n_per_group(df, [*PRODUCT_KEY, *group_cols], order_by, 1).drop("place")


def merge_product_status(table: StoredTable, batch: DataFrame) -> None:
    """Upsert the latest status per product from `batch`, writing only new or changed rows.

    An older row never replaces a newer one, so late or replayed batches are safe.
    """
    with staged(get_latest_status(batch)) as incoming:
        existing = filter_by_keys(table.read(), incoming.select(*PRODUCT_KEY))
        upsert(
            table, get_latest_status(existing.unionByName(incoming)).subtract(existing)
        )


def get_listing_snapshot(listings: DataFrame, snapshot_id: str) -> DataFrame:
    """Return a snapshot's deduplicated listings. A listing's rows are identical within a snapshot."""
    return listings.filter(F.col("photo_id") == snapshot_id).dropDuplicates(LISTING_KEY)


def merge_listing_snapshot(
    table: StoredTable, listings: DataFrame, snapshot_id: str
) -> DataFrame:
    """Merge a snapshot into the stored listings, log the changes and return the new log entries.

    The change log is written first, partitioned by the table version it was compared against. If
    the merge fails before the table is updated, a retry overwrites that partition, so no entries
    are duplicated.
    """
    change_log = table.sibling(LISTING_CHANGES)
    version = f"{table.version:010d}"
    with staged(
        _diff_listings(table.read(), get_listing_snapshot(listings, snapshot_id))
    ) as changes:
        entries = changes.drop("new").withColumn("from_version", F.lit(version))
        change_log.replace(entries, lambda from_version: from_version == version)
        unchanged = table.read().join(changes, LISTING_KEY, "left_anti")
        upserts = changes.filter(F.col("change_kind") != "deleted").select("new.*")
        table.replace(
            unchanged.withColumn("photo_id", F.lit(snapshot_id)).unionByName(upserts)
        )
    return change_log.read(lambda from_version: from_version == version).drop(
        "from_version"
    )


def _diff_listings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return a change record for each listing that differs, with its incoming row in `new`."""
    compare_cols = sorted(set(existing.columns) - {*LISTING_KEY, "photo_id"})
    changed_cols = (
        F.expr(f"IF(old.{name} <=> new.{name}, NULL, '{name}')")
        for name in compare_cols
    )
    old, new = F.col("old"), F.col("new")
    joined = existing.select(*LISTING_KEY, F.struct("*").alias("old")).join(
        incoming.select(*LISTING_KEY, F.struct("*").alias("new")), LISTING_KEY, "full"
    )
    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    entries = joined.select(
        *LISTING_KEY,
        change_kind.alias("change_kind"),
        F.when(change_kind == "updated", F.concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        old["ite_current_price"].alias("old_price"),
        new["ite_current_price"].alias("new_price"),
        new,
    )
    return entries.filter(~F.col("changed_columns").eqNullSafe(""))
