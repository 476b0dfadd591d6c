"""Referential integrity checks for order, seller, listing and product ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.measures import total
from offermart.operators.bags import union_all, count_by
from offermart.operators.joins import filter_by_keys
from offermart.operators.staging import stage
from offermart.params import DEFAULTS, Params
from offermart.session import create_scratch_dir
from offermart.sinks.table import StoredTable, TableSpec
from offermart.sources.schemas import ORDER, SELLER, SITE
from offermart.sources.slices import filter_current_snapshot
from offermart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ForeignKeyCheck:
    """A check that `column` in `table` references an existing id in the `target` table."""

    name: str
    table: str
    column: str
    target: str


FOREIGN_KEY_CHECKS = (
    ForeignKeyCheck("bid_order", "bids", ORDER, "purchase_orders"),
    ForeignKeyCheck("payment_order", "payments", ORDER, "purchase_orders"),
    ForeignKeyCheck("issue_order", "order_issues", ORDER, "purchase_orders"),
    ForeignKeyCheck("bid_seller", "bids", SELLER, "sellers"),
    ForeignKeyCheck("bid_listing", "bids", "ite_item_id", "listings"),
    ForeignKeyCheck("bid_product", "bids", "ctlg_prod_id", "catalog_products"),
    ForeignKeyCheck(
        "optin_product", "optin_history", "ctlg_prod_id", "catalog_products"
    ),
    ForeignKeyCheck(
        "status_product", "product_status", "prd_product_id", "catalog_products"
    ),
)

ORPHAN_ROWS = TableSpec(
    "orphan_rows",
    {"check_name": "string", "table_name": "string", "id": "bigint", "row": "string"},
)

_ID_COLUMNS = {
    "purchase_orders": "odr_order_id",
    "sellers": "cus_cust_id",
    "listings": "ite_item_id",
    "catalog_products": "prd_product_id",
}
_SITE_SCOPED_TABLES = {"listings", "catalog_products"}
_TIMESTAMP_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
}
_REFERENCE_KEY = ["target", "target_site", "id"]


def source_reference_audit(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Count total, null-key and orphan rows for each foreign key check.

    Full orphan rows are written as JSON, with their check name, to the `orphan_rows` table in
    `target_dir`. Ids are aggregated before the lookup, and the wide rows are then fetched only
    for the few unmatched ids, in one scan per table.
    """
    warehouse = Warehouse(spark, source_dir)
    warehouse.check(
        sorted({check.table for check in FOREIGN_KEY_CHECKS} | set(_ID_COLUMNS))
    )
    invalid_keys = stage(_count_invalid_references(warehouse, params))
    report = StoredTable(spark, target_dir or create_scratch_dir(spark), ORPHAN_ROWS)
    checks_by_table = _checks_by_table().items()
    report.replace(
        union_all(
            _find_orphan_rows(warehouse[table], checks, invalid_keys)
            for table, checks in checks_by_table
        )
    )

    is_null = F.col("id").isNull()
    failure_counts = invalid_keys.groupBy("check_name").agg(
        total("copies", is_null).alias("null_rows"),
        total("copies", ~is_null).alias("orphan_rows"),
        F.count("id").alias("orphan_keys"),
    )
    source_counts = union_all(
        warehouse[table]
        .agg(F.count("*").alias("row_count"))
        .select(
            F.explode(F.lit([check.name for check in checks])).alias("check_name"),
            "row_count",
        )
        for table, checks in _checks_by_table().items()
    )
    return source_counts.join(failure_counts, "check_name", "left").fillna(0)


def _count_invalid_references(warehouse: Warehouse, params: Params) -> DataFrame:
    """Return the row count of each null or unmatched foreign key, per check."""

    def read_target_keys(target: str) -> DataFrame:
        df = warehouse[target]
        if target == "listings":
            df = filter_current_snapshot(df, params)
        return df.select(*_reference_columns(target, _ID_COLUMNS[target]))

    references = union_all(
        _explode_references(warehouse[table], checks)
        for table, checks in _checks_by_table().items()
    )
    target_keys = union_all(map(read_target_keys, _ID_COLUMNS)).distinct()
    return count_by(references, "check_name", *_REFERENCE_KEY).join(
        target_keys, _REFERENCE_KEY, "left_anti"
    )


def _explode_references(
    df: DataFrame, checks: list[ForeignKeyCheck], *extra_columns: Column
) -> DataFrame:
    """Explode each row into one row per check, with the referenced key and `extra_columns`."""
    structs = (
        F.struct(
            F.lit(check.name).alias("check_name"),
            *_reference_columns(check.target, check.column),
        )
        for check in checks
    )
    return df.select(F.inline(F.array(*structs)), *extra_columns)


def _find_orphan_rows(
    df: DataFrame, checks: list[ForeignKeyCheck], invalid_keys: DataFrame
) -> DataFrame:
    table_invalid_keys = invalid_keys.filter(
        F.col("check_name").isin([check.name for check in checks])
    )
    references = _explode_references(df, checks, F.struct(*df.columns).alias("row"))
    return filter_by_keys(
        references, table_invalid_keys.select("check_name", "target_site", "id")
    ).select(
        "check_name",
        F.lit(checks[0].table).alias("table_name"),
        "id",
        F.to_json("row", _TIMESTAMP_JSON_OPTIONS).alias("row"),
    )


def _reference_columns(target: str, column: str) -> list[Column]:
    site = F.col(SITE) if target in _SITE_SCOPED_TABLES else F.lit("")
    return [
        F.lit(target).alias("target"),
        site.alias("target_site"),
        F.col(column).alias("id"),
    ]


def _checks_by_table() -> dict[str, list[ForeignKeyCheck]]:
    checks_by_table: dict[str, list[ForeignKeyCheck]] = {}
    for check in FOREIGN_KEY_CHECKS:
        checks_by_table.setdefault(check.table, []).append(check)
    return checks_by_table
