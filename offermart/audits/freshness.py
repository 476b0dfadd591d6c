"""Source freshness checks. A nightly run before yesterday is loaded overwrites it with no data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.measures import total
from offermart.operators.bags import union_all, count_by
from offermart.params import DEFAULTS, Params
from offermart.sources.schemas import SALE_DAY, SITE, SOURCE_SCHEMAS
from offermart.sources.slices import filter_current_snapshot
from offermart.sources.warehouse import Warehouse

# Tables loaded daily, mapped to their date column.
DAILY_TABLES = {
    "bids": SALE_DAY,
    "purchase_orders": "odr_created_dt",
    "payments": "pay_move_date",
    "order_issues": "opened_dt",
    "listings": "ite_auction_start",
    "live_listings": "tim_day",
    "optin_history": "tim_day",
}
BASELINE_WEEKS = 4
LOW_VOLUME_RATIO = 0.5


class StaleSourcesError(ValueError):
    """Raised when a source table needed by the nightly run has no rows for yesterday."""


def source_freshness(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compare yesterday's row count with a baseline for each daily table and site.

    The baseline, `usual_rows`, is the mean for the same weekday over the previous four weeks. The
    verdict is 'missing' for no rows, 'thin' for under half the baseline, and 'loaded' otherwise.
    Rolled-out sites are always listed, even without recent data; other sites appear only if they
    have rows. Payments have no site column.
    """
    return _compute_freshness(Warehouse(spark, source_dir), params)


def require_fresh(warehouse: Warehouse, params: Params) -> None:
    """Raise `StaleSourcesError` if a daily table has no rows for yesterday on a rolled-out site."""
    is_required = F.col(SITE).isNull() | F.col(SITE).isin(*params.sites)
    missing = _compute_freshness(warehouse, params).filter(
        is_required & (F.col("verdict") == "missing")
    )
    if stale_sources := missing.select(F.concat_ws(" ", "table_name", SITE)).collect():
        source_names = ", ".join(sorted(source for (source,) in stale_sources))
        raise StaleSourcesError(f"{params.yesterday} is missing from {source_names}")


def _compute_freshness(warehouse: Warehouse, params: Params) -> DataFrame:
    warehouse.check(DAILY_TABLES)
    dates = [
        params.yesterday - timedelta(weeks=weeks) for weeks in range(BASELINE_WEEKS + 1)
    ]

    def read_site_dates(table: str, date_column: str) -> DataFrame:
        df = warehouse[table].filter(F.col(date_column).isin(dates))
        if "photo_id" in df.columns:
            df = filter_current_snapshot(df, params)
        site_expr = SITE if SITE in df.columns else f"CAST(NULL AS string) AS {SITE}"
        return df.selectExpr(
            f"'{table}' AS table_name", site_expr, f"{date_column} AS day"
        )

    site_dates = union_all(
        read_site_dates(table, date_column)
        for table, date_column in DAILY_TABLES.items()
    )
    table_site_pairs = (
        F.struct(
            F.lit(table).alias("table_name"), F.lit(site).cast("string").alias(SITE)
        )
        for table in DAILY_TABLES
        for site in (params.sites if SITE in SOURCE_SCHEMAS[table] else [None])
    )
    expected = warehouse.spark.range(1).select(F.inline(F.array(*table_site_pairs)))
    is_yesterday = F.col("day") == params.yesterday
    row_count = F.col("row_count")
    verdict = (
        F.when(row_count == 0, "missing")
        .when(row_count < LOW_VOLUME_RATIO * F.col("usual_rows"), "thin")
        .otherwise("loaded")
    )
    return (
        union_all([count_by(site_dates, "table_name", SITE, "day"), expected])
        .groupBy("table_name", SITE)
        .agg(
            total("copies", is_yesterday).alias("row_count"),
            (total("copies", ~is_yesterday) / BASELINE_WEEKS).alias("usual_rows"),
        )
        .withColumn("verdict", verdict)
    )
