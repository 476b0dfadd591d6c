"""Catalog share of sales: a monthly rollup with subtotals and a rolling daily trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermart.functions.measures import (
    catalog_ready,
    in_catalog,
    line_value,
    ratio,
    sum_columns,
    total,
)
from offermart.operators.series import fill_missing_days
from offermart.params import DEFAULTS, Params
from offermart.sources.schemas import DOMAIN, SALE_DAY, SELLER, SITE
from offermart.sources.slices import filter_qualifying_sales
from offermart.sources.warehouse import Warehouse

TREND_DAYS = (7, 31)

_ROLLUP_COLUMNS = [SITE, "sale_month", DOMAIN]


def catalog_share_rollup(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Roll up GMV and exact seller counts since launch, overall and catalog-only, at four grains.

    `grain` is 'domain', 'month', 'site' or 'all'; rolled-up columns are null. Every grouping set
    includes the seller until the final aggregation, so even the grand total is distributed across
    all tasks.
    """
    sales = filter_qualifying_sales(
        Warehouse(spark, source_dir)["bids"], params, params.since_launch
    )
    line_amount = line_value("bid_current_price")
    month = F.trunc(SALE_DAY, "month").alias("sale_month")
    seller_sales = sales.groupBy(SELLER, SITE, month, DOMAIN).agg(
        total(line_amount).alias("gmv"),
        total(line_amount, in_catalog()).alias("gmv_bb"),
        F.count_if(in_catalog()).alias("lines_bb"),
    )
    grain = (
        F.when(F.grouping(SITE) == 1, "all")
        .when(F.grouping("sale_month") == 1, "site")
        .when(F.grouping(DOMAIN) == 1, "month")
        .otherwise("domain")
    )
    grouping_sets = [
        [SELLER, *_ROLLUP_COLUMNS[:depth]] for depth in range(len(_ROLLUP_COLUMNS) + 1)
    ]
    return (
        seller_sales.groupingSets(grouping_sets, SELLER, *_ROLLUP_COLUMNS)
        .agg(grain.alias("grain"), *sum_columns(["gmv", "gmv_bb", "lines_bb"]))
        .groupBy("grain", *_ROLLUP_COLUMNS)
        .agg(
            *sum_columns(["gmv", "gmv_bb"]),
            F.count("*").alias("sellers"),
            F.count_if(F.col("lines_bb") > 0).alias("sellers_bb"),
        )
        .withColumn("bb_share", ratio("gmv_bb", "gmv"))
    )


def catalog_share_rolling(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compute catalog GMV as a share of catalog-ready GMV per site, domain and day since launch.

    Shares use trailing windows of 7 and 31 calendar days. Days without sales are included.
    """
    date_range = params.since_launch
    series_key = [SITE, DOMAIN]
    bids = Warehouse(spark, source_dir)["bids"]
    sales = filter_qualifying_sales(bids, params, date_range).dropna(subset=[DOMAIN])
    line_amount = line_value("bid_current_price")
    daily_sales = sales.groupBy(*series_key, F.col(SALE_DAY).alias("tim_day")).agg(
        total(line_amount, in_catalog()).alias("gmv_bb"),
        total(line_amount, catalog_ready()).alias("gmv_optineable"),
    )
    cumulative_window = Window.partitionBy(*series_key).orderBy("tim_day")

    def rolling_share(window_days: int) -> Column:
        window = cumulative_window.rowsBetween(1 - window_days, Window.currentRow)
        return ratio(F.sum("gmv_bb").over(window), F.sum("gmv_optineable").over(window))

    return fill_missing_days(daily_sales, series_key, date_range).select(
        "*",
        *(
            rolling_share(window_days).alias(f"share_{window_days}")
            for window_days in TREND_DAYS
        ),
        F.sum("gmv_bb").over(cumulative_window).alias("gmv_bb_to_date"),
    )
