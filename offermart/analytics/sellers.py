"""Seller reports: sales concentration per product and catalog adoption cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermart.functions.measures import in_catalog, line_value, or_zero, ratio
from offermart.params import DEFAULTS, Params
from offermart.sources.schemas import SALE_DAY, SELLER, SITE
from offermart.sources.slices import filter_qualifying_sales
from offermart.sources.warehouse import Warehouse

CONCENTRATION_DAYS = 90


def seller_concentration(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return each product's top seller and Herfindahl index (HHI) over 90 days of catalog sales.

    HHI is the sum of squared seller shares. Computing it as sum(x^2) / sum(x)^2 over seller GMV
    avoids a second pass over a product's sellers once their total is known.
    """
    date_range = params.last_days(CONCENTRATION_DAYS)
    product_key = [SITE, "ctlg_prod_id"]
    sales = filter_qualifying_sales(
        Warehouse(spark, source_dir)["bids"], params, date_range
    )
    seller_gmv = F.col("own")
    top_seller = F.min(F.struct((-seller_gmv).alias("rank"), SELLER))
    return (
        sales.filter(
            (F.col("ite_catalog_listing") == 1) & F.col("ctlg_prod_id").isNotNull()
        )
        .groupBy(*product_key, SELLER)
        .agg(F.sum(line_value("bid_base_current_price")).alias("own"))
        .filter(seller_gmv > 0)
        .groupBy(*product_key)
        .agg(
            F.count("*").alias("sellers"),
            F.sum(seller_gmv).alias("gmv"),
            top_seller[SELLER].alias("top_seller"),
            ratio(F.max(seller_gmv), F.sum(seller_gmv)).alias("top_share"),
            ratio(F.sum(seller_gmv**2), F.sum(seller_gmv) ** 2).alias("hhi"),
        )
    )


def seller_adoption_cohorts(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compute monthly retention for seller cohorts, by site and month of first catalog sale.

    For each month up to the current one, counts the cohort's sellers with any sale and those with
    a catalog sale.
    """
    sales = filter_qualifying_sales(
        Warehouse(spark, source_dir)["bids"], params, params.since_launch
    )
    cohort_key = [SITE, "cohort_month"]
    first_catalog_month = F.min(F.when(F.col("in_catalog"), F.col("month")))
    seller_counts = F.struct(
        F.count("*").alias("selling"), F.count_if("in_catalog").alias("bb")
    )
    activity = (
        sales.groupBy(SITE, SELLER, F.trunc(SALE_DAY, "month").alias("month"))
        .agg(F.bool_or(in_catalog()).alias("in_catalog"))
        .withColumn(
            "cohort_month", first_catalog_month.over(Window.partitionBy(SITE, SELLER))
        )
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy(
            *cohort_key, _months_since_cohort(F.col("month")).alias("months_since")
        )
        .agg(seller_counts.alias("sellers"))
    )
    counts_by_month = F.map_from_entries(
        F.collect_list(F.struct("months_since", "sellers"))
    )
    month_offsets = F.sequence(
        F.lit(0), _months_since_cohort(F.lit(params.month_to_date.first))
    )
    month_counts = F.try_element_at("by_month", "months_since")
    return (
        activity.groupBy(*cohort_key)
        .agg(
            counts_by_month.alias("by_month"), F.max("sellers.bb").alias("cohort_size")
        )
        .withColumn("months_since", F.explode(month_offsets))
        .select(
            *cohort_key,
            "months_since",
            "cohort_size",
            or_zero(month_counts["selling"]).alias("sellers_selling"),
            or_zero(month_counts["bb"]).alias("sellers_bb"),
        )
        .withColumn("retention", ratio("sellers_bb", "cohort_size"))
    )


def _months_since_cohort(month: Column) -> Column:
    return F.months_between(month, "cohort_month").cast("int")
