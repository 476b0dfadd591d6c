"""Advisor reports: portfolio periods, sales attribution, scorecards and opt-in opportunities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermart.functions.measures import in_catalog, line_value, or_zero, ratio, total
from offermart.operators.joins import skew_join
from offermart.operators.periods import merge_periods
from offermart.operators.ranking import rank_by_share, top_n_per_group
from offermart.operators.staging import stage
from offermart.params import DEFAULTS, Params
from offermart.plans.advisors import current_portfolio, managed_targets, optin_yesterday
from offermart.plans.products import SALES_DAYS
from offermart.sources.schemas import LISTING_KEY, SALE_DAY, SELLER, SITE
from offermart.sources.slices import (
    with_seller_key,
    filter_qualifying_sales,
    is_optin_candidate,
)
from offermart.sources.warehouse import Warehouse

_ADVISOR_KEY = [SITE, "asesor_id"]


def portfolio_periods_merged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the contiguous periods in which each seller's store is managed by any advisor.

    Overlapping and adjacent periods are merged, so a date matches at most one row per store.
    """
    store_key = [SELLER, "ite_official_store_id"]
    periods = Warehouse(spark, source_dir)["seller_portfolio"].dropna(subset=store_key)
    return merge_periods(periods, store_key, first="fecha_desde", last="fecha_hasta")


def advisor_sales_credit(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compute monthly sales attributed to each advisor.

    Each sale is split equally among the seller's advisors on the sale date. Sales with no advisor
    are attributed to a null advisor. Before the join, bids are aggregated per seller and day and
    each advisor's periods are merged, so even the largest seller has at most one sales row per day.
    """
    warehouse = Warehouse(spark, source_dir)
    seller_key = [SELLER, SITE]
    line_amount = line_value("bid_current_price")
    daily_sales = (
        filter_qualifying_sales(warehouse["bids"], params, params.since_launch)
        .groupBy(*seller_key, SALE_DAY)
        .agg(
            F.count("*").alias("lines"),
            total(line_amount).alias("gmv"),
            total(line_amount, in_catalog()).alias("gmv_bb"),
        )
    )
    periods = warehouse["seller_portfolio"].dropna(subset=["asesor_id"])
    merged_periods = merge_periods(
        periods, [*seller_key, "asesor_id"], first="fecha_desde", last="fecha_hasta"
    )
    in_period = F.col(SALE_DAY).between(
        F.col("fecha_desde"), F.coalesce("fecha_hasta", SALE_DAY)
    )
    return (
        skew_join(daily_sales, merged_periods, seller_key, residual=in_period, hot=[])
        .withColumn(
            "advisors", F.count("*").over(Window.partitionBy(*seller_key, SALE_DAY))
        )
        .groupBy(SITE, F.trunc(SALE_DAY, "month").alias("sale_month"), "asesor_id")
        .agg(
            F.count_distinct(SELLER).alias("sellers"),
            total("lines").alias("line_count"),
            total("lines", F.col("advisors") > 1).alias("shared_lines"),
            *(F.sum(ratio(name, "advisors")).alias(name) for name in ("gmv", "gmv_bb")),
        )
    )


def advisor_scorecard(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Rank each site's advisors by the share of their target listings competing in the catalog."""
    warehouse = Warehouse(spark, source_dir)
    advisors = current_portfolio(warehouse).select(SELLER, *_ADVISOR_KEY).distinct()
    accounts = advisors.join(
        with_seller_key(warehouse["sellers"]).select(SELLER).distinct(), SELLER
    )
    competing_item_id = F.when(F.col("en_bb") > 0, F.col("ite_item_id"))
    scores = (
        managed_targets(warehouse, params, accounts)
        .groupBy(*_ADVISOR_KEY)
        .agg(
            F.count_distinct(SELLER).alias("sellers"),
            F.count_distinct("ite_item_id").alias("target_items"),
            F.count_distinct(competing_item_id).alias("items_in_bb"),
        )
        .withColumn("attainment", ratio("items_in_bb", "target_items"))
    )
    return rank_by_share(stage(scores), [SITE], "attainment")


def top_optin_opportunities(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS, top_n: int = 20
) -> DataFrame:
    """Return each advisor's top catalog opt-in candidates, ranked by 31-day listing GMV."""
    warehouse = Warehouse(spark, source_dir)
    candidates = optin_yesterday(warehouse, params).filter(is_optin_candidate())
    variations = candidates.select(*LISTING_KEY, SELLER)
    advisors = (
        current_portfolio(warehouse).select(SELLER, *_ADVISOR_KEY).dropna().distinct()
    )
    sales = (
        filter_qualifying_sales(warehouse["bids"], params, params.last_days(SALES_DAYS))
        .groupBy(*LISTING_KEY)
        .agg(F.sum(line_value("bid_base_current_price")).alias("gmv"))
    )
    managed_listings = skew_join(
        variations.distinct(), advisors, [SELLER, SITE], "inner", probe=variations
    )
    listing_gmv = skew_join(
        managed_listings, sales, LISTING_KEY, probe=variations
    ).withColumn("gmv", or_zero("gmv"))
    top_listings = top_n_per_group(
        listing_gmv, _ADVISOR_KEY, [F.desc("gmv"), "ite_item_id", SELLER], top_n
    )
    return top_listings.select(*_ADVISOR_KEY, "place", SELLER, "ite_item_id", "gmv")
