"""Sales lift and claim rates for listings that were forced into the catalog."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.measures import ratio, total
from offermart.operators.joins import skew_join
from offermart.params import DEFAULTS, DayRange, Params
from offermart.plans import forced
from offermart.plans.forced import ORIGINAL, OUTLET_KEY, REASON
from offermart.sources.schemas import LISTING_KEY, ORDER, SALE_DAY, SITE
from offermart.sources.warehouse import Warehouse

COMPARISON_WINDOW_DAYS = 14


def forced_before_after(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compare units sold in the two weeks before and after each listing was forced.

    `lift` is the combined units of the original and forced listings after, divided by the
    original's units before. Listings with less than two full weeks of history are excluded.
    """
    warehouse = Warehouse(spark, source_dir)
    window_length = timedelta(COMPARISON_WINDOW_DAYS)
    outlets = (
        forced.outlets(warehouse, params)
        .dropna(subset=["parent_item_id", "parent_var_id"])
        .filter(F.col("ite_auction_start") <= params.run_date - window_length)
    )
    date_range = DayRange(params.forcing_date - window_length, params.yesterday)
    sales = forced.tracked_sales(warehouse, params, date_range)
    day_offset = F.datediff(SALE_DAY, "ite_auction_start")
    in_window = day_offset.between(-COMPARISON_WINDOW_DAYS, COMPARISON_WINDOW_DAYS - 1)
    is_original = F.col("site_bb") == ORIGINAL
    is_after = day_offset >= 0
    lift = ratio(F.col("si_after_site") + F.col("si_after_bb"), "si_before")
    return (
        skew_join(
            outlets,
            forced.daily_outlet_sales(sales, outlets),
            OUTLET_KEY,
            residual=in_window,
        )
        .groupBy(*LISTING_KEY, "parent_item_id", "ite_auction_start")
        .agg(
            total("si", is_original & ~is_after).alias("si_before"),
            total("si", is_original & is_after).alias("si_after_site"),
            total("si", ~is_original & is_after).alias("si_after_bb"),
        )
        .withColumn("lift", F.when(F.col("si_before") > 0, lift))
    )


def forced_claim_rates(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compute order claim rates per domain for forced listings and their originals.

    Each order counts once. `top_reason` is the claim reason that appears on the most orders.
    """
    warehouse = Warehouse(spark, source_dir)
    group_cols = [SITE, "ite_dom_domain_id", "site_bb"]
    outlets = forced.outlets(warehouse, params)
    domains = outlets.select(*OUTLET_KEY, "ite_dom_domain_id").distinct()
    sales = (
        forced.tracked_sales(warehouse, params)
        .drop(SALE_DAY, "units", "value")
        .dropna()
    )
    lines = forced.join_outlets(sales, outlets)
    lines_with_domain = skew_join(
        lines.distinct(), domains, OUTLET_KEY, "inner", probe=lines
    )
    orders = lines_with_domain.select(*group_cols, ORDER)

    # Emit one row per order and claim reason, plus a null-reason row for order-level counts.
    reason_or_null = F.explode(F.array(REASON, F.lit(None))).alias(REASON)
    claims = forced.claims(warehouse).select(
        ORDER, SITE, reason_or_null, F.lit(True).alias("claimed")
    )
    reason_counts = (
        skew_join(orders.distinct(), claims.distinct(), [ORDER, SITE], probe=sales)
        .groupBy(*group_cols, REASON)
        .agg(F.count("*").alias("orders"), F.count("claimed").alias("claimed"))
    )
    is_total_row = F.col(REASON).isNull()
    top_reason = F.min(
        F.when(~is_total_row, F.struct((-F.col("orders")).alias("rank"), REASON))
    )
    order_count = total("orders", is_total_row)
    claim_orders = total("claimed", is_total_row)
    return reason_counts.groupBy(*group_cols).agg(
        order_count.alias("order_count"),
        claim_orders.alias("claim_orders"),
        ratio(claim_orders, order_count).alias("claim_rate"),
        top_reason[REASON].alias("top_reason"),
    )
