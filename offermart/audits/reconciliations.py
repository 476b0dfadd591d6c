"""Reconciliations that explain differences between mart metrics and source totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.measures import (
    line_value,
    sum_columns,
    join_multiplicity,
    total,
)
from offermart.operators.bags import union_all, count_by
from offermart.params import DEFAULTS, Params
from offermart.plans import catalog, orders
from offermart.sources.schemas import DOMAIN, ORDER, SALE_DAY, SELLER, SITE
from offermart.sources.slices import (
    filter_qualifying_sales,
    filter_current_snapshot,
    is_settled,
)
from offermart.sources.warehouse import Warehouse


def orders_mart_reconciliation(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Reconcile the orders mart's site totals with its detail rows for each day since launch.

    The detail excludes sales with a null or inactive domain, and counts a sale once per seller
    and app match: gmv_total = gmv_detail - gmv_multiplied + gmv_inactive + gmv_no_domain.
    """
    warehouse = Warehouse(spark, source_dir)
    sales = filter_qualifying_sales(warehouse["bids"], params, params.since_launch)
    channels = orders.app_channels(warehouse)
    app_counts = channels.groupBy("mapp_app_id").agg(F.sum("app_matches").alias("apps"))
    account_counts = count_by(
        warehouse["sellers"], F.col("cus_cust_id").alias(SELLER), name="accounts"
    )

    gmv = line_value("bid_current_price")
    is_active = F.col("active")
    has_no_domain = F.col(DOMAIN).isNull()
    gmv_by_seller = (
        orders.join_on_app(
            catalog.domain_scope(warehouse).flag(sales, DOMAIN, "active"), app_counts
        )
        .groupBy(SALE_DAY, SITE, SELLER)
        .agg(
            F.sum(F.when(is_active, gmv)).alias("active"),
            F.sum(F.when(is_active, gmv * join_multiplicity("apps"))).alias(
                "per_account"
            ),
            F.sum(F.when(~is_active & ~has_no_domain, gmv)).alias("inactive"),
            F.sum(F.when(has_no_domain, gmv)).alias("no_domain"),
        )
    )
    gmv_detail = total(F.col("per_account") * join_multiplicity("accounts"))
    return (
        gmv_by_seller.join(account_counts, SELLER, "left")
        .groupBy(SALE_DAY, SITE)
        .agg(
            (total("active") + total("inactive") + total("no_domain")).alias(
                "gmv_total"
            ),
            gmv_detail.alias("gmv_detail"),
            (gmv_detail - total("active")).alias("gmv_multiplied"),
            total("inactive").alias("gmv_inactive"),
            total("no_domain").alias("gmv_no_domain"),
        )
    )


def order_payment_reconciliation(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Classify all order ids by whether they have an order row, bids and settled payments.

    Order counts exclude ids missing any of the three and overcount ids with multiple matches.
    """
    warehouse = Warehouse(spark, source_dir)
    order_headers = warehouse["purchase_orders"].selectExpr(
        f"odr_order_id AS {ORDER}", SITE, "odr_status_id"
    )
    bids = filter_current_snapshot(warehouse["bids"], params).select(
        ORDER, F.lit(1).alias("bids")
    )
    settled_flag = F.when(is_settled(), 1).otherwise(0)
    payments = warehouse["payments"].select(ORDER, settled_flag.alias("settled"))
    order_references = union_all([bids, payments]).dropna(subset=[ORDER])
    counts_by_order = order_references.groupBy(ORDER).agg(
        *sum_columns(["bids", "settled"])
    )
    settled_count = F.col("settled")
    payment_state = (
        F.when(settled_count.isNull(), "none")
        .when(settled_count == 0, "unsettled")
        .when(settled_count == 1, "single")
        .otherwise("several")
    )
    return (
        order_headers.join(counts_by_order, ORDER, "full")
        .groupBy(
            SITE,
            "odr_status_id",
            F.col(SITE).isNotNull().alias("has_order"),
            F.col("bids").isNotNull().alias("has_bid"),
            payment_state.alias("payment_state"),
        )
        .agg(
            F.count("*").alias("order_count"),
            total("bids").alias("bid_rows"),
            total("settled").alias("settled_payments"),
        )
    )
