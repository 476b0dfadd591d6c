"""Queries for the mart datasets. Each takes a Spark session and the source directory.

They return what a run for `params.run_date` would compute, without accessing any target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offermart.operators.bags import repeat_rows
from offermart.params import DEFAULTS, Params
from offermart.plans import (
    advisors,
    catalog,
    core,
    counters,
    forced,
    orders,
    products,
    supply,
)
from offermart.plans.cancellations import cancellations_mart, recent_sales, with_segment
from offermart.sources.schemas import DOMAIN, SITE
from offermart.sources.warehouse import Warehouse

_PRODUCT_GROUP_KEY = [SITE, DOMAIN, "prd_product_id"]


def active_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products active in the buy box, with name, domain, numeric parent ID and last update.

    Products with a malformed parent code are logged and get a null parent ID.
    """
    warehouse = Warehouse(spark, source_dir)
    catalog.warn_of_malformed_parents(catalog.malformed_parents(warehouse))
    return catalog.active_products(warehouse)


def active_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the domains where the buy box is active. Four marts share this scope."""
    return catalog.active_domains(Warehouse(spark, source_dir))


def catalog_active(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all catalog products in active domains, with the product code used to join bids."""
    return catalog.products_in_scope(Warehouse(spark, source_dir))


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the core product dimension: one row per in-scope product, parent and status record."""
    hierarchy_df = repeat_rows(catalog.hierarchy(Warehouse(spark, source_dir)))
    return hierarchy_df.withColumnRenamed("prd_product_id", "prd_id")


def new_listings_by_product(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Count yesterday's new listings, total and catalog-only, per product and domain."""
    warehouse = Warehouse(spark, source_dir)
    lines_df = core.new_listing_lines(warehouse, params, params.last_days(1))
    totals_df = core.totals_by_product(warehouse, lines_df)
    return totals_df.selectExpr(
        *_PRODUCT_GROUP_KEY, "nols_site AS nol", "nols_bb AS nol_bb"
    )


def sales_by_product(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return yesterday's GMV, units and sellers per product: total, catalog and known-product."""
    warehouse = Warehouse(spark, source_dir)
    lines_df = core.sale_lines(warehouse, params, params.last_days(1))
    totals_df = core.with_known_product_sales(
        core.totals_by_product(warehouse, lines_df)
    )
    measures = (
        f"{name} AS {name.removesuffix('_site')}" for name in core.SALE_MEASURES
    )
    return totals_df.selectExpr(*_PRODUCT_GROUP_KEY, *measures)


def live_listings_by_product(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Count yesterday's live listings and sellers per product in active domains."""
    warehouse = Warehouse(spark, source_dir)
    lines_df = core.supply_lines(warehouse, params, params.last_days(1))
    return core.totals_by_product(warehouse, lines_df).select(
        *_PRODUCT_GROUP_KEY, *core.SUPPLY_MEASURES
    )


def core_day_rows(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Join yesterday's sales, new listings and live listings to the full product dimension."""
    return core.build_daily_rows(
        Warehouse(spark, source_dir), params, params.last_days(1)
    )


def order_counters(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Count total, paid and cancelled catalog orders per creation date and product since launch."""
    return counters.order_counters(Warehouse(spark, source_dir), params)


def order_counters_distinct(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return distinct order counts and the amount by which the mart overcounts them."""
    return counters.distinct_order_counters(Warehouse(spark, source_dir), params)


def core_mart(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return yesterday's core mart rows, including order counters."""
    warehouse = Warehouse(spark, source_dir)
    counters_df = counters.order_counters(warehouse, params, [params.yesterday])
    return core.build_daily_rows(warehouse, params, params.last_days(1), counters_df)


def product_offers(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return each active product's winner, parent, and yesterday's sellers and live listings."""
    return products.product_offers(Warehouse(spark, source_dir), params)


def product_sales_31d(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return 31-day GMV (in base and local currency) and units sold per active product."""
    return products.product_sales(Warehouse(spark, source_dir), params)


def price_floor(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return the lowest non-catalog listing and external competitor prices per active product."""
    return products.price_floor(Warehouse(spark, source_dir), params)


def product_snapshot(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return active products with their buy box winner, offers, 31-day sales and lowest prices."""
    return products.product_snapshot(Warehouse(spark, source_dir), params)


def readiness_history(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Count active products per domain that had a catalog offer and a winner yesterday."""
    return products.readiness(Warehouse(spark, source_dir), params)


def app_channel_sales(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Aggregate daily sales by app channel and mobile flag."""
    return orders.channel_sales(Warehouse(spark, source_dir), params)


def orders_detail(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return yesterday's sales in active domains by reputation, seller segment and mobile flag."""
    warehouse = Warehouse(spark, source_dir)
    return orders.detail_rows(warehouse, params, warehouse["bids"], params.last_days(1))


def orders_site_total(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return yesterday's units and GMV per site, the denominators for catalog share."""
    return orders.site_totals(Warehouse(spark, source_dir), params)


def orders_mart(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return yesterday's orders mart rows: detail rows plus one total row per site."""
    return orders.orders_mart(Warehouse(spark, source_dir), params)


def live_listings_31d(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Count live listings and sellers per day and active domain over the last 31 days."""
    return supply.supply_by_domain(Warehouse(spark, source_dir), params)


def optin_candidates(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Count listings and sellers eligible for catalog opt-in, per day and domain over 31 days."""
    return supply.optin_candidates(Warehouse(spark, source_dir), params)


def sellers_listings(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return the 31 days of supply and opt-in candidate counts that a run adds to the mart."""
    return supply.sellers_listings(Warehouse(spark, source_dir), params)


def sales_90d(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return one row per active-domain sale in the last 90 days, for the cancellations mart."""
    return recent_sales(Warehouse(spark, source_dir), params)


def segmented_sales_90d(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Label the last 90 days' sales as official store, managed portfolio or long tail.

    A sale is duplicated for each portfolio period that covers its date.
    """
    warehouse = Warehouse(spark, source_dir)
    return repeat_rows(with_segment(warehouse, recent_sales(warehouse, params)))


def cancellations(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return the 90 days of cancelled GMV and support case counts that a run recomputes."""
    return cancellations_mart(Warehouse(spark, source_dir), params)


def forced_items(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return listings forced into the catalog, each with the original it was copied from."""
    return forced.forced_listings(Warehouse(spark, source_dir), params).drop("copies")


def forced_orders_report(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return daily units and GMV for forced listings and their originals."""
    return forced.orders_report(Warehouse(spark, source_dir), params)


def forced_claims_report(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Aggregate claims by reason for forced listings and their originals."""
    return forced.claims_report(Warehouse(spark, source_dir), params)


def item_status_daily(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Count forced listings by domain and status. A run adds these rows to the history table."""
    return forced.status_counts(Warehouse(spark, source_dir), params)


def advisor_candidates(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return each advisor's managed listings that are ready for opt-in or already competing."""
    return advisors.advisor_targets(Warehouse(spark, source_dir), params)
