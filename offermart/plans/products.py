"""The active product snapshot and the daily history of competition readiness.

Each source is pre-aggregated to one row per product before joining. This avoids join fan-out, so
cost grows additively rather than multiplicatively with a product's listings, sellers and sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermart.functions.measures import (
    in_catalog,
    line_value,
    or_zero,
    join_multiplicity,
)
from offermart.operators.bags import scale_measures, count_by
from offermart.operators.joins import skew_join
from offermart.params import Params
from offermart.plans import catalog
from offermart.plans.supply import live_supply
from offermart.sources.schemas import DOMAIN, PRODUCT_KEY, SALE_DAY, SITE
from offermart.sources.slices import (
    with_product_key,
    filter_qualifying_sales,
    filter_current_snapshot,
    is_live,
    filter_rollout_sites,
)
from offermart.sources.warehouse import Warehouse

SALES_DAYS = 31

_SALES_MEASURES = ["gmv", "gmv_lc", "gmv_bb", "gmv_bb_lc", "si", "si_bb"]


def product_offers(warehouse: Warehouse, params: Params) -> DataFrame:
    """Return names, parent, and yesterday's sellers and live listings per active product and winner.

    For backward compatibility, `ll` and `ll_bb` are multiplied by the product's status row count
    and current listing count. See `analytics.product_supply_daily` for the uninflated figures.
    """
    return _join_competition_statuses(
        warehouse, _with_offers(warehouse, params, catalog.active_keys(warehouse))
    )


def product_sales(warehouse: Warehouse, params: Params) -> DataFrame:
    """Return GMV and units for the last 31 days per active product, or nulls if it had no sales.

    Sales are counted once per distinct (domain, winner, winning price) in its active status rows.
    """
    gmv = line_value("bid_base_current_price")
    local_gmv = line_value("bid_site_current_price")
    units = F.col("bid_quantity_ok")
    days = params.last_days(SALES_DAYS)
    sales = (
        with_product_key(
            filter_qualifying_sales(
                warehouse["bids"], params, days, all_marketplaces=True
            )
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum(gmv).alias("gmv"),
            F.sum(local_gmv).alias("gmv_lc"),
            F.sum(F.when(in_catalog(), gmv)).alias("gmv_bb"),
            F.sum(F.when(in_catalog(), local_gmv)).alias("gmv_bb_lc"),
            F.sum(units).alias("si"),
            F.sum(F.when(in_catalog(), units)).alias("si_bb"),
        )
    )
    products = count_by(
        _competition_statuses(warehouse), *PRODUCT_KEY, name="standings"
    )
    return scale_measures(
        products.join(sales, PRODUCT_KEY, "left"), _SALES_MEASURES, by="standings"
    )


def price_floor(warehouse: Warehouse, params: Params) -> DataFrame:
    """Return the lowest listing and competitor prices per active product with a live non-catalog listing."""
    return _prices(warehouse, params).join(
        catalog.active_keys(warehouse), PRODUCT_KEY, "left_semi"
    )


def non_catalog_prices(warehouse: Warehouse, params: Params) -> DataFrame:
    """Return each product's lowest price among live, new-condition, non-catalog listings since launch."""
    listings = filter_rollout_sites(
        filter_current_snapshot(warehouse["listings"], params), params
    ).filter(
        (F.col("ite_catalog_listing") == 0)
        & is_live()
        & (F.col("ite_condition") == "new")
        & (F.col("ite_auction_start") >= params.launch_date)
    )
    min_price = F.min("ite_current_price").alias("precio_vip")
    return with_product_key(listings).groupBy(*PRODUCT_KEY).agg(min_price)


def competitor_prices(warehouse: Warehouse, params: Params) -> DataFrame:
    """Return the lowest external competitor price per catalog product in the current snapshot."""
    current_prices = F.filter(
        "comp_prices", lambda price: price["photo_id"] == params.photo
    )
    min_price = F.array_min(current_prices["comp_item_price"]).alias("precio_comp")
    return warehouse["catalog_products"].select(*PRODUCT_KEY, min_price)


def product_snapshot(warehouse: Warehouse, params: Params) -> DataFrame:
    """Return `product_offers` enriched with each product's 31-day sales and lowest prices."""
    warehouse.check(["bids", "listings", "live_listings", *catalog.TABLES])
    products = product_sales(warehouse, params).join(
        _prices(warehouse, params), PRODUCT_KEY, "left"
    )
    extra_cols = [*_SALES_MEASURES, "precio_vip", "precio_comp"]
    return _join_competition_statuses(
        warehouse, _with_offers(warehouse, params, products), *extra_cols
    )


def readiness(warehouse: Warehouse, params: Params) -> DataFrame:
    """Count active products per site and domain: all, with a catalog offer, and with offer and winner."""
    products = (
        catalog.active_status(warehouse)
        .groupBy(*PRODUCT_KEY, DOMAIN)
        .agg((F.count("ite_item_id_winner") > 0).alias("has_winner"))
    )
    offers = (
        _live_yesterday(warehouse, params)
        .groupBy(*PRODUCT_KEY)
        .agg((F.sum("livelistings_catalog") > 0).alias("has_offer"))
    )
    return (
        products.join(offers, PRODUCT_KEY, "left")
        .groupBy(F.lit(params.yesterday).alias(SALE_DAY), SITE, DOMAIN)
        .agg(
            F.count("*").alias("bb_ready"),
            F.count_if("has_offer").alias("bb_with_offer"),
            F.count_if(F.col("has_offer") & F.col("has_winner")).alias(
                "bb_with_winner"
            ),
        )
    )


def _competition_statuses(warehouse: Warehouse) -> DataFrame:
    """Count active status rows by product, domain, winner and winning price."""
    winner = F.col("ite_item_id_winner").alias("ite_winner_bb")
    price = F.col("ite_price_winner").alias("precio_win_bb")
    status = catalog.active_status(warehouse)
    return count_by(status, *PRODUCT_KEY, DOMAIN, winner, price, name="status_rows")


def _live_yesterday(warehouse: Warehouse, params: Params) -> DataFrame:
    return with_product_key(
        warehouse["live_listings"].filter(F.col("tim_day") == params.yesterday)
    )


def _prices(warehouse: Warehouse, params: Params) -> DataFrame:
    external_prices = competitor_prices(warehouse, params)
    return non_catalog_prices(warehouse, params).join(
        external_prices, PRODUCT_KEY, "left"
    )


def _with_offers(
    warehouse: Warehouse, params: Params, products: DataFrame
) -> DataFrame:
    """Add names, supply measures and the listing row count to `products` (one row per product)."""
    catalog_products = warehouse["catalog_products"]
    children = catalog_products.select(
        *PRODUCT_KEY, "prd_name", catalog.parse_parent_id().alias("prd_parent_id")
    )
    parents = catalog_products.selectExpr(
        SITE, "prd_product_id AS prd_parent_id", "prd_name AS par_name"
    )
    listings = with_product_key(filter_current_snapshot(warehouse["listings"], params))
    hot_keys = catalog.hot_parents(warehouse)["number"]
    product_names = skew_join(children, parents, [SITE, "prd_parent_id"], hot=hot_keys)
    return (
        products.join(product_names, PRODUCT_KEY, "left")
        .join(
            live_supply(_live_yesterday(warehouse, params), PRODUCT_KEY),
            PRODUCT_KEY,
            "left",
        )
        .join(
            count_by(listings, *PRODUCT_KEY, name="listing_rows"), PRODUCT_KEY, "left"
        )
    )


def _join_competition_statuses(
    warehouse: Warehouse, products: DataFrame, *extra_cols: str
) -> DataFrame:
    hot_keys = catalog.hot_products(warehouse)
    multiplicity = F.col("status_rows") * join_multiplicity("listing_rows")
    return skew_join(
        _competition_statuses(warehouse), products, PRODUCT_KEY, hot=hot_keys
    ).select(
        SITE,
        DOMAIN,
        "prd_product_id",
        "prd_name",
        "prd_parent_id",
        "par_name",
        "ite_winner_bb",
        "precio_win_bb",
        or_zero("ls").alias("ls"),
        or_zero("ls_bb").alias("ls_bb"),
        (or_zero("ll") * multiplicity).alias("ll"),
        (or_zero("ll_bb") * multiplicity).alias("ll_bb"),
        *extra_cols,
    )
