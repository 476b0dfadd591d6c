"""The orders mart: units and GMV by domain, reputation, seller segment and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermart.functions.measures import (
    catalog_ready,
    in_catalog,
    is_set,
    line_value,
    join_multiplicity,
    total,
)
from offermart.operators.bags import union_all, count_by
from offermart.operators.joins import skew_join
from offermart.params import DayRange, Params
from offermart.plans import catalog
from offermart.sources.schemas import DOMAIN, MONEY_TYPE, SALE_DAY, SELLER, SITE
from offermart.sources.slices import with_seller_key, filter_qualifying_sales
from offermart.sources.warehouse import Warehouse

KEY = [SALE_DAY, SITE, DOMAIN, "bid_sell_rep_level", "segmento", "mapp_mobile_flag"]
CATALOG_STATUSES = ["ts", "optineable", "optineable_fuera_bb", "clon", "bb"]

# App lookup values: the sentinel id for "no app", the description prefix that identifies mobile
# site apps, and the channel those apps are reported under.
NO_APP = "-1"
MOBILE_SITE_PREFIX = "VIP-Mobile"
MOBILE_SITE = "Mobile-WEB"

# Placeholder domain for site-level total rows.
SITE_TOTAL = "TOTAL SITE"


def app_channels(warehouse: Warehouse) -> DataFrame:
    """Map each app id to its `app_type` and mobile flag, with the match count in `app_matches`."""
    apps = warehouse["apps"]
    description = F.col("mapp_app_desc")
    app_type = F.when(
        description.startswith(MOBILE_SITE_PREFIX), MOBILE_SITE
    ).otherwise(description)
    mobile_flags = apps.selectExpr("mapp_app_type AS app_type", "mapp_mobile_flag")
    app_types = apps.select("mapp_app_id", app_type.alias("app_type"))
    channels = app_types.join(mobile_flags, "app_type", "left")
    return count_by(
        channels, "mapp_app_id", "app_type", "mapp_mobile_flag", name="app_matches"
    )


def join_on_app(bids: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join bids to a lookup on app id. The app table stays small, so Spark broadcasts it."""
    return bids.fillna({"mapp_app_id": NO_APP}).join(lookup, "mapp_app_id", "left")


def channel_sales(warehouse: Warehouse, params: Params) -> DataFrame:
    """Aggregate line count, units and GMV by day, site and channel, across all days and sites."""
    app_totals = (
        filter_qualifying_sales(warehouse["bids"], params, all_sites=True)
        .groupBy(SALE_DAY, SITE, "mapp_app_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("bid_quantity_ok").alias("si"),
            F.sum(line_value("bid_current_price")).alias("gmv"),
        )
    )
    measures = ("line_count", "si", "gmv")
    return (
        join_on_app(app_totals, app_channels(warehouse))
        .groupBy(SALE_DAY, SITE, "app_type", "mapp_mobile_flag")
        .agg(
            *(
                total(F.col(name) * join_multiplicity("app_matches")).alias(name)
                for name in measures
            )
        )
    )


def detail_rows(
    warehouse: Warehouse, params: Params, bids: DataFrame, days: DayRange | None = None
) -> DataFrame:
    """Aggregate units and GMV of `bids` in active domains on all sites, split by catalog status.

    The statuses are: all sales (`ts`), catalog or catalog-eligible sales (`optineable`), eligible
    sales outside the catalog (`optineable_fuera_bb`), sales of listings that have a catalog copy
    (`clon`), and catalog sales (`bb`).
    """
    warehouse.check(["sellers", "apps", *catalog.TABLES])
    sales = filter_qualifying_sales(bids, params, days, all_sites=True)
    status_conditions = {
        "optineable": catalog_ready(),
        "optineable_fuera_bb": is_set("ite_var_opt_elegible"),
        "clon": is_set("ite_var_opt_already_opted_in"),
        "bb": in_catalog(),
    }
    flags = (condition.alias(name) for name, condition in status_conditions.items())
    seller_totals = (
        catalog.domain_scope(warehouse)
        .keep(sales, DOMAIN)
        .groupBy(
            SALE_DAY, SITE, DOMAIN, "bid_sell_rep_level", SELLER, "mapp_app_id", *flags
        )
        .agg(
            F.sum("bid_quantity_ok").alias("si"),
            F.sum(line_value("bid_current_price")).alias("gmv"),
        )
    )
    segment = F.col("seller_segmento").alias("segmento")
    segments = count_by(
        with_seller_key(warehouse["sellers"]), SELLER, segment, name="seller_matches"
    )
    multiplicity = join_multiplicity("seller_matches") * join_multiplicity(
        "app_matches"
    )
    status_filters = {"ts": None, **{name: F.col(name) for name in status_conditions}}
    measures = (
        total(F.col(measure) * multiplicity, status_filters[status]).alias(
            f"{measure}_{status}"
        )
        for measure in ("si", "gmv")
        for status in CATALOG_STATUSES
    )
    segmented_sales = skew_join(seller_totals, segments, [SELLER], probe=sales)
    return (
        join_on_app(segmented_sales, app_channels(warehouse))
        .groupBy(*KEY)
        .agg(*measures)
    )


def site_totals(warehouse: Warehouse, params: Params) -> DataFrame:
    """Aggregate yesterday's units and GMV by rollout site, across all domains."""
    return (
        filter_qualifying_sales(warehouse["bids"], params, params.last_days(1))
        .groupBy(SALE_DAY, SITE)
        .agg(
            total("bid_quantity_ok").alias("si_ts"),
            total(line_value("bid_current_price")).alias("gmv_ts"),
        )
    )


def orders_mart(warehouse: Warehouse, params: Params) -> DataFrame:
    """Union yesterday's detail rows and site totals. Their scopes differ, so they don't reconcile."""
    detail = detail_rows(warehouse, params, warehouse["bids"], params.last_days(1))
    zero_measures = {
        f"{measure}_{status}": F.lit(0).cast(data_type)
        for measure, data_type in (("si", "bigint"), ("gmv", MONEY_TYPE))
        for status in CATALOG_STATUSES[1:]
    }
    totals = site_totals(warehouse, params).withColumns(
        {DOMAIN: F.lit(SITE_TOTAL), **zero_measures}
    )
    return union_all([detail, totals])
