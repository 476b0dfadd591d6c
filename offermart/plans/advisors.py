"""Per-advisor report of managed sellers' listings that are ready for opt-in or already competing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermart.operators.joins import (
    HotKeys,
    filter_by_keys,
    profile_hot_keys,
    skew_join,
)
from offermart.params import Params
from offermart.plans import catalog
from offermart.sources.schemas import DOMAIN, LISTING_KEY, PRODUCT_KEY, SELLER, SITE
from offermart.sources.slices import (
    with_product_key,
    with_seller_key,
    filter_rollout_sites,
)
from offermart.sources.warehouse import Warehouse

_TABLES = [
    "optin_history",
    "catalog_products",
    "seller_portfolio",
    "sellers",
    "listings",
]
_ADVISOR_COLUMNS = ["asesor", "asesor_id", "tipofoco"]


def current_portfolio(warehouse: Warehouse) -> DataFrame:
    """Return the portfolio periods with no end date."""
    return warehouse["seller_portfolio"].filter(F.col("fecha_hasta").isNull())


def optin_yesterday(warehouse: Warehouse, params: Params) -> DataFrame:
    """Return yesterday's opt-in status records for the rollout sites."""
    return filter_rollout_sites(warehouse["optin_history"], params).filter(
        F.col("tim_day") == params.yesterday
    )


def managed_targets(
    warehouse: Warehouse, params: Params, accounts: DataFrame
) -> DataFrame:
    """Inner join yesterday's target listings to `accounts` on seller and site, one row per match.

    `en_bb` is the share of the listing's target variations that already compete. Duplicate lookup
    rows would weight all variations equally, so it is computed before they are joined.
    """
    variations = _target_variations(warehouse, params)
    hot_keys = _get_hot_keys(warehouse, params)
    domains = catalog.product_domains(warehouse)
    listings = (
        skew_join(variations, domains, PRODUCT_KEY, "inner", hot=hot_keys["product"])
        .groupBy("tim_day", *LISTING_KEY, SELLER, DOMAIN)
        .agg(F.avg("ite_var_opt_competing").alias("en_bb"))
    )
    return skew_join(
        listings, accounts, [SELLER, SITE], "inner", hot=hot_keys["seller"]
    )


def advisor_targets(warehouse: Warehouse, params: Params) -> DataFrame:
    """Return target listings, one row per distinct advisor, nickname and title across snapshots."""
    warehouse.check(_TABLES)
    advisors = (
        current_portfolio(warehouse).select(SELLER, SITE, *_ADVISOR_COLUMNS).distinct()
    )
    nicknames = with_seller_key(warehouse["sellers"]).select(SELLER, "cus_nickname")
    accounts = skew_join(
        nicknames.distinct(), advisors, [SELLER], "inner", probe=nicknames
    )
    targets = managed_targets(warehouse, params, accounts)
    target_keys = _target_variations(warehouse, params).select(*LISTING_KEY).distinct()
    titles = filter_by_keys(
        warehouse["listings"].select(*LISTING_KEY, "ite_item_title"), target_keys
    ).distinct()
    return skew_join(
        targets, titles, LISTING_KEY, hot=_get_hot_keys(warehouse, params)["listing"]
    ).select(
        "tim_day",
        SITE,
        SELLER,
        DOMAIN,
        "cus_nickname",
        *_ADVISOR_COLUMNS,
        "ite_item_id",
        "ite_item_title",
        F.lit(1.0).alias("optineable"),
        "en_bb",
    )


def _target_variations(warehouse: Warehouse, params: Params) -> DataFrame:
    is_target = (F.col("ite_var_opt_ready_for_optin") == 1) | (
        F.col("ite_var_opt_competing") == 1
    )
    targets = with_product_key(optin_yesterday(warehouse, params).filter(is_target))
    return targets.select(
        "tim_day", *PRODUCT_KEY, "ite_item_id", SELLER, "ite_var_opt_competing"
    )


def _get_hot_keys(warehouse: Warehouse, params: Params) -> dict[str, HotKeys]:
    variations = _target_variations(warehouse, params)
    join_keys = {
        "product": PRODUCT_KEY,
        "seller": [SELLER, SITE],
        "listing": LISTING_KEY,
    }
    cache_key = f"hot targets for {params}"
    return warehouse.shared(
        cache_key, lambda: profile_hot_keys(variations, join_keys), ["optin_history"]
    )
