"""Supply metrics: live listings, sellers and catalog opt-in candidates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermart.functions.dates import within
from offermart.functions.measures import sum_columns
from offermart.operators.joins import skew_join
from offermart.params import Params
from offermart.plans import catalog
from offermart.sources.schemas import DOMAIN, PRODUCT_KEY, SALE_DAY, SELLER, SITE
from offermart.sources.slices import (
    with_product_key,
    is_optin_candidate,
    filter_rollout_sites,
)
from offermart.sources.warehouse import Warehouse

WINDOW_DAYS = 31

_KEY = ["tim_day", SITE, DOMAIN]


def live_supply(listings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count live listings (`ll`) and distinct sellers (`ls`) by `keys`, total and catalog (`_bb`).

    Pre-aggregating by seller gives exact distinct counts and reduces skew from large groups.
    """
    per_seller_df = listings_df.groupBy(*keys, SELLER).agg(
        F.sum("livelistings").alias("ll"),
        F.sum("livelistings_catalog").alias("ll_bb"),
        (F.max("livelistings_catalog") > 0).alias("in_catalog"),
    )
    return per_seller_df.groupBy(*keys).agg(
        *sum_columns(["ll", "ll_bb"]),
        F.count("*").alias("ls"),
        F.count_if("in_catalog").alias("ls_bb"),
    )


def supply_by_domain(warehouse: Warehouse, params: Params) -> DataFrame:
    """Count the last 31 days' live listings and sellers per day, rollout site and active domain."""
    in_window = within("tim_day", params.last_days(WINDOW_DAYS))
    listings_df = filter_rollout_sites(warehouse["live_listings"], params).filter(
        in_window
    )
    return live_supply(catalog.domain_scope(warehouse).keep(listings_df, DOMAIN), _KEY)


def optin_candidates(warehouse: Warehouse, params: Params) -> DataFrame:
    """Count listings and sellers eligible for opt-in per day, site and domain (active or not)."""
    history_df = warehouse["optin_history"].filter(
        within("tim_day", params.last_days(WINDOW_DAYS))
    )
    optins_df = with_product_key(history_df).select(
        "tim_day",
        *PRODUCT_KEY,
        F.when(is_optin_candidate(), F.col("ite_item_id")).alias("item"),
        F.when(is_optin_candidate(), F.col(SELLER)).alias("seller"),
    )
    return (
        skew_join(optins_df, catalog.product_domains(warehouse), PRODUCT_KEY, "inner")
        .groupBy(*_KEY)
        .agg(
            F.count_distinct("item").alias("ll_optineables"),
            F.count_distinct("seller").alias("ls_optineables"),
        )
    )


def sellers_listings(warehouse: Warehouse, params: Params) -> DataFrame:
    """Full outer join supply and opt-in candidates. Measures from a missing side are null."""
    supply_df = supply_by_domain(warehouse, params)
    candidates_df = optin_candidates(warehouse, params)
    joined_df = supply_df.join(candidates_df, _KEY, "full")
    return joined_df.withColumnRenamed("tim_day", SALE_DAY)
