"""Reports comparing listings forced into the catalog with the listings they were copied from.

Each forced listing is tracked through two sales sources, or "outlets": the listing itself ('BB')
and the original variation it was copied from ('SITE'). Sales are aggregated per outlet before the
join to the forced listings, so an original with many copies isn't read once per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermart.functions.measures import line_value, or_zero, join_multiplicity, total
from offermart.operators.bags import scale_measures, count_by
from offermart.operators.joins import (
    HotKeys,
    find_hot_keys,
    filter_by_keys,
    profile_hot_keys,
    skew_join,
)
from offermart.operators.staging import stage
from offermart.params import DayRange, Params
from offermart.sources.schemas import DOMAIN, LISTING_KEY, ORDER, SALE_DAY, SITE
from offermart.sources.slices import (
    filter_qualifying_sales,
    filter_current_snapshot,
    filter_rollout_sites,
)
from offermart.sources.warehouse import Warehouse

OWN, ORIGINAL = "BB", "SITE"
OUTLET_KEY = [SITE, "sold_item", "site_bb", "sold_variation"]
REASON = "cla_reason_detail"

_REPORT_KEY = [SALE_DAY, SITE, "ite_dom_domain_id", "ite_item_id"]


def forced_listings(warehouse: Warehouse, params: Params) -> DataFrame:
    """Return deduplicated forced listings, with the source row count in `copies`."""
    listings = filter_rollout_sites(
        filter_current_snapshot(warehouse["listings"], params), params
    ).filter(
        (F.col("ite_referrer_id") == params.forcing_referrer)
        & (F.col("ite_auction_start") >= params.forcing_date)
    )
    attribute_cols = ["ite_dom_domain_id", "ite_item_status", "ite_auction_start"]
    return count_by(
        listings, *LISTING_KEY, *attribute_cols, "parent_item_id", "parent_var_id"
    )


def outlets(warehouse: Warehouse, params: Params) -> DataFrame:
    """Stage one row per forced listing and outlet. The 'BB' outlet groups all variations under 0."""
    own_outlet = F.struct(
        F.col("ite_item_id").alias("sold_item"),
        F.lit(OWN).alias("site_bb"),
        F.lit(0).cast("bigint").alias("sold_variation"),
    )
    original_outlet = F.struct(
        F.col("parent_item_id").alias("sold_item"),
        F.lit(ORIGINAL).alias("site_bb"),
        F.col("parent_var_id").alias("sold_variation"),
    )
    exploded = forced_listings(warehouse, params).select(
        "*", F.inline(F.array(own_outlet, original_outlet))
    )
    valid_outlets = exploded.dropna(subset=OUTLET_KEY)
    return warehouse.shared(
        f"outlets for {params}", lambda: stage(valid_outlets), ["listings"]
    )


def tracked_sales(
    warehouse: Warehouse, params: Params, days: DayRange | None = None
) -> DataFrame:
    """Return qualifying sales with units and GMV for `days` (default: since the forcing date)."""
    return filter_qualifying_sales(
        warehouse["bids"], params, days or params.since_forcing
    ).select(
        SITE,
        F.col("ite_item_id").alias("sold_item"),
        or_zero("ite_variation_id").alias("sold_variation"),
        SALE_DAY,
        ORDER,
        F.col("bid_quantity_ok").alias("units"),
        line_value("bid_base_current_price").alias("value"),
    )


def join_outlets(
    sales: DataFrame, outlets_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Inner join `sales` to `outlets_df` by listing, returning one row per sale and outlet label."""
    labels = outlets_df.select(SITE, "sold_item", "site_bb").distinct()
    variation = F.when(F.col("site_bb") == OWN, 0).otherwise(F.col("sold_variation"))
    labelled_sales = skew_join(
        sales, labels, [SITE, "sold_item"], "inner", hot=hot_keys
    )
    return labelled_sales.withColumn("sold_variation", variation)


def daily_outlet_sales(
    sales: DataFrame, outlets_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Aggregate units (`si`) and GMV (`gmv`) by outlet and day."""
    return _by_day(join_outlets(sales.drop(ORDER), outlets_df, hot_keys))


def claims(warehouse: Warehouse) -> DataFrame:
    """Return the order, site and reason of every claim."""
    issues = warehouse["order_issues"]
    return issues.filter(F.col("issue_kind") == "claim").select(ORDER, SITE, REASON)


def orders_report(warehouse: Warehouse, params: Params) -> DataFrame:
    """Return units and GMV per day, forced listing and outlet."""
    outlets_df = outlets(warehouse, params)
    hot_keys = _get_hot_keys(warehouse, params)
    daily_sales = _by_day(_reported_sales(warehouse, params))
    joined = skew_join(
        outlets_df, daily_sales, OUTLET_KEY, "inner", hot=hot_keys["outlet"]
    )
    joined = scale_measures(joined, ["si", "gmv"], by="copies")
    return joined.select(*_REPORT_KEY, "ite_item_status", "site_bb", "si", "gmv")


def claims_report(warehouse: Warehouse, params: Params) -> DataFrame:
    """Return claim counts and GMV per day, forced listing, outlet and reason.

    Sales without a claim are grouped with claims that have a null reason. That row appears only
    if at least one such claim exists, in which case its GMV includes those sales.
    """
    outlets_df = outlets(warehouse, params)
    hot_keys = _get_hot_keys(warehouse, params)
    order_totals = (
        _reported_sales(warehouse, params)
        .groupBy(*OUTLET_KEY, SALE_DAY, ORDER)
        .agg(F.count("*").alias("lines"), F.sum("value").alias("value"))
    )
    claim_counts = count_by(claims(warehouse), ORDER, SITE, REASON, name="claims")
    daily_claims = (
        skew_join(order_totals, claim_counts, [ORDER, SITE], hot=hot_keys["order"])
        .groupBy(*OUTLET_KEY, SALE_DAY, REASON)
        .agg(
            F.sum(F.col("lines") * F.col("claims")).alias("cant_cases"),
            total(F.col("value") * join_multiplicity("claims")).alias("gmv_bb"),
        )
        .filter(F.col("cant_cases").isNotNull())
    )
    measures = ["cant_cases", "gmv_bb"]
    joined = skew_join(
        outlets_df, daily_claims, OUTLET_KEY, "inner", hot=hot_keys["outlet"]
    )
    joined = scale_measures(joined, measures, by="copies")
    return joined.select(*_REPORT_KEY, "site_bb", REASON, *measures)


def status_counts(warehouse: Warehouse, params: Params) -> DataFrame:
    """Count forced listings by site, domain and status, using yesterday as the report date."""
    day = F.lit(params.yesterday).alias(SALE_DAY)
    domain = F.col("ite_dom_domain_id").alias(DOMAIN)
    listings = forced_listings(warehouse, params)
    return count_by(listings, day, SITE, domain, "ite_item_status", name="items")


def _by_day(sales: DataFrame) -> DataFrame:
    grouped = sales.groupBy(*OUTLET_KEY, SALE_DAY)
    return grouped.agg(total("units").alias("si"), total("value").alias("gmv"))


def _reported_sales(warehouse: Warehouse, params: Params) -> DataFrame:
    """Return outlet sales since the forcing date, staged once and shared by both reports."""

    def build() -> DataFrame:
        outlets_df = outlets(warehouse, params)
        hot_keys = _get_hot_keys(warehouse, params)
        listing_keys = outlets_df.select(SITE, "sold_item").distinct()
        sales = filter_by_keys(tracked_sales(warehouse, params), listing_keys)
        return stage(join_outlets(sales, outlets_df, hot_keys["listing"]))

    return warehouse.shared(f"sales at outlets for {params}", build)


def _get_hot_keys(warehouse: Warehouse, params: Params) -> dict[str, HotKeys]:
    """Return the skewed join keys to salt in both reports, computed once per run."""

    def build() -> dict[str, HotKeys]:
        join_keys = {"listing": [SITE, "sold_item"], "order": [ORDER, SITE]}
        sales_hot_keys = profile_hot_keys(tracked_sales(warehouse, params), join_keys)
        return sales_hot_keys | {
            "outlet": find_hot_keys(outlets(warehouse, params), OUTLET_KEY)
        }

    return warehouse.shared(f"hot keys of forced listings for {params}", build)
