"""The core mart's daily rows: sales, new listings and live listings per product and domain.

The three sources are normalized to a common "line" schema and unioned, so they share a single
product lookup and aggregation for any date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermart.functions.dates import explode_days, within
from offermart.functions.ids import product_code
from offermart.functions.measures import in_catalog, line_value, sum_columns
from offermart.operators.bags import scale_measures, union_all
from offermart.operators.joins import skew_join
from offermart.params import DayRange, Params
from offermart.plans import catalog
from offermart.plans.catalog import ATTRIBUTES, PRODUCT_CODE
from offermart.sources.schemas import DOMAIN, PRODUCT_KEY, SALE_DAY, SELLER, SITE
from offermart.sources.slices import (
    filter_qualifying_sales,
    filter_current_snapshot,
    filter_rollout_sites,
)
from offermart.sources.warehouse import Warehouse

KEY = ["tim_day", *PRODUCT_KEY, DOMAIN]
LISTING_MEASURES = ["nols_site", "nols_bb"]
SALE_MEASURES = [
    f"{measure}_{scope}"
    for measure in ("gmv", "si", "sellers")
    for scope in ("site", "bb", "prod")
]
SUPPLY_MEASURES = ["ll", "ll_bb", "ls", "ls_bb"]

# These are 0/1 flags at line level; a seller is counted once per product if any line is flagged.
_SELLER_COUNTS = {"sellers_site", "sellers_bb", "ls", "ls_bb"}


def sale_lines(warehouse: Warehouse, params: Params, days: DayRange) -> DataFrame:
    """Return one line per qualifying sale in `days`, across all marketplaces."""
    gmv = line_value("bid_base_current_price")
    units = F.col("bid_quantity_ok")
    return filter_qualifying_sales(
        warehouse["bids"], params, days, all_marketplaces=True
    ).select(
        F.col(SALE_DAY).alias("tim_day"),
        SITE,
        DOMAIN,
        F.col("ite_catalog_product_id_str").alias(PRODUCT_CODE),
        SELLER,
        gmv.alias("gmv_site"),
        F.when(in_catalog(), gmv).alias("gmv_bb"),
        units.alias("si_site"),
        F.when(in_catalog(), units).alias("si_bb"),
        F.lit(1).alias("sellers_site"),
        in_catalog().cast("int").alias("sellers_bb"),
    )


def new_listing_lines(
    warehouse: Warehouse, params: Params, days: DayRange
) -> DataFrame:
    """Return one line per listing with a start date in `days`."""
    listings = filter_rollout_sites(
        filter_current_snapshot(warehouse["listings"], params), params
    )
    return listings.filter(within("ite_auction_start", days)).select(
        F.col("ite_auction_start").alias("tim_day"),
        SITE,
        F.col("ite_dom_domain_id").alias(DOMAIN),
        _linked_product_code(),
        F.lit(1).alias("nols_site"),
        F.col("ite_catalog_listing").alias("nols_bb"),
    )


def supply_lines(warehouse: Warehouse, params: Params, days: DayRange) -> DataFrame:
    """Return one line per daily count of a seller's live listings, in active domains only."""
    live_listings = filter_rollout_sites(warehouse["live_listings"], params).filter(
        within("tim_day", days)
    )
    in_scope = catalog.domain_scope(warehouse).keep(live_listings, DOMAIN)
    return in_scope.select(
        "tim_day",
        SITE,
        DOMAIN,
        _linked_product_code(),
        SELLER,
        F.col("livelistings").alias("ll"),
        F.col("livelistings_catalog").alias("ll_bb"),
        F.lit(1).alias("ls"),
        F.when(F.col("livelistings_catalog") > 0, 1).otherwise(0).alias("ls_bb"),
    )


def totals_by_product(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Aggregate the measures in `lines` by day, site, product and domain.

    Inactive domains and out-of-scope products are grouped under null. Additive measures are
    multiplied by the product's hierarchy row count; seller counts are distinct and not scaled.
    """
    sum_cols = [
        name
        for name in lines.columns
        if name not in {*KEY, PRODUCT_CODE, SELLER, *_SELLER_COUNTS}
    ]
    seller_count_cols = [name for name in lines.columns if name in _SELLER_COUNTS]
    normalized = catalog.domain_scope(warehouse).blank_others(lines, DOMAIN)
    df = skew_join(
        normalized, catalog.product_codes(warehouse), [SITE, PRODUCT_CODE], probe=lines
    )
    group_cols = [*KEY, "catalog_domain", "hierarchy_rows"]
    if seller_count_cols:
        flags = (F.expr(f"max({name}) AS {name}") for name in seller_count_cols)
        df = df.groupBy(*group_cols, SELLER).agg(*sum_columns(sum_cols), *flags)
    totals = df.groupBy(*group_cols).agg(*sum_columns(sum_cols + seller_count_cols))
    return scale_measures(totals, sum_cols, by="hierarchy_rows")


def with_known_product_sales(totals: DataFrame) -> DataFrame:
    """Add the `_prod` measures, which cover only sales matched to a product."""
    has_product = F.col("prd_product_id").isNotNull()
    return totals.withColumns(
        {
            "gmv_prod": F.when(has_product, F.col("gmv_site")),
            "si_prod": F.when(has_product, F.col("si_site")),
            "sellers_prod": F.col("sellers_site") * has_product.cast("int"),
        }
    )


def build_daily_rows(
    warehouse: Warehouse,
    params: Params,
    days: DayRange,
    counters: DataFrame | None = None,
) -> DataFrame:
    """Build the mart rows for `days`, left joining the order `counters` if provided.

    Every in-scope product gets a row per day, with null measures if it had no activity. Totals
    without an active domain fall back to the product's catalog domain. Product attributes are
    joined last, so earlier shuffles carry only keys and measures.
    """
    warehouse.check(["bids", "listings", "live_listings", *catalog.TABLES])
    sources = (sale_lines, new_listing_lines, supply_lines)
    lines = union_all(source(warehouse, params, days) for source in sources)
    totals = with_known_product_sales(totals_by_product(warehouse, lines))
    products = catalog.product_codes(warehouse)
    placeholders = products.select(
        explode_days(days).alias("tim_day"), *PRODUCT_KEY, "catalog_domain"
    )
    measures = LISTING_MEASURES + SALE_MEASURES + SUPPLY_MEASURES
    df = (
        union_all([totals, placeholders])
        .withColumn(DOMAIN, F.coalesce(DOMAIN, "catalog_domain"))
        .groupBy(*KEY)
        .agg(*sum_columns(measures))
    )
    if counters is not None:
        df = df.join(counters, KEY, "left")
    df = _drop_redundant_placeholders(df)
    product_dim = catalog.product_dimension(warehouse).selectExpr(
        *PRODUCT_KEY, *ATTRIBUTES, "copies"
    )
    mart = scale_measures(
        df.join(product_dim, PRODUCT_KEY, "left"), measures, by="copies"
    )
    return mart.selectExpr(*KEY, *ATTRIBUTES, *df.columns[len(KEY) :])


def _drop_redundant_placeholders(df: DataFrame) -> DataFrame:
    """Drop a product's placeholder row on days when it has totals under another domain."""
    # Partition by product only, so the join to the product dimension reuses the shuffle.
    same_day_window = (
        Window.partitionBy(*PRODUCT_KEY).orderBy("tim_day").rangeBetween(0, 0)
    )
    # Each source populates one of these three columns, so all are null only in placeholder rows.
    has_totals = F.coalesce("sellers_site", "nols_site", "ls").isNotNull()
    should_keep = has_totals | (F.count("*").over(same_day_window) == 1)
    return df.withColumn("needed", should_keep).filter("needed").drop("needed")


def _linked_product_code() -> Column:
    return product_code(SITE, F.col("ctlg_prod_id")).alias(PRODUCT_CODE)
