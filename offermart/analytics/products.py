"""Product reports: deduplicated supply, activation candidates and price competitiveness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermart.functions.dates import within
from offermart.functions.measures import line_value, ratio, total
from offermart.operators.bags import union_all
from offermart.operators.joins import skew_join
from offermart.operators.ranking import exact_median, top_n_per_group
from offermart.operators.series import fill_missing_days
from offermart.operators.staging import stage
from offermart.params import DEFAULTS, Params
from offermart.plans import catalog, products, supply
from offermart.sources.schemas import DOMAIN, PRODUCT_KEY, SELLER, SITE
from offermart.sources.slices import (
    with_product_key,
    filter_qualifying_sales,
    filter_rollout_sites,
)
from offermart.sources.warehouse import Warehouse


def product_supply_daily(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Count live listings and sellers per active product for each of the last 31 days.

    Unlike in the product snapshot, there is no join fan-out, and duplicate rows count once.
    `lost_offer` flags a day with no catalog offer when the previous day had one.
    """
    warehouse = Warehouse(spark, source_dir)
    date_range = params.last_days(supply.WINDOW_DAYS)
    listings = with_product_key(
        warehouse["live_listings"].filter(within("tim_day", date_range))
    ).distinct()
    daily_supply = supply.live_supply(listings, [*PRODUCT_KEY, "tim_day"])
    prev_day_offers = F.lag("ll_bb", default=0).over(
        Window.partitionBy(*PRODUCT_KEY).orderBy("tim_day")
    )
    lost_offer = (prev_day_offers > 0) & (F.col("ll_bb") <= 0)
    return fill_missing_days(
        daily_supply, PRODUCT_KEY, date_range, catalog.active_keys(warehouse)
    ).select(
        "tim_day",
        *PRODUCT_KEY,
        "ll",
        "ll_bb",
        "ls",
        "ls_bb",
        lost_offer.alias("lost_offer"),
    )


def products_to_activate(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS, top_n: int = 10
) -> DataFrame:
    """Return the top inactive products per site and domain, ranked by 31-day GMV."""
    warehouse = Warehouse(spark, source_dir)
    date_range = params.last_days(products.SALES_DAYS)
    product_sales = (
        with_product_key(
            filter_qualifying_sales(
                warehouse["bids"], params, date_range, all_marketplaces=True
            )
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            total(line_value("bid_base_current_price")).alias("gmv"),
            F.count_distinct(SELLER).alias("sellers"),
        )
    )
    catalog_products = warehouse["catalog_products"].select(
        *PRODUCT_KEY, DOMAIN, "prd_name"
    )
    inactive = catalog_products.join(
        catalog.active_keys(warehouse), PRODUCT_KEY, "left_anti"
    )
    candidates = inactive.join(product_sales, PRODUCT_KEY)
    top_products = top_n_per_group(
        candidates, [SITE, DOMAIN], [F.desc("gmv"), "prd_product_id"], top_n
    )
    flagged = catalog.domain_scope(warehouse).flag(
        top_products, DOMAIN, "domain_active"
    )
    return flagged.select(
        SITE,
        DOMAIN,
        "place",
        "prd_product_id",
        "prd_name",
        "gmv",
        "sellers",
        "domain_active",
    )


def price_competitiveness(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compare winning prices with the lowest non-catalog and competitor prices per site and domain.

    Counts the winning prices below, at and above each benchmark, with the exact median ratio.
    """
    warehouse = Warehouse(spark, source_dir)
    price = F.col("ite_price_winner")
    benchmark = F.col("benchmark")
    status = filter_rollout_sites(catalog.active_status(warehouse), params).filter(
        price > 0
    )
    lowest_prices = {
        "ordinary": products.non_catalog_prices(warehouse, params),
        "competitor": products.competitor_prices(warehouse, params),
    }
    benchmarks = union_all(
        prices.toDF(*PRODUCT_KEY, "benchmark").withColumn("benchmark_kind", F.lit(kind))
        for kind, prices in lowest_prices.items()
    ).filter(benchmark > 0)
    winning_prices = status.select(*PRODUCT_KEY, DOMAIN, price).distinct()
    comparisons = stage(
        skew_join(
            winning_prices, benchmarks, PRODUCT_KEY, "inner", probe=status
        ).select(
            F.struct(SITE, DOMAIN, "benchmark_kind").alias("group"),
            (price - benchmark).alias("gap"),
            ratio(price, benchmark).alias("ratio"),
        )
    )
    counts = comparisons.groupBy("group").agg(
        F.count("*").alias("compared"),
        F.count_if(F.col("gap") < 0).alias("cheaper"),
        F.count_if(F.col("gap") == 0).alias("same_price"),
        F.count_if(F.col("gap") > 0).alias("dearer"),
    )
    report = counts.join(
        exact_median(comparisons, ["group"], "ratio", "median_ratio"), "group"
    )
    return report.select("group.*", *report.drop("group").columns)
