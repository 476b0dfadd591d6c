"""Approximate aggregations using fixed-size, mergeable sketches built before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.dates import within
from offermart.functions.measures import in_catalog
from offermart.params import DEFAULTS, DayRange, Params
from offermart.session import create_scratch_dir
from offermart.sinks.table import StoredTable, TableSpec
from offermart.sources.schemas import DOMAIN, PRICE_TYPE, SELLER, SITE
from offermart.sources.slices import filter_qualifying_sales, filter_rollout_sites
from offermart.sources.warehouse import Warehouse

REACH_WINDOW_DAYS = (1, 7, 31)
PRICE_PERCENTILES = (10, 50, 90, 99)

SELLER_SKETCHES = TableSpec(
    "daily_seller_sketches",
    {
        "tim_day": "date",
        SITE: "string",
        DOMAIN: "string",
        "row_count": "bigint",
        "ls": "binary",
        "ls_bb": "binary",
    },
    partition_by=("tim_day",),
)

# HyperLogLog with 2^14 registers: 16 KB at most, and a standard error of 0.8%.
_HLL_LG_K = 14
# The KLL sketch is exact for up to k rows; beyond that, its rank error is about 0.07%.
_KLL_K = 4_096
# With 1,000 counters, the error in a seller's line count is under 0.3% of the group total. A 1.5%
# threshold therefore includes every seller with at least 2% and excludes those under 1%, so at
# most 100 sellers can qualify.
_MAX_TRACKED_SELLERS = 1_000
_HEAVY_HITTER_MIN_SHARE = 0.015
_MAX_HEAVY_HITTERS = 100


def store_seller_sketches(
    table: StoredTable, listings: DataFrame, date_range: DayRange
) -> None:
    """Overwrite the partitions in `date_range` with daily HLL sketches per site and domain.

    Each row holds one sketch of all sellers and one of catalog sellers.
    """
    catalog_seller = F.when(F.col("livelistings_catalog") > 0, F.col(SELLER))
    sketches = (
        listings.filter(within("tim_day", date_range))
        .groupBy("tim_day", SITE, DOMAIN)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(SELLER, _HLL_LG_K).alias("ls"),
            F.hll_sketch_agg(catalog_seller, _HLL_LG_K).alias("ls_bb"),
        )
    )
    table.replace(sketches, lambda day: day in date_range)


def estimate_seller_reach(table: StoredTable, params: Params) -> DataFrame:
    """Estimate distinct sellers per window at site and domain grain, using only stored sketches."""
    date_range = params.last_days(max(REACH_WINDOW_DAYS))
    windows = (
        F.when(within("tim_day", params.last_days(days)), days)
        for days in REACH_WINDOW_DAYS
    )
    site_cols = ["window_days", SITE]
    return (
        table.read(lambda day: day in date_range)
        .withColumn("window_days", F.explode(F.array_compact(F.array(*windows))))
        .groupingSets([site_cols, [*site_cols, DOMAIN]], *site_cols, DOMAIN)
        .agg(
            F.when(F.grouping(DOMAIN) == 1, "site").otherwise("domain").alias("grain"),
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("ls", "ls_bb")
            ),
        )
        .select("window_days", "grain", SITE, DOMAIN, "row_count", "ls", "ls_bb")
    )


def approx_seller_reach(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct live sellers over 1, 7 and 31 days.

    The marts' daily distinct counts are not additive, so this writes sketches for the last 31 days
    to `target_dir` and queries those. Once the table exists, it can be maintained incrementally
    with a nightly `store_seller_sketches` call for the new day.
    """
    table = StoredTable(spark, target_dir or create_scratch_dir(spark), SELLER_SKETCHES)
    listings = filter_rollout_sites(
        Warehouse(spark, source_dir)["live_listings"], params
    )
    store_seller_sketches(table, listings, params.last_days(max(REACH_WINDOW_DAYS)))
    return estimate_seller_reach(table, params)


def approx_price_quantiles(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Estimate unit price quantiles since launch per site and domain, catalog vs. non-catalog."""
    price_col = "bid_base_current_price"
    group_cols = [SITE, DOMAIN, "is_catalog"]
    sales = filter_qualifying_sales(
        Warehouse(spark, source_dir)["bids"], params, params.since_launch
    )
    # Use integer cents to preserve all 18 digits; a sketch of doubles would lose precision.
    sketch = F.kll_sketch_agg_bigint((F.col(price_col) * 100).cast("bigint"), _KLL_K)
    cents = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([n / 100 for n in PRICE_PERCENTILES])
    )
    quantiles = F.transform(
        cents, lambda x: (x.cast("decimal(20,0)") / 100).cast(PRICE_TYPE)
    )
    return (
        sales.dropna(subset=[price_col])
        .withColumn("is_catalog", in_catalog())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("line_count"),
            F.min(price_col).alias("price_min"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PRICE_PERCENTILES)
            ),
            F.max(price_col).alias("price_max"),
        )
    )


def approx_heavy_sellers(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Find sellers with about 2% or more of a site and domain's sale lines since launch."""
    sales = filter_qualifying_sales(
        Warehouse(spark, source_dir)["bids"], params, params.since_launch
    )
    top_sellers = F.expr(
        f"approx_top_k({SELLER}, {_MAX_HEAVY_HITTERS}, {_MAX_TRACKED_SELLERS})"
    )
    return (
        sales.groupBy(SITE, DOMAIN)
        .agg(F.count("*").alias("group_lines"), top_sellers.alias("frequent"))
        .select("*", F.inline("frequent").alias(SELLER, "seller_lines"))
        .filter(F.col("seller_lines") >= _HEAVY_HITTER_MIN_SHARE * F.col("group_lines"))
        .select(SITE, DOMAIN, SELLER, "group_lines", "seller_lines")
    )
