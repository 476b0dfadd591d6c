"""Connected components of sellers who compete directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.dates import within
from offermart.operators.graphs import connected_components
from offermart.operators.joins import skew_join
from offermart.operators.staging import stage
from offermart.params import DEFAULTS, Params
from offermart.plans.supply import WINDOW_DAYS
from offermart.sources.schemas import PRODUCT_KEY, SELLER, SITE
from offermart.sources.slices import with_product_key, filter_rollout_sites
from offermart.sources.warehouse import Warehouse


def seller_competition_groups(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Group the sellers connected by catalog offers on the same products in the last 31 days.

    Assigning whole groups to a rollout or experiment ensures that no product has sellers in both
    treatment and control. Each seller is linked only to the product's anchor, its lowest seller ID.
    This gives the same connected components as linking all pairs, with one edge per offer.
    """
    live_listings = filter_rollout_sites(
        Warehouse(spark, source_dir)["live_listings"], params
    ).filter(
        within("tim_day", params.last_days(WINDOW_DAYS))
        & (F.col("livelistings_catalog") > 0)
    )
    raw_offers = with_product_key(live_listings).select(
        *PRODUCT_KEY, F.col(SELLER).alias("one")
    )
    offers = raw_offers.distinct()
    anchors = offers.groupBy(*PRODUCT_KEY).agg(F.min("one").alias("other"))
    offers_with_anchor = skew_join(
        offers, anchors, PRODUCT_KEY, "inner", probe=raw_offers
    )
    edges = stage(offers_with_anchor.groupBy(SITE, "one", "other").count())
    # Each product has exactly one anchor, so summing `anchored` counts a group's distinct products.
    sellers = edges.groupBy(SITE, F.col("one").alias("node")).agg(
        F.sum("count").alias("own_products"),
        F.sum(F.when(F.col("one") == F.col("other"), F.col("count"))).alias("anchored"),
    )
    members = stage(
        connected_components(edges.drop("count"), [SITE]).join(sellers, [SITE, "node"])
    )
    group_totals = members.groupBy(SITE, "top").agg(
        F.count("*").alias("group_sellers"), F.sum("anchored").alias("group_products")
    )
    return skew_join(members, group_totals, [SITE, "top"], "inner").selectExpr(
        SITE,
        f"node AS {SELLER}",
        "top AS group_id",
        "group_sellers",
        "group_products",
        "own_products",
    )
