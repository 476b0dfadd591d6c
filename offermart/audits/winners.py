"""Validation of each product's recorded winner against the current listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.measures import in_catalog, or_zero
from offermart.operators.joins import skew_join
from offermart.params import DEFAULTS, Params
from offermart.plans import catalog
from offermart.sources.schemas import PRODUCT_KEY, SITE
from offermart.sources.slices import filter_current_snapshot, is_live
from offermart.sources.warehouse import Warehouse

_WINNER_COLUMN = "ite_item_id_winner"


def winner_audit(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Check each recorded winner of an active product against its live catalog offers.

    With no recorded winner, the verdict is 'no_offer' if the product has no offers and 'no_winner'
    otherwise. With a winner, it is 'unknown' if the winner isn't a current listing, 'not_an_offer'
    if it isn't a live offer on this product, 'unpriced' if its price is null, 'undercut' if another
    offer is cheaper, and 'cheapest' otherwise.
    """
    warehouse = Warehouse(spark, source_dir)
    listings = (
        filter_current_snapshot(warehouse["listings"], params)
        .select(
            SITE,
            F.col("ite_item_id").alias(_WINNER_COLUMN),
            F.lit(True).alias("listed"),
            F.when(in_catalog() & is_live(), F.col("ctlg_prod_id")).alias(
                "offered_product"
            ),
            F.col("ite_current_price").alias("price"),
        )
        .distinct()
    )
    offer_stats = listings.groupBy(
        SITE, F.col("offered_product").alias("prd_product_id")
    ).agg(F.count("*").alias("offer_count"), F.min("price").alias("best_price"))
    active_status = catalog.active_status(warehouse).select(
        *PRODUCT_KEY, _WINNER_COLUMN
    )
    winners = skew_join(
        active_status.distinct(), offer_stats, PRODUCT_KEY, probe=active_status
    )

    has_no_winner = F.col(_WINNER_COLUMN).isNull()
    verdict = (
        F.when(has_no_winner & F.col("offer_count").isNull(), "no_offer")
        .when(has_no_winner, "no_winner")
        .when(F.col("listed").isNull(), "unknown")
        .when(
            ~F.col("offered_product").eqNullSafe(F.col("prd_product_id")),
            "not_an_offer",
        )
        .when(F.col("price").isNull(), "unpriced")
        .when(F.col("price") > F.col("best_price"), "undercut")
        .otherwise("cheapest")
    )
    return skew_join(
        winners, listings, [SITE, _WINNER_COLUMN], probe=active_status
    ).select(
        *PRODUCT_KEY,
        _WINNER_COLUMN,
        or_zero("offer_count").alias("offer_count"),
        "best_price",
        verdict.alias("verdict"),
    )
