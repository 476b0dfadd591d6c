"""Listing lineages: listings grouped with their relists and catalog copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.measures import in_catalog, line_value, total
from offermart.operators.graphs import find_roots, nullify_unknown_parents
from offermart.operators.staging import stage
from offermart.params import DEFAULTS, Params
from offermart.sources.schemas import SITE
from offermart.sources.slices import filter_qualifying_sales, filter_current_snapshot
from offermart.sources.warehouse import Warehouse


def listing_lineages(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return listing counts, earliest start and all-time GMV for each lineage of copied listings.

    A listing has at most one parent, so two listings are connected if and only if their parent
    chains end in the same root or cycle. A lineage is identified by its smallest listing ID.
    """
    warehouse = Warehouse(spark, source_dir)
    join_keys = [SITE, "node"]
    node = F.col("ite_item_id").alias("node")
    parent = F.col("parent_item_id").alias("parent")
    listings = stage(
        filter_current_snapshot(warehouse["listings"], params)
        .select(SITE, node, parent, "ite_catalog_listing", "ite_auction_start")
        .distinct()
    )
    sales = (
        filter_qualifying_sales(
            warehouse["bids"], params, all_sites=True, all_marketplaces=True
        )
        .groupBy(SITE, node)
        .agg(F.sum(line_value("bid_base_current_price")).alias("gmv"))
    )
    return (
        find_roots(nullify_unknown_parents(listings, [SITE]), [SITE])
        .join(listings, join_keys)
        .join(sales, join_keys, "left")
        .groupBy(SITE, "top")
        .agg(
            F.min("node").alias("lineage_id"),
            F.count("*").alias("listing_count"),
            F.count_if(in_catalog()).alias("catalog_count"),
            F.min("ite_auction_start").alias("first_start"),
            total("gmv").alias("gmv"),
        )
        .drop("top")
    )
