"""Reports on the full product hierarchy. The marts use only the immediate parent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.ids import parse_product_id_for_site
from offermart.functions.measures import in_catalog, line_value, or_zero, total
from offermart.operators.graphs import (
    find_roots,
    nullify_unknown_parents,
    subtree_totals,
)
from offermart.operators.joins import skew_join
from offermart.operators.staging import stage
from offermart.params import DEFAULTS, Params
from offermart.plans.products import SALES_DAYS
from offermart.sources.schemas import SITE
from offermart.sources.slices import filter_qualifying_sales, filter_rollout_sites
from offermart.sources.warehouse import Warehouse

_NODE_KEY = [SITE, "node"]


def build_product_edges(products: DataFrame) -> DataFrame:
    """Return each product as a `node` with its `parent` on the same site.

    `names_parent` is true if the product references a parent, even one that doesn't exist.
    """
    edges = products.select(
        SITE,
        F.col("prd_product_id").alias("node"),
        parse_product_id_for_site("prd_parent_id", SITE).alias("parent"),
        F.col("prd_parent_id").isNotNull().alias("names_parent"),
    )
    return nullify_unknown_parents(edges, [SITE])


def product_tree_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's root ancestor and depth.

    The outcome is 'rooted', 'dangling' if the root references a missing parent, or 'loop' if the
    parent chain leads to a cycle, in which case the root and depth are null.
    """
    edges = stage(build_product_edges(Warehouse(spark, source_dir)["catalog_products"]))
    dangling_roots = edges.filter("names_parent AND parent IS NULL").selectExpr(
        SITE, "node AS top", "true AS dangling"
    )
    has_cycle = F.col("depth").isNull()
    outcome = (
        F.when(has_cycle, "loop")
        .when(F.col("dangling"), "dangling")
        .otherwise("rooted")
    )
    return skew_join(find_roots(edges, [SITE]), dangling_roots, [SITE, "top"]).select(
        SITE,
        F.col("node").alias("prd_product_id"),
        F.when(~has_cycle, F.col("top")).alias("root_id"),
        F.col("depth").cast("int").alias("depth"),
        outcome.alias("outcome"),
    )


def product_tree_sales(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return each product's own 31-day GMV and the rollup over itself and its descendants."""
    warehouse = Warehouse(spark, source_dir)
    line_gmv = line_value("bid_base_current_price")
    days = params.last_days(SALES_DAYS)
    sales = stage(
        filter_qualifying_sales(warehouse["bids"], params, days, all_marketplaces=True)
        .groupBy(SITE, F.col("ctlg_prod_id").alias("node"))
        .agg(
            total(line_gmv).alias("gmv"), total(line_gmv, in_catalog()).alias("gmv_bb")
        )
    )
    measures = {
        "family_size": F.lit(1).cast("bigint"),
        "gmv_family": or_zero("gmv"),
        "gmv_family_bb": or_zero("gmv_bb"),
    }
    edges = build_product_edges(
        filter_rollout_sites(warehouse["catalog_products"], params)
    )
    nodes = edges.join(sales, _NODE_KEY, "left").withColumns(measures)
    rollups = subtree_totals(nodes, [SITE], list(measures))
    return rollups.join(sales, _NODE_KEY, "left").select(
        SITE,
        F.col("node").alias("prd_product_id"),
        "family_size",
        or_zero("gmv").alias("gmv_own"),
        "gmv_family",
        "gmv_family_bb",
    )
