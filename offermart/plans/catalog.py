"""Catalog dimensions: active products, their domains and the parent-child hierarchy."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermart.functions.dates import utc_date
from offermart.functions.ids import parse_product_id, product_code
from offermart.functions.measures import join_multiplicity
from offermart.operators.bags import count_by
from offermart.operators.joins import (
    HotKeys,
    find_hot_keys,
    profile_hot_keys,
    skew_join,
)
from offermart.operators.membership import ValueSet
from offermart.operators.staging import stage
from offermart.sources.schemas import ARRIVAL_TIME, DOMAIN, PRODUCT_KEY, SITE
from offermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TABLES = ["product_status", "catalog_products"]
PRODUCT_CODE = "prd_id_string"
ATTRIBUTES = ["prd_name", "par_id", "last_upd", "par_name", "rama", "status_bb"]


def active_status(warehouse: Warehouse) -> DataFrame:
    """Return all 'active' status rows, including older versions and duplicates."""
    return warehouse["product_status"].filter(F.col("status") == "active")


def active_keys(warehouse: Warehouse) -> DataFrame:
    """Return the distinct (site, product id) keys that have an active status row."""
    return active_status(warehouse).select(*PRODUCT_KEY).distinct()


def hot_products(warehouse: Warehouse) -> HotKeys:
    """Return the hot product keys in the active status rows, computed once per run."""
    active_rows = active_status(warehouse)
    return warehouse.shared(
        "hot_products", lambda: find_hot_keys(active_rows, PRODUCT_KEY), TABLES
    )


def hot_parents(warehouse: Warehouse) -> dict[str, HotKeys]:
    """Return the hot parent keys by 'code' and by site and id ('number'), computed once per run."""
    keys = {"code": ["prd_parent_id"], "number": [SITE, parse_parent_id()]}
    products = warehouse["catalog_products"]
    return warehouse.shared(
        "hot_parents", lambda: profile_hot_keys(products, keys), TABLES
    )


def active_domains(warehouse: Warehouse) -> DataFrame:
    """Return active products' distinct domains, including null if any lacks a domain or catalog row."""
    active_rows = active_status(warehouse).select(*PRODUCT_KEY)
    joined = skew_join(
        active_rows,
        product_domains(warehouse),
        PRODUCT_KEY,
        hot=hot_products(warehouse),
    )
    return joined.select(DOMAIN).distinct()


def domain_scope(warehouse: Warehouse) -> ValueSet:
    """Return the active domains as a `ValueSet`, computed once and shared by all jobs in a run."""
    return warehouse.shared(
        "domain_scope", lambda: ValueSet(active_domains(warehouse)), TABLES
    )


def product_domains(warehouse: Warehouse) -> DataFrame:
    """Return the site, id and domain of every catalog product."""
    return warehouse["catalog_products"].select(*PRODUCT_KEY, DOMAIN)


def parse_parent_id() -> Column:
    """Parse the parent id, using the product's own id if it has no parent and null if malformed."""
    no_parent = F.col("prd_parent_id").isNull()
    return F.when(no_parent, F.col("prd_product_id")).otherwise(
        parse_product_id("prd_parent_id")
    )


def active_products(warehouse: Warehouse) -> DataFrame:
    """Enrich each active status row with the product's name, catalog domain and parent id."""
    status = active_status(warehouse).select(
        *PRODUCT_KEY, utc_date(ARRIVAL_TIME).alias("last_upd")
    )
    details = warehouse["catalog_products"].select(
        *PRODUCT_KEY, "prd_name", DOMAIN, parse_parent_id().alias("parent_id")
    )
    return skew_join(status, details, PRODUCT_KEY, hot=hot_products(warehouse)).select(
        "prd_product_id", SITE, "prd_name", DOMAIN, "parent_id", "last_upd"
    )


def malformed_parents(warehouse: Warehouse) -> DataFrame:
    """Return active products whose parent code cannot be parsed into a numeric id."""
    malformed = warehouse["catalog_products"].filter(parse_parent_id().isNull())
    active_malformed = malformed.join(active_keys(warehouse), PRODUCT_KEY, "left_semi")
    return active_malformed.select(*PRODUCT_KEY, "prd_parent_id")


def warn_of_malformed_parents(malformed: DataFrame) -> None:
    """Log a warning with the row count and an example if `malformed_parents` returned any rows."""
    count, example = malformed.agg(
        F.count("*"), F.min(F.struct(*malformed.columns))
    ).first()
    if count:
        log.warning(
            "%d active products have a malformed parent id, e.g. %s",
            count,
            tuple(example),
        )


def products_in_scope(warehouse: Warehouse) -> DataFrame:
    """Return all catalog products in active domains, regardless of status, with their product code."""
    code = product_code(SITE, F.col("prd_product_id")).alias(PRODUCT_CODE)
    products = domain_scope(warehouse).keep(warehouse["catalog_products"], DOMAIN)
    return products.select(DOMAIN, *PRODUCT_KEY, "prd_name", code, "prd_parent_id")


def hierarchy(warehouse: Warehouse) -> DataFrame:
    """Return in-scope products with their parent and competition status.

    Status rows in any state are collapsed into one row per product and day, and `copies` holds
    the row multiplicity.
    """
    products = products_in_scope(warehouse)
    parents = products.selectExpr(
        f"{PRODUCT_CODE} AS prd_parent_id",
        "prd_product_id AS par_id",
        "prd_name AS par_name",
    )
    updates = count_by(
        warehouse["product_status"],
        *PRODUCT_KEY,
        utc_date(ARRIVAL_TIME).alias("last_upd"),
    )
    return (
        skew_join(
            products, parents, ["prd_parent_id"], hot=hot_parents(warehouse)["code"]
        )
        .join(updates, PRODUCT_KEY, "left")
        .select(
            PRODUCT_CODE,
            DOMAIN,
            *PRODUCT_KEY,
            "prd_name",
            F.coalesce("par_id", "prd_product_id").alias("par_id"),
            F.coalesce("par_name", "prd_name").alias("par_name"),
            F.nvl2("par_id", F.lit("child"), F.lit("parent")).alias("rama"),
            F.nvl2("copies", F.lit("bb"), F.lit("no bb")).alias("status_bb"),
            "last_upd",
            join_multiplicity("copies").alias("copies"),
        )
    )


def product_dimension(warehouse: Warehouse) -> DataFrame:
    """Return the deduplicated `hierarchy`, staged once per run and shared across the core mart."""

    def build() -> DataFrame:
        # Repartition by product so the aggregation and the window functions share one shuffle.
        repartitioned = hierarchy(warehouse).repartition(*PRODUCT_KEY)
        grouped = repartitioned.groupBy(*PRODUCT_KEY, PRODUCT_CODE, DOMAIN, *ATTRIBUTES)
        deduplicated = grouped.agg(F.sum("copies").alias("copies"))
        product_window = Window.partitionBy(*PRODUCT_KEY)
        window_cols = {
            "hierarchy_rows": F.sum("copies").over(product_window),
            "is_first": F.row_number().over(product_window.orderBy(*ATTRIBUTES)) == 1,
        }
        return stage(deduplicated.withColumns(window_cols))

    return warehouse.shared("product_dimension", build, TABLES)


def product_codes(warehouse: Warehouse) -> DataFrame:
    """Return one row per in-scope product with its code, `catalog_domain` and `hierarchy_rows`."""
    first_rows = product_dimension(warehouse).filter("is_first")
    return first_rows.selectExpr(
        *PRODUCT_KEY, PRODUCT_CODE, f"{DOMAIN} AS catalog_domain", "hierarchy_rows"
    )
