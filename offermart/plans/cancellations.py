"""Cancelled GMV and service cases over the last 90 days, by seller segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermart.functions.measures import in_catalog, line_value, or_zero, total
from offermart.operators.joins import HotKeys, profile_hot_keys, skew_join
from offermart.operators.periods import count_covering_periods
from offermart.params import Params
from offermart.plans import catalog
from offermart.sources.schemas import DOMAIN, ORDER, SALE_DAY, SELLER, SITE
from offermart.sources.slices import filter_qualifying_sales
from offermart.sources.warehouse import Warehouse

WINDOW_DAYS = 90

# Segment labels: brand stores, sellers with an advisor, and all other sellers.
OFFICIAL_STORE = "TIENDA OFICIAL"
MANAGED_PORTFOLIO = "CARTERA GESTIONADA"
LONG_TAIL = "LONG TAIL"

_STORE = "ite_official_store_id"


def recent_sales(warehouse: Warehouse, params: Params) -> DataFrame:
    """Return qualifying sales in active domains for the last 90 days."""
    sales = filter_qualifying_sales(
        warehouse["bids"], params, params.last_days(WINDOW_DAYS)
    ).select(
        SALE_DAY,
        SITE,
        DOMAIN,
        ORDER,
        _STORE,
        "bid_quantity_ok",
        "bid_current_price",
        SELLER,
        "ite_catalog_listing",
    )
    return catalog.domain_scope(warehouse).keep(sales, DOMAIN)


def with_segment(
    warehouse: Warehouse, sales: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the seller segment as of the sale date (`segmento`) and the row multiplicity (`copies`).

    The marts count a sale once per portfolio period covering its date, or once if none matches.
    """
    sales_with_periods = count_covering_periods(
        sales.withColumn("store", or_zero(_STORE)),
        warehouse["seller_portfolio"].withColumnRenamed(_STORE, "store"),
        [SELLER, "store"],
        day=SALE_DAY,
        first="fecha_desde",
        last="fecha_hasta",
        name="periods",
        hot=hot_keys,
    )
    store = F.col("store")
    period_count = F.col("periods")
    segment = (
        F.when(store > 0, OFFICIAL_STORE)
        .when((store == 0) & (period_count > 0), MANAGED_PORTFOLIO)
        .otherwise(LONG_TAIL)
    )
    multiplicity = F.greatest(period_count, F.lit(1))
    return sales_with_periods.select(
        *sales.columns, segment.alias("segmento"), multiplicity.alias("copies")
    )


def issue_counts(warehouse: Warehouse, *kinds: str) -> DataFrame:
    """Count issues of the given kinds per order and site, with one `<kind>s` column per kind."""
    issue_kind = F.col("issue_kind")
    issues = warehouse["order_issues"].filter(issue_kind.isin(*kinds))
    counts = (F.count_if(issue_kind == kind).alias(f"{kind}s") for kind in kinds)
    return issues.groupBy(ORDER, SITE).agg(*counts)


def cancellations_mart(warehouse: Warehouse, params: Params) -> DataFrame:
    """Aggregate GMV, cancelled GMV, orders and orders with cases by day, site, domain and segment.

    Each sale is counted once per combination of its portfolio periods, cancellations and cases.
    """
    warehouse.check(["bids", "order_issues", "seller_portfolio", *catalog.TABLES])
    sales = recent_sales(warehouse, params)
    issues = issue_counts(warehouse, "cancellation", "case")
    hot_keys = profile_hot_keys(
        sales, {"store": [SELLER, or_zero(_STORE)], "order": [ORDER, SITE]}
    )
    segmented_sales = with_segment(warehouse, sales, hot_keys["store"])
    lines = skew_join(segmented_sales, issues, [ORDER, SITE], hot=hot_keys["order"])
    one = F.lit(1)
    multiplicity = (
        F.col("copies") * F.greatest("cancellations", one) * F.greatest("cases", one)
    )
    gmv = line_value("bid_current_price") * multiplicity
    is_cancelled = F.col("cancellations") > 0
    has_case = F.col("cases") > 0
    has_order = F.col(ORDER).isNotNull()
    is_catalog_sale = in_catalog()
    return lines.groupBy(SALE_DAY, SITE, DOMAIN, "segmento").agg(
        total(gmv).alias("gmv_domains_active"),
        total(gmv, is_cancelled).alias("gmv_domains_active_cancelled"),
        total(gmv, is_catalog_sale).alias("gmv_bb"),
        total(gmv, is_catalog_sale & is_cancelled).alias("gmv_bb_cancelled"),
        total(multiplicity, has_order).alias("orders_domains_active"),
        total(multiplicity, has_case).alias("orders_cases_domains_active"),
        total(multiplicity, is_catalog_sale & has_order).alias("orders_bb"),
        total(multiplicity, is_catalog_sale & has_case).alias("orders_cases_bb"),
    )
