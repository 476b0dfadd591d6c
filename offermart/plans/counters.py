"""Total, paid and cancelled catalog orders per creation date and product since launch.

The mart counts an order once per combination of bid line, settled payment and product hierarchy
row. This multiplicity is computed by multiplying counts, without materializing the join fan-out.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermart.functions.dates import utc_midnight, within
from offermart.functions.measures import sum_columns, join_multiplicity, total
from offermart.operators.bags import scale_measures, union_all, count_by
from offermart.operators.joins import filter_by_keys, skew_join
from offermart.params import Params
from offermart.plans import catalog
from offermart.plans.catalog import PRODUCT_CODE
from offermart.plans.core import KEY
from offermart.sources.schemas import ARRIVAL_TIME, DOMAIN, ORDER, SALE_DAY, SITE
from offermart.sources.slices import filter_current_snapshot, is_settled
from offermart.sources.warehouse import Warehouse

COUNTERS = ["orders_totales", "orders_paid", "orders_cancelled", "cancelled_by_seller"]

# The cause that the order system records for seller-initiated cancellations.
SELLER_REFUND = "Seller has refunded all the payments"

# Up to this many days, there are few enough orders that filtering by order id before shuffling pays off.
_MAX_FILTER_DAYS = 31
_OUTCOMES = COUNTERS[1:]
_ORDER_COLUMNS = ["tim_day", SITE, *_OUTCOMES]
_LINE_COLUMNS = ["bid_site", PRODUCT_CODE, DOMAIN]
_TABLES = ["bids", "purchase_orders", "payments", *catalog.TABLES]


def order_counters(
    warehouse: Warehouse, params: Params, creation_dates: Collection[date] | None = None
) -> DataFrame:
    """Compute the mart's four order counters, optionally restricted to `creation_dates`."""
    warehouse.check(_TABLES)
    orders, payments = _read_orders(warehouse), _read_payments(warehouse, params)
    lines = _catalog_lines(warehouse, params).drop(SALE_DAY, ARRIVAL_TIME)
    if creation_dates is not None:
        orders = orders.filter(F.col("tim_day").isin(sorted(creation_dates)))
        if len(creation_dates) <= _MAX_FILTER_DAYS:
            payments, lines = (
                filter_by_keys(df, orders.select(ORDER)) for df in (payments, lines)
            )
    settled_lines = skew_join(
        lines, _join_payment_counts(orders, payments), [ORDER], "inner"
    )
    return _aggregate_counters(warehouse, settled_lines, F.col("payments"))


def distinct_order_counters(warehouse: Warehouse, params: Params) -> DataFrame:
    """Compute the counters over distinct orders per group, with the mart's overcount as `surplus`."""
    warehouse.check(_TABLES)
    lines = _catalog_lines(warehouse, params).drop(SALE_DAY, ARRIVAL_TIME)
    normalized = _nullify_inactive_domains(warehouse, lines)
    per_order = (
        skew_join(
            normalized,
            _product_lookup(warehouse),
            ["bid_site", PRODUCT_CODE],
            probe=lines,
        )
        .groupBy(ORDER, "prd_product_id", DOMAIN)
        .agg(F.sum(join_multiplicity("hierarchy_rows")).alias("lines"))
    )
    orders = _join_payment_counts(
        _read_orders(warehouse), _read_payments(warehouse, params)
    )
    return (
        skew_join(per_order, orders, [ORDER], "inner", probe=lines)
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("orders_totales"),
            *(F.count_if(outcome).alias(outcome) for outcome in _OUTCOMES),
            F.sum(F.col("lines") * F.col("payments") - 1).alias("surplus"),
        )
    )


def get_incremental_facts(
    warehouse: Warehouse, params: Params, previous_run: date | None
) -> DataFrame:
    """Return order facts that became eligible since `previous_run`, or all eligible facts if None.

    Each order has one row with its `payments` count, plus its date, site and outcome if those are
    new, and one row per product and domain with its `lines` count. Filters are pushed down to the
    scans, so files without newly arrived rows or newly eligible dates are skipped.
    """
    warehouse.check(_TABLES)

    def filter_new(df: DataFrame, date_col: str | None) -> DataFrame:
        df = df.filter(
            _is_known_as_of(params.run_date, date_col) & F.col(ORDER).isNotNull()
        )
        return (
            df
            if previous_run is None
            else df.filter(~_is_known_as_of(previous_run, date_col))
        )

    dfs = [
        filter_new(_read_orders(warehouse), None),
        filter_new(_read_payments(warehouse, params), "pay_move_date"),
    ]
    payment_count = F.count("pay_move_date").alias("payments")
    orders = union_all(dfs).groupBy(ORDER).agg(*_order_aggregates(), payment_count)
    lines = count_by(
        filter_new(_catalog_lines(warehouse, params), SALE_DAY),
        ORDER,
        *_LINE_COLUMNS,
        name="lines",
    )
    return union_all([orders, lines])


def compute_counter_deltas(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Compute the counter increments for the new facts from `get_incremental_facts`.

    `facts` must also include all earlier facts for the same orders, flagged by `is_old`. Each line
    contributes its order's current payment count minus the payments already counted for that line.
    """
    is_old = F.col("is_old")
    orders = (
        facts.filter("lines IS NULL")
        .groupBy(ORDER)
        .agg(
            *_order_aggregates(),
            F.sum("payments").alias("payments"),
            total("payments", is_old).alias("old_payments"),
            F.bool_or(is_old & F.col("tim_day").isNotNull()).alias("old_order"),
        )
        .filter("tim_day IS NOT NULL")
    )
    lines = facts.filter("lines > 0").select(ORDER, *_LINE_COLUMNS, "lines", "is_old")
    counted_payments = F.when(
        is_old & F.col("old_order"), F.col("old_payments")
    ).otherwise(0)
    delta = F.col("lines") * (F.col("payments") - counted_payments)
    return _aggregate_counters(
        warehouse, skew_join(lines, orders, [ORDER], "inner").filter(delta > 0), delta
    )


def _order_aggregates() -> list[Column]:
    return [F.max(name).alias(name) for name in _ORDER_COLUMNS]


def _aggregate_counters(
    warehouse: Warehouse, lines: DataFrame, weight: Column
) -> DataFrame:
    # Pre-aggregate so the product lookup joins only one row per product, day, site and domain.
    totals_by_code = (
        _nullify_inactive_domains(warehouse, lines)
        .groupBy("tim_day", SITE, "bid_site", PRODUCT_CODE, DOMAIN)
        .agg(
            F.sum(weight).alias("orders_totales"),
            *(
                F.sum(F.when(F.col(outcome), weight)).alias(outcome)
                for outcome in _OUTCOMES
            ),
        )
    )
    joined = totals_by_code.join(
        _product_lookup(warehouse), ["bid_site", PRODUCT_CODE], "left"
    )
    return (
        scale_measures(joined, COUNTERS, by="hierarchy_rows")
        .groupBy(*KEY)
        .agg(*sum_columns(COUNTERS))
    )


def _is_known_as_of(run_date: date, date_col: str | None) -> Column:
    has_arrived = F.col(ARRIVAL_TIME) < utc_midnight(run_date)
    return (
        has_arrived if date_col is None else has_arrived & (F.col(date_col) < run_date)
    )


def _catalog_lines(warehouse: Warehouse, params: Params) -> DataFrame:
    is_catalog_order = (F.col("ite_catalog_listing") == 1) & F.col(ORDER).isNotNull()
    in_range = within(SALE_DAY, params.since_launch)
    bids = filter_current_snapshot(warehouse["bids"], params).filter(
        is_catalog_order & in_range
    )
    return bids.selectExpr(
        ORDER,
        f"{SITE} AS bid_site",
        f"ite_catalog_product_id_str AS {PRODUCT_CODE}",
        DOMAIN,
        SALE_DAY,
        ARRIVAL_TIME,
    )


def _read_payments(warehouse: Warehouse, params: Params) -> DataFrame:
    settled_since_launch = is_settled() & within("pay_move_date", params.since_launch)
    return (
        warehouse["payments"]
        .filter(settled_since_launch)
        .select(ORDER, "pay_move_date", ARRIVAL_TIME)
    )


def _read_orders(warehouse: Warehouse) -> DataFrame:
    status = F.col("odr_status_id")
    return warehouse["purchase_orders"].select(
        F.col("odr_order_id").alias(ORDER),
        F.col("odr_created_dt").alias("tim_day"),
        SITE,
        (status == "paid").alias("orders_paid"),
        (status == "cancelled").alias("orders_cancelled"),
        (F.col("odr_cancel_cause_id") == SELLER_REFUND).alias("cancelled_by_seller"),
        ARRIVAL_TIME,
    )


def _join_payment_counts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    return orders.drop(ARRIVAL_TIME).join(
        count_by(payments, ORDER, name="payments"), ORDER
    )


def _nullify_inactive_domains(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    return catalog.domain_scope(warehouse).blank_others(lines, DOMAIN)


def _product_lookup(warehouse: Warehouse) -> DataFrame:
    # Products are joined on the bid's site, but rows are reported under the order's site.
    return catalog.product_codes(warehouse).withColumnRenamed(SITE, "bid_site")
