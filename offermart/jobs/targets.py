"""Schemas and partitioning of the reporting tables."""

from __future__ import annotations

from offermart.plans.catalog import PRODUCT_CODE
from offermart.plans.counters import COUNTERS
from offermart.plans.orders import CATALOG_STATUSES
from offermart.sinks.table import TableSpec
from offermart.sources.schemas import (
    DOMAIN,
    MONEY_TYPE,
    ORDER,
    PRICE_TYPE,
    SALE_DAY,
    SELLER,
    SITE,
    Columns,
)


def _count_columns(*names: str) -> Columns:
    return dict.fromkeys(names, "bigint")


def _money_columns(*names: str) -> Columns:
    return dict.fromkeys(names, MONEY_TYPE)


_DAY_AND_DOMAIN = {SALE_DAY: "date", SITE: "string", DOMAIN: "string"}
_DAY_AND_PRODUCT = {
    "tim_day": "date",
    SITE: "string",
    "prd_product_id": "bigint",
    DOMAIN: "string",
}
_DAY_AND_FORCED_LISTING = {
    SALE_DAY: "date",
    SITE: "string",
    "ite_dom_domain_id": "string",
    "ite_item_id": "bigint",
}

CORE_MART_COUNTERS = TableSpec(
    "core_mart_counters",
    {**_DAY_AND_PRODUCT, **_count_columns(*COUNTERS)},
    partition_by=("tim_day",),
    key=tuple(_DAY_AND_PRODUCT),
)

CORE_MART = TableSpec(
    "core_mart",
    {
        **_DAY_AND_PRODUCT,
        "prd_name": "string",
        "par_id": "bigint",
        "last_upd": "date",
        "par_name": "string",
        "rama": "string",
        "status_bb": "string",
        **_count_columns("nols_site", "nols_bb"),
        **_money_columns("gmv_site", "gmv_bb", "gmv_prod"),
        **_count_columns(
            "si_site", "si_bb", "si_prod", "sellers_site", "sellers_bb", "sellers_prod"
        ),
        **_count_columns(*COUNTERS, "ll", "ll_bb", "ls", "ls_bb"),
    },
    partition_by=("tim_day",),
    annex=CORE_MART_COUNTERS,
)

ORDER_COUNTERS = TableSpec(
    "order_counters",
    {**_DAY_AND_PRODUCT, **_count_columns(*COUNTERS)},
    partition_by=("tim_day",),
)

ORDER_FACTS = TableSpec(
    "order_counter_facts",
    {
        ORDER: "bigint",
        "tim_day": "date",
        SITE: "string",
        **dict.fromkeys(COUNTERS[1:], "boolean"),
        **dict.fromkeys(["bid_site", PRODUCT_CODE, DOMAIN], "string"),
        **_count_columns("payments", "lines"),
        "run_date": "date",
    },
    partition_by=("run_date",),
)

PRODUCT_SNAPSHOT = TableSpec(
    "product_snapshot",
    {
        SITE: "string",
        DOMAIN: "string",
        "prd_product_id": "bigint",
        "prd_name": "string",
        "prd_parent_id": "bigint",
        "par_name": "string",
        "ite_winner_bb": "bigint",
        "precio_win_bb": PRICE_TYPE,
        **_count_columns("ls", "ls_bb", "ll", "ll_bb"),
        **_money_columns("gmv", "gmv_lc", "gmv_bb", "gmv_bb_lc"),
        **_count_columns("si", "si_bb"),
        "precio_vip": PRICE_TYPE,
        "precio_comp": PRICE_TYPE,
    },
)

MALFORMED_PARENTS = TableSpec(
    "malformed_parents",
    {SITE: "string", "prd_product_id": "bigint", "prd_parent_id": "string"},
)

READINESS_HISTORY = TableSpec(
    "readiness_history",
    {
        **_DAY_AND_DOMAIN,
        **_count_columns("bb_ready", "bb_with_offer", "bb_with_winner"),
    },
    partition_by=(SALE_DAY,),
)

ORDERS_MART = TableSpec(
    "orders_mart",
    {
        **_DAY_AND_DOMAIN,
        "bid_sell_rep_level": "string",
        "segmento": "string",
        "mapp_mobile_flag": "int",
        **_count_columns(*(f"si_{status}" for status in CATALOG_STATUSES)),
        **_money_columns(*(f"gmv_{status}" for status in CATALOG_STATUSES)),
    },
    partition_by=(SALE_DAY,),
)

SELLERS_LISTINGS = TableSpec(
    "sellers_listings",
    {
        **_DAY_AND_DOMAIN,
        **_count_columns(
            "ll", "ll_bb", "ls", "ls_bb", "ll_optineables", "ls_optineables"
        ),
    },
    partition_by=(SALE_DAY,),
)

CANCELLATIONS = TableSpec(
    "cancellations",
    {
        **_DAY_AND_DOMAIN,
        "segmento": "string",
        **_money_columns("gmv_domains_active", "gmv_domains_active_cancelled"),
        **_money_columns("gmv_bb", "gmv_bb_cancelled"),
        **_count_columns("orders_domains_active", "orders_cases_domains_active"),
        **_count_columns("orders_bb", "orders_cases_bb"),
    },
    partition_by=(SALE_DAY,),
)

FORCED_STATUS_HISTORY = TableSpec(
    "forced_status_history",
    {**_DAY_AND_DOMAIN, "ite_item_status": "string", "items": "bigint"},
    partition_by=(SALE_DAY,),
)

ADVISOR_TARGETS = TableSpec(
    "advisor_targets",
    {
        "tim_day": "date",
        SITE: "string",
        SELLER: "bigint",
        DOMAIN: "string",
        "cus_nickname": "string",
        "asesor": "string",
        "asesor_id": "bigint",
        "tipofoco": "string",
        "ite_item_id": "bigint",
        "ite_item_title": "string",
        "optineable": "double",
        "en_bb": "double",
    },
)

FORCED_ORDERS_REPORT = TableSpec(
    "forced_orders_report",
    {
        **_DAY_AND_FORCED_LISTING,
        "ite_item_status": "string",
        "site_bb": "string",
        "si": "bigint",
        "gmv": MONEY_TYPE,
    },
)

FORCED_CLAIMS_REPORT = TableSpec(
    "forced_claims_report",
    {
        **_DAY_AND_FORCED_LISTING,
        "site_bb": "string",
        "cla_reason_detail": "string",
        "cant_cases": "bigint",
        "gmv_bb": MONEY_TYPE,
    },
)
