"""Declared schemas of the warehouse tables, and DataFrame schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

PRICE_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(38,2)"

# Columns and keys shared across tables. Product and listing IDs are unique only within a site.
SITE = "sit_site_id"
DOMAIN = "dom_domain_id"
SELLER = "cus_cust_id_sel"
ORDER = "ord_order_id"
SALE_DAY = "tim_day_winning_date"
ARRIVAL_TIME = "aud_ins_dt"
PRODUCT_KEY = [SITE, "prd_product_id"]
LISTING_KEY = [SITE, "ite_item_id"]

SOURCE_SCHEMAS: Mapping[str, Columns] = {
    "bids": {
        "ord_order_id": "bigint",
        "sit_site_id": "string",
        "photo_id": "string",
        "tim_day_winning_date": "date",
        "cus_cust_id_sel": "bigint",
        "ite_item_id": "bigint",
        "ite_variation_id": "bigint",
        "ctlg_prod_id": "bigint",
        "ite_catalog_product_id_str": "string",
        "dom_domain_id": "string",
        "bid_quantity_ok": "int",
        "bid_site_current_price": PRICE_TYPE,
        "bid_base_current_price": PRICE_TYPE,
        "bid_current_price": PRICE_TYPE,
        "ite_gmv_flag": "int",
        "mkt_marketplace_id": "string",
        "ite_catalog_listing": "int",
        "ite_var_opt_elegible": "int",
        "ite_var_opt_already_opted_in": "int",
        "ite_official_store_id": "bigint",
        "bid_sell_rep_level": "string",
        "mapp_app_id": "string",
        "aud_ins_dt": "timestamp",
    },
    "purchase_orders": {
        "odr_order_id": "bigint",
        "sit_site_id": "string",
        "odr_created_dt": "date",
        "odr_status_id": "string",
        "odr_cancel_cause_id": "string",
        "aud_ins_dt": "timestamp",
    },
    "payments": {
        "ord_order_id": "bigint",
        "pay_move_date": "date",
        "pay_status_id": "string",
        "aud_ins_dt": "timestamp",
    },
    "order_issues": {
        "ord_order_id": "bigint",
        "sit_site_id": "string",
        "issue_kind": "string",
        "opened_dt": "date",
        "cla_reason_detail": "string",
        "aud_ins_dt": "timestamp",
    },
    "listings": {
        "ite_item_id": "bigint",
        "sit_site_id": "string",
        "photo_id": "string",
        "ctlg_prod_id": "bigint",
        "ite_dom_domain_id": "string",
        "ite_item_title": "string",
        "ite_auction_start": "date",
        "ite_catalog_listing": "int",
        "ite_current_price": PRICE_TYPE,
        "ite_status": "string",
        "ite_item_status": "string",
        "ite_ll_flag": "int",
        "ite_condition": "string",
        "ite_referrer_id": "bigint",
        "parent_item_id": "bigint",
        "parent_var_id": "bigint",
    },
    "live_listings": {
        "tim_day": "date",
        "sit_site_id": "string",
        "cus_cust_id_sel": "bigint",
        "ctlg_prod_id": "bigint",
        "dom_domain_id": "string",
        "livelistings": "bigint",
        "livelistings_catalog": "bigint",
    },
    "optin_history": {
        "tim_day": "date",
        "sit_site_id": "string",
        "ite_item_id": "bigint",
        "ite_var_id": "bigint",
        "cus_cust_id_sel": "bigint",
        "ctlg_prod_id": "bigint",
        "ite_opt_elegible": "int",
        "ite_var_opt_ready_for_optin": "int",
        "ite_var_opt_competing": "int",
    },
    "catalog_products": {
        "prd_product_id": "bigint",
        "sit_site_id": "string",
        "prd_name": "string",
        "dom_domain_id": "string",
        "prd_parent_id": "string",
        "comp_prices": f"array<struct<photo_id:string,comp_item_price:{PRICE_TYPE}>>",
    },
    "product_status": {
        "prd_product_id": "bigint",
        "sit_site_id": "string",
        "status": "string",
        "aud_ins_dt": "timestamp",
        "dom_domain_id": "string",
        "ite_item_id_winner": "bigint",
        "ite_price_winner": PRICE_TYPE,
    },
    "sellers": {
        "cus_cust_id": "bigint",
        "cus_nickname": "string",
        "seller_segmento": "string",
    },
    "seller_portfolio": {
        "cus_cust_id_sel": "bigint",
        "sit_site_id": "string",
        "ite_official_store_id": "bigint",
        "fecha_desde": "date",
        "fecha_hasta": "date",
        "asesor": "string",
        "asesor_id": "bigint",
        "tipofoco": "string",
    },
    "apps": {
        "mapp_app_id": "string",
        "mapp_app_desc": "string",
        "mapp_app_type": "string",
        "mapp_mobile_flag": "int",
    },
}


class SchemaError(ValueError):
    """Raised when a table is missing or doesn't match its declared schema."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def validate_columns(
    table: str, df: DataFrame, expected: Columns, *, allow_extra: bool
) -> None:
    """Raise a `SchemaError` listing any missing, mistyped or disallowed extra columns in `df`."""
    actual = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = [
        (
            f"{name} is {actual[name]}, not {dtype}"
            if name in actual
            else f"{name} is missing"
        )
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]
    if not allow_extra:
        errors += [f"{name} is not declared" for name in actual if name not in expected]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
