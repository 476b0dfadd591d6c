"""Generate a small random warehouse with the data quality issues allowed in the sources.

All data is synthetic. IDs are drawn from small ranges to force key collisions, with about a third
of the rows skewed to the first value. Nullable columns are often null, and rows are duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path
from random import Random
from typing import Any

from offermart.functions.dates import utc_midnight
from tests.support import FORCING_TOOL_ID, money, write_sources

Row = dict[str, Any]

_RUN_DATE = date(2020, 3, 1)
_SITES = ["MLA", "MLA", "MLB", "MLC", "MLA "]
_DOMAINS = ["PHONES", "SHOES", "TENTS", "phones", "", "DORMANT"]
_SNAPSHOT_IDS = [
    "TODATE",
    "TODATE",
    "TODATE",
    "TODATE",
    "M-1",
    "todate",
    "",
    "a/b=c%20*",
]
_PRODUCTS = range(1, 25)
_ITEMS = range(1, 41)
_SELLERS = range(1, 9)
_ORDERS = range(1, 301)
_PRICES = [
    money(amount) for amount in (10, 0, 0.01, 7.5, 10, 19.99, 250, -3, 9_999_999_999.99)
]
# Days before the run date, concentrated at the boundaries of each job's lookback windows.
_DAY_OFFSETS = [1, 1, 1, -1, 0, 2, 3, 4, 7, 8, 14, 15, 16, 29, 30, 31, 32]
_DAY_OFFSETS += [60, 79, 80, 89, 90, 91, 92, 278, 279]


class _RandomDataGenerator(Random):
    def pick(self, values: Sequence) -> Any:
        return values[0] if self.random() < 0.3 else self.choice(values)

    def maybe(self, values: Sequence) -> Any:
        return None if self.random() < 0.12 else self.pick(values)

    def day(self, day_offsets: Sequence[int] = _DAY_OFFSETS) -> date:
        return _RUN_DATE - timedelta(self.choice(day_offsets))

    def arrival(self) -> Any:
        return utc_midnight(self.day()) + timedelta(
            microseconds=self.choice([0, 0, -1, 10**10])
        )

    def rows(
        self, count: int, row_factory: Callable[[_RandomDataGenerator], Row]
    ) -> list[Row]:
        return self.with_repeats([row_factory(self) for _ in range(count)])

    def with_repeats(self, rows: list[Row]) -> list[Row]:
        rows = rows + self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows)
        return rows


def write_messy_sources(folder: Path, seed: int) -> str:
    dice = _RandomDataGenerator(seed)
    sites = sorted(set(_SITES))
    return write_sources(
        folder,
        bids=dice.rows(5000, _make_bid),
        purchase_orders=[
            _make_order(dice, order_id) for order_id in _ORDERS if order_id % 11
        ],
        payments=dice.rows(450, _make_payment),
        order_issues=dice.rows(400, _make_issue),
        listings=dice.with_repeats(
            [
                _make_listing(dice, site, item_id, snapshot_id)
                for site in sites
                for item_id in _ITEMS
                for snapshot_id in ("TODATE", "M-1", "")
                if dice.random() < 0.85
            ]
        ),
        live_listings=dice.rows(1200, _make_live_count),
        optin_history=dice.rows(3000, _make_optin),
        catalog_products=[
            _make_product(dice, site, product_id)
            for site in sites
            for product_id in _PRODUCTS
            if product_id == 1 or dice.random() < 0.8
        ],
        product_status=dice.rows(150, _make_status),
        sellers=dice.rows(10, _make_seller),
        seller_portfolio=dice.rows(60, _make_period),
        apps=dice.rows(12, _make_app),
    )


def _make_code(dice: _RandomDataGenerator) -> str | None:
    product_id = dice.pick(_PRODUCTS)
    valid_codes = [f"{site.strip()}{product_id}" for site in _SITES] * 3
    malformed_codes = [
        "",
        "MLA",
        f"mla{product_id}",
        f"MLA0{product_id}",
        f"MLA{product_id}\n",
        "MLA" + "9" * 19,
    ]
    return dice.maybe(
        valid_codes
        + malformed_codes
        + [f"MLA-{product_id}", f"MLA {product_id}", "MLA٣"]
    )


def _make_bid(dice: _RandomDataGenerator) -> Row:
    return {
        "ord_order_id": dice.maybe(range(1, 321)),
        "sit_site_id": dice.pick(_SITES),
        "photo_id": dice.pick(_SNAPSHOT_IDS),
        "tim_day_winning_date": dice.day(),
        "cus_cust_id_sel": dice.pick(_SELLERS),
        "ite_item_id": dice.pick(_ITEMS),
        "ite_variation_id": dice.maybe([0, 1, 2]),
        "ctlg_prod_id": dice.maybe(_PRODUCTS),
        "ite_catalog_product_id_str": _make_code(dice),
        "dom_domain_id": dice.maybe(_DOMAINS),
        "bid_quantity_ok": dice.maybe([1, 2, 3, 0, -1, 100_000]),
        "bid_site_current_price": dice.maybe(_PRICES),
        "bid_base_current_price": dice.maybe(_PRICES),
        "bid_current_price": dice.maybe(_PRICES),
        "ite_gmv_flag": dice.maybe([1, 1, 1, 1, 0]),
        "mkt_marketplace_id": dice.maybe(["TM", "TM", "TM", "TM", "tm"]),
        "ite_catalog_listing": dice.maybe([1, 0, 0, 2]),
        "ite_var_opt_elegible": dice.maybe([0, 1]),
        "ite_var_opt_already_opted_in": dice.maybe([0, 1]),
        "ite_official_store_id": dice.maybe([0, 5, -1]),
        "bid_sell_rep_level": dice.maybe(["green", "red"]),
        "mapp_app_id": dice.maybe(["1", "01", "2", "-1", "x"]),
        "aud_ins_dt": dice.arrival(),
    }


def _make_order(dice: _RandomDataGenerator, order_id: int) -> Row:
    return {
        "odr_order_id": order_id,
        "sit_site_id": dice.pick(_SITES),
        "odr_created_dt": dice.day(),
        "odr_status_id": dice.maybe(["paid", "cancelled", "PAID", "confirmed"]),
        "odr_cancel_cause_id": dice.maybe(
            ["other", "Seller has refunded all the payments"]
        ),
        "aud_ins_dt": dice.arrival(),
    }


def _make_payment(dice: _RandomDataGenerator) -> Row:
    return {
        "ord_order_id": dice.maybe(range(1, 331)),
        "pay_move_date": dice.maybe([dice.day()]),
        "pay_status_id": dice.maybe(["approved", "refunded", "rejected", "Approved"]),
        "aud_ins_dt": dice.arrival(),
    }


def _make_issue(dice: _RandomDataGenerator) -> Row:
    return {
        "ord_order_id": dice.maybe(range(1, 311)),
        "sit_site_id": dice.pick(_SITES),
        "issue_kind": dice.pick(["claim", "case", "cancellation", "Claim"]),
        "opened_dt": dice.day(),
        "cla_reason_detail": dice.maybe(["late", "Late", "", None, "～", "\U0001f4e6"]),
        "aud_ins_dt": dice.arrival(),
    }


def _make_listing(
    dice: _RandomDataGenerator, site: str, item_id: int, snapshot_id: str
) -> Row:
    if item_id % 4 == 0:
        dice = _RandomDataGenerator(f"the same in every photo: {site}{item_id}")
    titles = [
        "Phone A1",
        " phone  a1",
        'Tent, "large"',
        "two\nlines",
        "",
        " ",
        "n/a",
        "é\\",
    ]
    return {
        "ite_item_id": item_id,
        "sit_site_id": site,
        "photo_id": snapshot_id,
        "ctlg_prod_id": dice.maybe(range(1, 9)),
        "ite_dom_domain_id": dice.maybe(_DOMAINS),
        "ite_item_title": dice.maybe(titles),
        "ite_auction_start": dice.maybe([dice.day()]),
        "ite_catalog_listing": dice.maybe([0, 1, 1]),
        "ite_current_price": dice.maybe(_PRICES),
        "ite_status": dice.maybe(["active", "active", "active", "paused"]),
        "ite_item_status": dice.maybe(["active", "closed"]),
        "ite_ll_flag": dice.maybe([1, 1, 1, 0]),
        "ite_condition": dice.maybe(["new", "new", "new", "used"]),
        "ite_referrer_id": dice.maybe([FORCING_TOOL_ID, FORCING_TOOL_ID + 1]),
        "parent_item_id": dice.maybe(range(1, 46)),
        "parent_var_id": dice.maybe([0, 1]),
    }


def _make_live_count(dice: _RandomDataGenerator) -> Row:
    return {
        "tim_day": dice.day(_DAY_OFFSETS[:17]),
        "sit_site_id": dice.pick(_SITES),
        "cus_cust_id_sel": dice.pick(_SELLERS),
        "ctlg_prod_id": dice.maybe(_PRODUCTS),
        "dom_domain_id": dice.maybe(_DOMAINS),
        "livelistings": dice.maybe([1, 0, 4]),
        "livelistings_catalog": dice.maybe([0, 1, 2, -1]),
    }


def _make_optin(dice: _RandomDataGenerator) -> Row:
    return {
        "tim_day": dice.day([1, 1, 1, *range(36)]),
        "sit_site_id": dice.pick(_SITES),
        "ite_item_id": dice.pick(range(1, 46)),
        "ite_var_id": dice.pick([0, 1]),
        "cus_cust_id_sel": dice.pick(_SELLERS),
        "ctlg_prod_id": dice.maybe(_PRODUCTS),
        "ite_opt_elegible": dice.maybe([1, 0]),
        "ite_var_opt_ready_for_optin": dice.maybe([0, 1]),
        "ite_var_opt_competing": dice.maybe([0, 1]),
    }


def _make_product(dice: _RandomDataGenerator, site: str, product_id: int) -> Row:
    competitor_prices = [
        dice.maybe(
            [
                {
                    "photo_id": dice.maybe(_SNAPSHOT_IDS),
                    "comp_item_price": dice.maybe(_PRICES),
                }
            ]
        )
        for _ in range(dice.randrange(4))
    ]
    return {
        "prd_product_id": product_id,
        "sit_site_id": site,
        "prd_name": dice.maybe([f"Phone A{product_id}", "Tent large", ""]),
        "dom_domain_id": (
            dice.maybe(_DOMAINS[:-1]) if product_id <= 20 else _DOMAINS[-1]
        ),
        "prd_parent_id": _make_code(dice),
        "comp_prices": dice.maybe([competitor_prices]),
    }


def _make_status(dice: _RandomDataGenerator) -> Row:
    return {
        "prd_product_id": dice.pick(range(1, 19)),
        "sit_site_id": dice.pick(_SITES),
        "status": dice.maybe(["active", "active", "paused", "Active", "active "]),
        "aud_ins_dt": dice.arrival(),
        "dom_domain_id": dice.maybe(_DOMAINS),
        "ite_item_id_winner": dice.maybe(range(1, 46)),
        "ite_price_winner": dice.maybe(_PRICES),
    }


def _make_seller(dice: _RandomDataGenerator) -> Row:
    return {
        "cus_cust_id": dice.pick(_SELLERS),
        "cus_nickname": dice.maybe(["SHOP_A", "SHOP_A ", "SHOP_B"]),
        "seller_segmento": dice.maybe(["big", "small"]),
    }


def _make_period(dice: _RandomDataGenerator) -> Row:
    return {
        "cus_cust_id_sel": dice.pick(_SELLERS),
        "sit_site_id": dice.pick(_SITES),
        "ite_official_store_id": dice.maybe([0, 5, -1]),
        "fecha_desde": dice.day(),
        "fecha_hasta": dice.pick([None, dice.day(), dice.day(), dice.day()]),
        "asesor": dice.maybe(["advisor one", "advisor two"]),
        "asesor_id": dice.maybe([1, 2, 3]),
        "tipofoco": dice.maybe(["growth", "care"]),
    }


def _make_app(dice: _RandomDataGenerator) -> Row:
    return {
        "mapp_app_id": dice.maybe(["1", "2", "-1"]),
        "mapp_app_desc": dice.maybe(["Desktop", "VIP-Mobile 2", "vip-mobile", "Kiosk"]),
        "mapp_app_type": dice.pick([None, "Desktop", "Mobile-WEB"]),
        "mapp_mobile_flag": dice.maybe([0, 1]),
    }
