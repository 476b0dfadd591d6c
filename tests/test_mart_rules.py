"""Tests for the marts' less obvious business rules, using small inputs and hand-computed results.

Downstream consumers depend on these exact figures, including rows counted more than once.
"""

from __future__ import annotations

from datetime import date

import pytest

from offermart import Params
from offermart.plans import queries
from tests.support import FORCING_TOOL_ID, YESTERDAY, at, collect_sorted_rows

FORCED = {"ite_referrer_id": FORCING_TOOL_ID}


@pytest.fixture
def run(spark, sources):
    """Run a query on the given rows. By default, product 1 is listed and active in PHONES."""

    def run_query(query, columns, **tables):
        source_dir = sources(
            **{"catalog_products": [{}], "product_status": [{}], **tables}
        )
        return collect_sorted_rows(query(spark, source_dir), *columns.split())

    return run_query


def test_active_domains_come_from_catalog_and_snapshot_domains_from_status(run):
    status_rows = [
        {"dom_domain_id": "SHOES"},
        {"prd_product_id": 2, "dom_domain_id": "TENTS"},
    ]
    assert run(queries.active_domains, "dom_domain_id", product_status=status_rows) == [
        (None,),
        ("PHONES",),
    ]
    assert run(queries.product_offers, "dom_domain_id", product_status=status_rows) == [
        ("SHOES",),
        ("TENTS",),
    ]


def test_malformed_parent_ids_become_null_and_log_warning(run, caplog):
    parent_ids = [None, "MLA007", "MLA", "MLA12x", "MLA" + "1" * 19]
    actual = run(
        queries.active_products,
        "prd_product_id parent_id",
        catalog_products=[
            {"prd_product_id": n, "prd_parent_id": parent_id}
            for n, parent_id in enumerate(parent_ids)
        ],
        product_status=[{"prd_product_id": n} for n in range(5)],
    )
    assert actual == [(0, 0), (1, 7), (2, None), (3, None), (4, None)]
    assert "3 active products have a malformed parent id" in caplog.text


def test_hierarchy_emits_one_buy_box_row_per_status_row_regardless_of_status(run):
    actual = run(
        queries.product_hierarchy,
        "prd_id par_id rama status_bb",
        catalog_products=[
            {},
            {"prd_product_id": 2, "prd_parent_id": "MLA1"},
            {"prd_product_id": 3},
        ],
        product_status=[{}] + [{"prd_product_id": 2, "status": "paused"}] * 2,
    )
    assert actual == [
        (1, 1, "parent", "bb"),
        *[(2, 1, "child", "bb")] * 2,
        (3, 3, "parent", "no bb"),
    ]


def test_core_rows_group_unknown_products_and_leave_missing_metrics_null(run):
    actual = run(
        queries.core_day_rows,
        "prd_product_id dom_domain_id si_site si_prod sellers_prod nols_site",
        bids=[{"ite_catalog_product_id_str": "MLA9", "dom_domain_id": "DORMANT"}],
        listings=[{"ctlg_prod_id": None, "ite_dom_domain_id": None}],
    )
    assert actual == [
        (None, None, 1, None, 0, 1),
        (1, "PHONES", None, None, None, None),
    ]


def test_core_rows_sum_seller_counts_when_null_domain_falls_back_to_product_domain(run):
    actual = run(
        queries.core_day_rows,
        "dom_domain_id sellers_site",
        bids=[{}, {"dom_domain_id": None}],
    )
    assert actual == [("PHONES", 2)]


def test_duplicate_status_row_counts_sale_four_times_and_seller_twice(run):
    actual = run(
        queries.core_day_rows,
        "si_site sellers_site",
        bids=[{}],
        product_status=[{}, {}],
    )
    assert actual == [(4, 2)]


def test_order_counters_count_line_payment_pairs_by_order_site_and_date(run):
    actual = run(
        queries.order_counters,
        "tim_day sit_site_id prd_product_id orders_totales orders_paid orders_cancelled",
        bids=[{}, {"ite_gmv_flag": 0}],
        purchase_orders=[{"sit_site_id": "MLC", "odr_created_dt": date(2019, 1, 1)}],
        payments=[{}, {}, {"pay_status_id": "refunded"}, {"pay_status_id": "rejected"}],
    )
    assert actual == [(date(2019, 1, 1), "MLC", 1, 6, 6, None)]


def test_snapshot_fan_out_multiplies_live_listings_but_not_sellers(run):
    actual = run(
        queries.product_offers,
        "ll ls",
        live_listings=[{"livelistings": 5}],
        listings=[{"ite_item_id": n} for n in range(3)],
        product_status=[{}, {"aud_ins_dt": at("2020-01-01")}],
    )
    assert actual == [(30, 1)]


@pytest.mark.parametrize(("in_catalog", "prices"), [(0, (8, 5)), (1, (None, None))])
def test_competitor_price_requires_non_catalog_listing(run, in_catalog, prices):
    competitor_prices = [
        {"photo_id": "TODATE", "comp_item_price": 5},
        {"photo_id": "M-1", "comp_item_price": 1},
    ]
    actual = run(
        queries.product_snapshot,
        "precio_vip precio_comp",
        catalog_products=[{"comp_prices": competitor_prices}],
        listings=[{"ite_catalog_listing": in_catalog, "ite_current_price": 8}],
    )
    assert actual == [prices]


def test_readiness_counts_winners_only_for_products_with_offers(run):
    actual = run(
        queries.readiness_history,
        "bb_ready bb_with_offer bb_with_winner",
        product_status=[{}, {"prd_product_id": 2, "ite_item_id_winner": 7}],
        live_listings=[{}],
    )
    assert actual == [(2, 1, 0)]


def test_orders_detail_includes_all_sites_and_total_includes_all_domains(run):
    bids = [{"sit_site_id": "MLC"}, {"dom_domain_id": "DORMANT", "bid_quantity_ok": 4}]
    actual = run(
        queries.orders_mart, "sit_site_id dom_domain_id si_ts si_bb", bids=bids
    )
    assert actual == [("MLA", "TOTAL SITE", 4, 0), ("MLC", "PHONES", 1, 1)]


def test_null_app_uses_sentinel_id_and_mobile_web_apps_share_channel(run):
    apps = [
        {"mapp_app_id": "-1", "mapp_app_desc": "Desktop"},
        {"mapp_app_id": "7", "mapp_app_desc": "VIP-Mobile-Lite"},
        {"mapp_app_type": "Mobile-WEB", "mapp_mobile_flag": 1},
    ]
    bids = [{"mapp_app_id": app_id} for app_id in (None, "7", "07")]
    actual = run(
        queries.app_channel_sales, "app_type mapp_mobile_flag", bids=bids, apps=apps
    )
    assert actual == [(None, None), ("Desktop", None), ("Mobile-WEB", 1)]


def test_optin_candidates_on_out_of_scope_sites_have_null_live_listings(run):
    actual = run(
        queries.sellers_listings,
        "sit_site_id ll ll_optineables",
        catalog_products=[{}, {"sit_site_id": "MLC"}],
        live_listings=[{}, {"sit_site_id": "MLC"}],
        optin_history=[
            {"sit_site_id": "MLC", "ite_opt_elegible": 1, "ite_var_opt_competing": 0}
        ],
    )
    assert actual == [("MLA", 1, None), ("MLC", None, 1)]


def test_segments_prioritize_store_id_and_period_bounds_are_inclusive(run):
    store_ids = (-1, 0, 5)
    one_day_period = {"fecha_desde": YESTERDAY, "fecha_hasta": YESTERDAY}
    actual = run(
        queries.segmented_sales_90d,
        "ite_official_store_id segmento",
        bids=[{"ite_official_store_id": store_id} for store_id in (None, *store_ids)],
        seller_portfolio=[
            {"ite_official_store_id": store_id, **one_day_period}
            for store_id in store_ids
        ],
    )
    managed = "CARTERA GESTIONADA"
    assert actual == [
        (None, managed),
        (-1, "LONG TAIL"),
        (0, managed),
        (5, "TIENDA OFICIAL"),
    ]


def test_sale_fans_out_across_periods_cancellations_and_cases(run):
    actual = run(
        queries.cancellations,
        "orders_domains_active orders_cases_bb gmv_bb_cancelled",
        bids=[{}],
        seller_portfolio=[{}] * 2,
        order_issues=[{"issue_kind": "cancellation"}] * 3
        + [{"issue_kind": "case"}] * 5
        + [{}],
    )
    assert actual == [(30, 30, 300)]


def test_sale_without_variation_matches_only_forced_listings_of_variation_zero(run):
    forced_listings = [
        {
            **FORCED,
            "ite_item_id": item_id,
            "parent_item_id": 1,
            "parent_var_id": variation_id,
        }
        for item_id, variation_id in [(10, 0), (11, 4), (12, None)]
    ]
    actual = run(
        queries.forced_orders_report,
        "ite_item_id site_bb si",
        listings=forced_listings,
        bids=[{}],
    )
    assert actual == [(10, "SITE", 1)]


@pytest.mark.parametrize(("reason", "value"), [("late", 10), (None, 17)])
def test_null_claim_reason_group_includes_sales_without_claims(run, reason, value):
    actual = run(
        queries.forced_claims_report,
        "cla_reason_detail cant_cases gmv_bb",
        listings=[FORCED],
        bids=[{}, {"ord_order_id": 2, "bid_base_current_price": 7}],
        order_issues=[{"cla_reason_detail": reason}],
    )
    assert actual == [(reason, 1, value)]


def test_advisor_candidate_appears_once_per_title_with_fractional_buy_box_share(run):
    actual = run(
        queries.advisor_candidates,
        "ite_item_title en_bb",
        optin_history=[
            {
                "ite_var_id": n,
                "ite_var_opt_ready_for_optin": 1,
                "ite_var_opt_competing": competing,
            }
            for n, competing in enumerate([0, 1, None])
        ],
        listings=[
            {"ite_item_title": "new"},
            {"ite_item_title": "old", "photo_id": "M-1"},
        ],
        seller_portfolio=[{}, {}],
        sellers=[{}],
    )
    assert actual == [("new", 0.5), ("old", 0.5)]


def test_run_date_and_scope_are_configurable(spark, sources):
    in_scope_bid = {
        "sit_site_id": "MLC",
        "photo_id": "M-1",
        "tim_day_winning_date": date(2021, 6, 30),
    }
    params = Params(date(2021, 7, 1), sites=("MLC",), photo="M-1")
    totals = queries.orders_site_total(spark, sources(bids=[{}, in_scope_bid]), params)
    assert collect_sorted_rows(totals) == [(date(2021, 6, 30), "MLC", 1, 10)]
