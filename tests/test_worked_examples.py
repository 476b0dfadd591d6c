"""Tests for reports and audits against hand-computed results, covering ties, nulls and boundaries.

Columns omitted from an input row take their defaults: yesterday, site MLA, domain PHONES, all IDs
set to 1, and one unit sold through the catalog at a price of 10.
"""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from offermart.queries import QUERIES
from tests.support import FORCING_TOOL_ID, YESTERDAY, at, money, collect_sorted_rows

RUN_DATE = date(2020, 3, 1)
LAUNCH = date(2019, 5, 28)
DECEMBER = date(2019, 12, 1)
JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)
NON_CATALOG = {"ite_catalog_listing": 0}
FORCED = {"ite_referrer_id": FORCING_TOOL_ID}
OPTIN_CANDIDATE = {"ite_opt_elegible": 1, "ite_var_opt_competing": 0}


def days_ago(days):
    return RUN_DATE - timedelta(days)


def make_bid(day=YESTERDAY, units=1, **overrides):
    return {"tim_day_winning_date": day, "bid_quantity_ok": units, **overrides}


def make_rows_for_values(column, *values, **overrides):
    return [{column: value, **overrides} for value in values]


@pytest.fixture
def run(spark, sources):
    """Return a function that runs a query on the given rows and collects the named columns.

    By default, product 1 is in the catalog and active.
    """

    def run_query(query_name, columns, **tables):
        data_dir = sources(
            **{"catalog_products": [{}], "product_status": [{}], **tables}
        )
        return collect_sorted_rows(
            QUERIES[query_name](spark, data_dir), *columns.split()
        )

    return run_query


def test_distinct_counters_count_each_order_once_per_group(run):
    refund = {"odr_cancel_cause_id": "Seller has refunded all the payments"}
    assert run(
        "order_counters_distinct",
        "dom_domain_id orders_totales orders_paid orders_cancelled cancelled_by_seller surplus",
        bids=[
            *make_rows_for_values("ord_order_id", 1, 1, 2, 3),
            {"dom_domain_id": "TENTS"},
        ],
        purchase_orders=[
            refund,
            *make_rows_for_values("odr_order_id", 2, 3, odr_status_id="cancelled"),
        ],
        payments=make_rows_for_values("ord_order_id", 1, 1, 1, 2),
    ) == [(None, 1, 1, 0, 1, 2), ("PHONES", 2, 1, 1, 1, 5)]


def test_product_sales_cover_31_days_and_count_once_per_distinct_status(run):
    assert run(
        "product_sales_31d",
        "prd_product_id si si_bb gmv gmv_lc",
        product_status=[
            *make_rows_for_values("ite_item_id_winner", None, None, 7),
            {"prd_product_id": 2},
        ],
        bids=[
            make_bid(days_ago(32), 100),
            make_bid(days_ago(31), 2, **NON_CATALOG),
            make_bid(bid_site_current_price=50),
            make_bid(RUN_DATE, 100),
        ],
    ) == [(1, 6, 2, money(60), money(140)), (2, None, None, None, None)]


def test_upsert_keeps_latest_status_including_nulls_and_breaks_ties_by_max_winner_id(
    run,
):
    assert run(
        "product_status_upsert",
        "prd_product_id ite_item_id_winner",
        product_status=[
            {"ite_item_id_winner": None},
            *make_rows_for_values(
                "aud_ins_dt", at("2019-12-31"), at("2020-01-31"), ite_item_id_winner=9
            ),
            *make_rows_for_values(
                "ite_item_id_winner", 3, None, 5, 5, prd_product_id=2
            ),
        ],
    ) == [(1, None), (2, 5)]


def test_forced_listings_are_counted_once_from_forcing_start_date(run):
    start_dates = [date(2019, 12, 12), date(2019, 12, 13), date(2021, 1, 1), None]
    listings = [
        {"ite_item_id": n, "ite_auction_start": day, **FORCED}
        for n, day in enumerate(start_dates)
    ]
    assert run(
        "item_status_daily",
        "tim_day_winning_date ite_item_status items",
        listings=[
            *listings * 2,
            {"ite_item_id": 8},
            {"ite_item_id": 9, "ite_item_status": None, **FORCED},
        ],
    ) == [(YESTERDAY, None, 1), (YESTERDAY, "active", 2)]


def test_resumed_nightly_run_matches_two_uninterrupted_runs(run):
    actual = run(
        "nightly_run_restart",
        "target tim_day row_count control_total",
        bids=[make_bid(days_ago(2))],
        purchase_orders=[{"odr_created_dt": days_ago(2)}],
        payments=[{}],
        listings=[FORCED],
        live_listings=make_rows_for_values(
            "tim_day", days_ago(2), YESTERDAY, livelistings=5
        ),
    )
    assert [
        row for row in actual if row[0].startswith(("core", "forced", "sellers"))
    ] == [
        ("core_mart", days_ago(2), 1, 1),
        ("core_mart", YESTERDAY, 1, 0),
        ("forced_status_history", days_ago(2), 1, 1),
        ("forced_status_history", YESTERDAY, 1, 1),
        ("sellers_listings", days_ago(2), 2, 10),
        ("sellers_listings", YESTERDAY, 1, 5),
    ]


def test_issue_lag_bounds_are_inclusive_and_percentiles_are_not_interpolated(run):
    arrival_times = (
        at(f"{JANUARY + timedelta(lag)} 23:59") for lag in (-1, 7, 8, 31, 90, 91)
    )
    assert run(
        "issue_maturity",
        "order_month issue_count within_7 within_31 within_90 lag_p50 lag_p99 lag_max",
        purchase_orders=[{"odr_created_dt": JANUARY}],
        order_issues=[
            *make_rows_for_values("aud_ins_dt", *arrival_times),
            {"sit_site_id": "MLB"},
            {"ord_order_id": 2},
        ],
    ) == [(JANUARY, 6, 2, 4, 5, 8, 91, 91)]


def test_reconciliation_explains_difference_between_site_total_and_detail(run):
    assert run(
        "orders_mart_reconciliation",
        "gmv_total gmv_detail gmv_multiplied gmv_inactive gmv_no_domain",
        bids=[
            make_bid(),
            make_bid(units=2, dom_domain_id="TENTS"),
            make_bid(units=4, dom_domain_id=None),
        ],
        sellers=make_rows_for_values("seller_segmento", "big", "big", "small"),
    ) == [tuple(map(money, (70, 30, 20, 20, 40)))]


def test_each_order_id_has_exactly_one_payment_state(run):
    assert run(
        "order_payment_reconciliation",
        "payment_state sit_site_id has_order has_bid order_count bid_rows settled_payments",
        bids=[
            *make_rows_for_values("ord_order_id", 1, 1, 4, None),
            {"ord_order_id": 5, "photo_id": "M-1"},
        ],
        purchase_orders=make_rows_for_values("odr_order_id", 1, 2),
        payments=[
            *make_rows_for_values("ord_order_id", 1, 1, 3, None),
            {"ord_order_id": 2, "pay_status_id": "APPROVED"},
        ],
    ) == [
        ("none", None, False, True, 1, 1, 0),
        ("several", "MLA", True, True, 1, 2, 2),
        ("single", None, False, False, 1, 0, 1),
        ("unsettled", "MLA", True, False, 1, 0, 0),
    ]


def test_winner_audit_assigns_first_matching_verdict(run):
    offers = [
        {"ite_item_id": n, "ite_current_price": p}
        for n, p in enumerate([5, 5, 6, None], 1)
    ]
    verdicts = [
        "no_winner",
        "cheapest",
        "cheapest",
        "undercut",
        "unpriced",
        "not_an_offer",
        "unknown",
    ]
    winners = [None, 1, 2, 3, 4, 5, 6]
    assert run(
        "winner_audit",
        "prd_product_id ite_item_id_winner verdict offer_count best_price",
        listings=[
            *offers * 2,
            {"ite_item_id": 5, "ite_current_price": 1, **NON_CATALOG},
        ],
        product_status=[
            *make_rows_for_values("ite_item_id_winner", *winners, 1),
            {"prd_product_id": 2},
        ],
    ) == [
        *((1, *pair, 4, money(5)) for pair in zip(winners, verdicts)),
        (2, None, "no_offer", 0, None),
    ]


def test_advisors_with_equal_attainment_have_same_rank(run):
    assert run(
        "advisor_scorecard",
        "asesor_id sellers target_items items_in_bb attainment place",
        optin_history=[
            {"ite_var_opt_competing": 1},
            {"ite_item_id": 2, "cus_cust_id_sel": 2, "ite_var_opt_ready_for_optin": 1},
        ],
        sellers=make_rows_for_values("cus_cust_id", 1, 1, 2),
        seller_portfolio=[
            *make_rows_for_values("asesor_id", None, 7, 7, 8),
            *make_rows_for_values("asesor_id", 8, 9, cus_cust_id_sel=2),
        ],
    ) == [
        (None, 1, 1, 1, 1.0, 1),
        (7, 1, 1, 1, 1.0, 1),
        (8, 2, 2, 1, 0.5, 3),
        (9, 1, 1, 0, 0.0, 4),
    ]


def test_selects_top_twenty_candidates_per_advisor_and_breaks_ties_by_id(run):
    assert run(
        "top_optin_opportunities",
        "place ite_item_id gmv",
        optin_history=[
            *make_rows_for_values("ite_item_id", *range(1, 26), **OPTIN_CANDIDATE),
            {"ite_item_id": 0, "ite_opt_elegible": 1},
        ],
        seller_portfolio=[
            *make_rows_for_values("asesor_id", 7, 7, None),
            {"asesor_id": 8, "fecha_hasta": RUN_DATE},
        ],
        bids=[
            make_bid(days_ago(31), ite_item_id=25),
            make_bid(days_ago(32), ite_item_id=24),
        ],
    ) == [(1, 25, money(10)), *((n + 1, n, money(0)) for n in range(1, 20))]


def test_two_week_windows_before_and_after_forcing_include_boundary_days(run):
    start_date = date(2020, 2, 16)
    forced_listing = {"parent_item_id": 1, "ite_auction_start": start_date, **FORCED}
    units_by_offset = {-15: 100, -14: 1, -1: 3, 0: 2, 13: 4, 14: 100}
    assert run(
        "forced_before_after",
        "ite_item_id si_before si_after_site si_after_bb lift",
        listings=[
            {**forced_listing, "ite_item_id": 2, "parent_var_id": 0},
            {**forced_listing, "ite_item_id": 3, "parent_var_id": 5},
            {
                **forced_listing,
                "ite_item_id": 4,
                "parent_var_id": 0,
                "ite_auction_start": start_date + timedelta(1),
            },
        ],
        bids=[
            make_bid(start_date + timedelta(offset), units, ite_item_id=item_id)
            for offset, units in units_by_offset.items()
            for item_id in (1, 2)
        ],
    ) == [(2, 4, 6, 6, 3.0), (3, 0, 0, 0, None)]


def test_top_claim_reason_counts_distinct_orders_and_breaks_ties_by_min_reason(run):
    assert run(
        "forced_claim_rates",
        "site_bb order_count claim_orders claim_rate top_reason",
        listings=[{"parent_item_id": 2, "parent_var_id": 0, **FORCED}] * 2,
        bids=[
            *make_rows_for_values("ord_order_id", 1, 1, 2, 3, 4, None),
            {"ord_order_id": 5, "ite_item_id": 2},
        ],
        order_issues=[
            *make_rows_for_values("cla_reason_detail", "late", "late", None),
            {"ord_order_id": 2, "cla_reason_detail": "Lost"},
        ],
    ) == [("BB", 4, 2, 0.5, "Lost"), ("SITE", 1, 0, 0.0, None)]


def test_issue_rates_count_each_order_once_despite_duplicates(run):
    assert run(
        "cancellation_rates",
        "is_catalog segmento order_count cancel_rate case_rate claim_rate",
        bids=[
            *make_rows_for_values("ord_order_id", 1, 1, 2, None),
            make_bid(days_ago(90), ite_catalog_listing=None),
            make_bid(days_ago(91), ord_order_id=3),
        ],
        seller_portfolio=[{}, {}],
        order_issues=[
            *make_rows_for_values("issue_kind", "cancellation", "cancellation"),
            {"sit_site_id": "MLB"},
        ],
    ) == [
        (False, "CARTERA GESTIONADA", 1, 1.0, 0.0, 0.0),
        (True, "CARTERA GESTIONADA", 2, 0.5, 0.0, 0.0),
    ]


def test_optin_interval_ends_on_status_change_or_date_gap(run):
    assert run(
        "optin_spells",
        "first_day last_day standing day_count next_standing",
        optin_history=[
            *make_rows_for_values(
                "tim_day",
                days_ago(6),
                days_ago(5),
                days_ago(5),
                days_ago(4),
                ite_opt_elegible=1,
            ),
            *make_rows_for_values(
                "tim_day", days_ago(4), days_ago(2), ite_var_opt_competing=1
            ),
            {},
        ],
    ) == [
        (days_ago(6), days_ago(5), "eligible", 2, "competing"),
        (days_ago(4), days_ago(4), "competing", 1, None),
        (days_ago(2), days_ago(2), "competing", 1, "ineligible"),
        (YESTERDAY, YESTERDAY, "ineligible", 1, None),
    ]


def test_daily_supply_deduplicates_rows_and_flags_day_offer_is_lost(run):
    assert run(
        "product_supply_daily",
        "tim_day ll ll_bb ls ls_bb lost_offer",
        product_status=[{}, {}],
        live_listings=[
            *make_rows_for_values("tim_day", days_ago(32), days_ago(30), days_ago(30)),
            *make_rows_for_values(
                "cus_cust_id_sel",
                1,
                2,
                tim_day=days_ago(30),
                livelistings=3,
                livelistings_catalog=0,
            ),
        ],
    ) == [
        (days_ago(31), 0, 0, 0, 0, False),
        (days_ago(30), 7, 1, 2, 1, False),
        *((days_ago(n), 0, 0, 0, 0, n == 29) for n in range(29, 0, -1)),
    ]


def test_suggests_top_ten_inactive_products_per_domain_and_breaks_ties_by_id(run):
    assert run(
        "products_to_activate",
        "dom_domain_id place prd_product_id sellers domain_active",
        catalog_products=[
            *make_rows_for_values("prd_product_id", *range(1, 14)),
            {"prd_product_id": 14, "dom_domain_id": None},
        ],
        product_status=[{}, {"prd_product_id": 2, "status": "paused"}],
        bids=[
            *make_rows_for_values("ctlg_prod_id", *range(1, 16)),
            make_bid(days_ago(31), ctlg_prod_id=13, cus_cust_id_sel=2),
        ],
    ) == [
        (None, 1, 14, 1, False),
        ("PHONES", 1, 13, 2, True),
        *(("PHONES", n, n, 1, True) for n in range(2, 11)),
    ]


def test_median_price_ratio_averages_middle_values_for_even_count(run):
    competitor_prices = [
        {"photo_id": "TODATE", "comp_item_price": 0},
        {"photo_id": "M-1", "comp_item_price": 5},
    ]
    assert run(
        "price_competitiveness",
        "benchmark_kind compared cheaper same_price dearer median_ratio",
        catalog_products=[{"comp_prices": competitor_prices}],
        product_status=make_rows_for_values(
            "ite_price_winner", 0, None, 5, 5, 10, 20, 90
        ),
        listings=[{"ite_current_price": 10, **NON_CATALOG}],
    ) == [("ordinary", 4, 1, 1, 2, 1.5)]


def test_concentration_excludes_sellers_without_positive_gmv_and_breaks_ties_by_min_id(
    run,
):
    units_by_seller = {5: 2, 3: 2, 9: 1, 1: 0, 2: -1}
    assert run(
        "seller_concentration",
        "sellers gmv top_seller top_share hhi",
        bids=[
            *(
                make_bid(days_ago(90), units, cus_cust_id_sel=seller)
                for seller, units in units_by_seller.items()
            ),
            make_bid(days_ago(91)),
        ],
    ) == [(3, money(50), 3, 0.4, pytest.approx(0.36))]


def test_cohort_retention_includes_months_without_sales(run):
    assert run(
        "seller_adoption_cohorts",
        "cohort_month months_since cohort_size sellers_selling sellers_bb retention",
        bids=[
            *make_rows_for_values(
                "cus_cust_id_sel", 1, 1, 2, **make_bid(date(2019, 12, 31))
            ),
            *make_rows_for_values("cus_cust_id_sel", 2, 3, **NON_CATALOG),
            make_bid(),
            make_bid(LAUNCH, **NON_CATALOG),
            make_bid(LAUNCH - timedelta(1)),
        ],
    ) == [
        (DECEMBER, 0, 2, 2, 2, 1.0),
        (DECEMBER, 1, 2, 0, 0, 0.0),
        (DECEMBER, 2, 2, 2, 1, 0.5),
    ]


def test_gmv_is_additive_across_grains_but_seller_count_is_not(run):
    assert run(
        "catalog_share_rollup",
        "grain sale_month dom_domain_id gmv sellers bb_share",
        bids=[
            make_bid(),
            make_bid(units=3, dom_domain_id=None, **NON_CATALOG),
            make_bid(JANUARY, None),
        ],
    ) == [
        ("all", None, None, money(40), 1, 0.25),
        ("domain", JANUARY, "PHONES", money(0), 1, None),
        ("domain", FEBRUARY, None, money(30), 1, 0.0),
        ("domain", FEBRUARY, "PHONES", money(10), 1, 1.0),
        ("month", JANUARY, None, money(0), 1, None),
        ("month", FEBRUARY, None, money(40), 1, 0.25),
        ("site", None, None, money(40), 1, 0.25),
    ]


def test_rolling_shares_span_calendar_days(run):
    daily_rows = run(
        "catalog_share_rolling",
        "tim_day share_7 share_31 gmv_bb_to_date",
        bids=[
            make_bid(LAUNCH),
            make_bid(LAUNCH + timedelta(6), 3, ite_var_opt_elegible=1, **NON_CATALOG),
        ],
    )
    assert (daily_rows[0][0], daily_rows[-1][0], len(daily_rows)) == (
        LAUNCH,
        YESTERDAY,
        278,
    )
    expected = {
        0: (1, 1),
        6: (0.25, 0.25),
        7: (0, 0.25),
        30: (None, 0.25),
        31: (None, 0),
        37: (None, None),
    }
    assert {offset: daily_rows[offset][1:3] for offset in expected} == expected
    assert {row[3] for row in daily_rows} == {money(10)}


def test_sale_is_classified_by_latest_status_before_sale_date(run):
    def make_status(ts, winner, status="active"):
        return {"aud_ins_dt": at(ts), "ite_item_id_winner": winner, "status": status}

    assert run(
        "winner_sales_capture",
        "outcome line_count",
        product_status=[
            make_status("2020-02-02 00:00", None),
            *(make_status("2020-02-03 23:59", winner) for winner in (0, 1, 1)),
            make_status("2020-02-06 08:00", 1),
            make_status("2020-02-06 09:00", 2),
            make_status("2020-02-10 12:00", 1, None),
        ],
        bids=[
            *(make_bid(date(2020, 2, day)) for day in range(1, 16)),
            make_bid(ctlg_prod_id=None),
        ],
    ) == [
        ("no_state", 3),
        ("no_winner", 1),
        ("not_active", 5),
        ("other", 4),
        ("winner", 3),
    ]


def test_sales_credit_is_split_among_distinct_advisors_assigned_on_sale_date(run):
    assert run(
        "advisor_sales_credit",
        "asesor_id line_count shared_lines gmv gmv_bb",
        seller_portfolio=[
            *make_rows_for_values(
                "fecha_desde",
                days_ago(3),
                days_ago(2),
                asesor_id=7,
                fecha_hasta=days_ago(2),
            ),
            {"asesor_id": 8, "fecha_desde": days_ago(2)},
            {"asesor_id": None},
        ],
        bids=[
            make_bid(days_ago(4)),
            make_bid(days_ago(3), **NON_CATALOG),
            make_bid(days_ago(2), 3),
            make_bid(),
        ],
    ) == [(None, 1, 0, 10.0, 10.0), (7, 2, 1, 25.0, 15.0), (8, 2, 1, 25.0, 25.0)]
