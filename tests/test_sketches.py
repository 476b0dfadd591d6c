"""Tests that sketches stay within their error bounds on groups too large for exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest

from offermart.analytics import sketches
from offermart.plans import sql
from tests.support import YESTERDAY, money, collect_sorted_rows, run_sql, write_sources


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Generate a domain with tens of thousands of sellers, a few near the 1% and 2% thresholds."""
    rng = Random(11)
    heavy_hitters = [1] * 20_000 + [2] * 1_200 + [3] * 599
    sellers = [
        rng.randrange(10, 30_000) for _ in range(60_000 - len(heavy_hitters))
    ] + heavy_hitters
    return write_sources(
        tmp_path_factory.mktemp("crowded"),
        bids=[
            {
                "cus_cust_id_sel": seller,
                "bid_base_current_price": money(rng.lognormvariate(4, 2)),
            }
            for seller in sellers
        ],
        live_listings=[
            {
                "cus_cust_id_sel": seller,
                "tim_day": YESTERDAY - timedelta(rng.randrange(-1, 33)),
                "dom_domain_id": "PHONES" if seller % 2 else None,
                "livelistings_catalog": rng.choice([None, seller % 2]),
            }
            for seller in sellers
        ],
    )


@pytest.fixture(params=["crowded_dir", "sample_dir", "messy_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def query_by_group(statement, source_dir):
    """Run a SQL statement and return its last column, keyed by a tuple of the other columns."""
    rows = (tuple(row.values()) for row in run_sql(statement, source_dir).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


def test_seller_reach_is_within_five_percent(spark, source_dir):
    exact = query_by_group(
        f"""
        SELECT days, grain, sit_site_id, if(grain = 'site', NULL, dom_domain_id),
               [count(*), count(DISTINCT cus_cust_id_sel),
                count(DISTINCT cus_cust_id_sel) FILTER (livelistings_catalog > 0)]
        FROM live_listings, (VALUES (1), (7), (31)) w(days), (VALUES ('site'), ('domain')) g(grain)
        WHERE {sql.ON_SITES} AND {sql.RUN_DATE} - tim_day BETWEEN 1 AND days GROUP BY ALL""",
        source_dir,
    )
    actual = collect_sorted_rows(sketches.approx_seller_reach(spark, source_dir))
    assert Counter(row[:4] for row in actual) == Counter(exact.keys())
    for row in actual:
        row_count, *distinct_counts = exact[row[:4]]
        assert row[4] == row_count
        for estimate, count in zip(row[5:], distinct_counts, strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)
            assert (estimate == 0) == (count == 0)


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, source_dir):
    exact = query_by_group(
        f"""
        SELECT sit_site_id, dom_domain_id, is_catalog, list_sort(list(bid_base_current_price))
        FROM {sql.SALES_SINCE_LAUNCH} WHERE bid_base_current_price NOTNULL GROUP BY ALL""",
        source_dir,
    )
    actual = collect_sorted_rows(sketches.approx_price_quantiles(spark, source_dir))
    assert Counter(row[:3] for row in actual) == Counter(exact.keys())
    for row in actual:
        prices, (count, min_price, *quantiles, max_price) = exact[row[:3]], row[3:]
        assert (count, min_price, max_price) == (len(prices), prices[0], prices[-1])
        for price, probability in zip(quantiles, (0.1, 0.5, 0.9, 0.99), strict=True):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            tolerance = 0.005 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_heavy_sellers_include_all_above_two_percent_and_none_below_one(
    spark, source_dir
):
    exact = query_by_group(
        f"""
        SELECT sit_site_id, dom_domain_id, cus_cust_id_sel,
               sum(count(*)) OVER (PARTITION BY sit_site_id, dom_domain_id)::BIGINT, count(*)
        FROM {sql.SALES_SINCE_LAUNCH} GROUP BY sit_site_id, dom_domain_id, cus_cust_id_sel""",
        source_dir,
    )
    actual = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(sketches.approx_heavy_sellers(spark, source_dir))
    }
    assert {
        key for key, line_count in exact.items() if line_count >= 0.02 * key[-1]
    } <= actual.keys()
    for key, estimate in actual.items():
        assert exact[key] >= 0.01 * key[-1]
        assert abs(estimate - exact[key]) <= 0.005 * key[-1]


def test_price_quantiles_preserve_eighteen_digit_precision(spark, sources):
    prices = [Decimal("99999999999999.99"), Decimal("9999999999999999.99")]
    data_dir = sources(bids=[{"bid_base_current_price": price} for price in prices])
    actual = collect_sorted_rows(
        sketches.approx_price_quantiles(spark, data_dir), "p10", "p50", "p90", "p99"
    )
    assert actual == [(prices[0], *prices, prices[1])]
