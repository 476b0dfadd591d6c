"""Tests for the models: holdout accuracy, target leakage, and messy or missing input."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from offermart import DEFAULTS, Warehouse, open_table
from offermart.models import cancellation
from offermart.models.cancellation import cancellation_risk
from offermart.models.clusters import seller_behaviour_clusters
from offermart.models.domains import listing_domain_prediction
from offermart.models.forcing_effect import forced_listing_effect
from offermart.models.forecast import domain_units_forecast, forecast_week
from offermart.models.matching import listing_product_matching
from offermart.models.propensity import optin_propensity
from offermart.plans import sql
from offermart.sources.schemas import SOURCE_SCHEMAS
from tests.support import (
    FORCING_TOOL_ID,
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
)

LAST_YEAR = {"ite_auction_start": date(2019, 6, 1)}
SALES = f"(FROM {sql.LINES} WHERE {sql.IS_MAIN_SALE} AND {sql.ON_SITES})"

# Per model: a validity predicate for its predictions, and reference SQL for its other columns.
EXACT_PARTS = {
    cancellation_risk: (
        "risk BETWEEN 0 AND 1",
        """SELECT odr_order_id, sit_site_id,
                  odr_status_id IS NOT DISTINCT FROM 'cancelled' AS was_cancelled
           FROM purchase_orders WHERE odr_created_dt BETWEEN '2020-02-01' AND '2020-02-29'
           AND odr_order_id IN (SELECT ord_order_id FROM bids WHERE photo_id = 'TODATE')""",
    ),
    optin_propensity: (
        "propensity BETWEEN 0 AND 1",
        f"""SELECT sit_site_id, ite_item_id,
                   count(*) FILTER (competing AND age BETWEEN 1 AND 14) > 0 AS joined
            FROM (SELECT *, tim_day - DATE '2020-02-15' AS age,
                         ite_var_opt_competing = 1 AS competing FROM optin_history)
            GROUP BY ALL HAVING bool_or(age = 0 AND {sql.IS_CANDIDATE})
            AND count(*) FILTER (age = 0 AND competing) = 0""",
    ),
    listing_domain_prediction: (
        "predicted_domain IS NOT NULL",
        f"""SELECT DISTINCT sit_site_id, ite_item_id, ite_dom_domain_id FROM {sql.CURRENT_LISTINGS}
            WHERE ite_dom_domain_id IS NULL OR ifnull(ite_auction_start >= '2020-02-01', true)""",
    ),
    listing_product_matching: (
        "IF(matched_product_id IS NULL, score IS NULL, score BETWEEN 0 AND 1)",
        f"""SELECT DISTINCT sit_site_id, ite_item_id, ctlg_prod_id FROM {sql.CURRENT_LISTINGS}
            WHERE ctlg_prod_id IS NULL OR ifnull(ite_auction_start >= '2020-02-01', true)""",
    ),
    seller_behaviour_clusters: (
        "cluster_id BETWEEN 0 AND 4",
        f"""SELECT cus_cust_id_sel, count(*) AS line_count,
                   count(DISTINCT dom_domain_id) AS domain_count, avg(is_catalog::INT) AS bb_share,
                   count(*) FILTER (ite_var_opt_elegible = 1) / count(*) AS eligible_share
            FROM {SALES} WHERE {sql.last_days("sale_day", 90)} GROUP BY ALL""",
    ),
    domain_units_forecast: (
        "si_forecast BETWEEN 0 AND 1e18",
        f"""SELECT sit_site_id, dom_domain_id, tim_day,
                   ifnull(sum(units) FILTER (sale_day = tim_day), 0)::BIGINT AS si
            FROM {SALES}, (SELECT DATE '2020-02-23' + unnest(range(7))::INT AS tim_day)
            WHERE dom_domain_id NOTNULL GROUP BY ALL HAVING min(sale_day) < '2020-02-23'""",
    ),
}


def to_pandas(df):
    return df.toArrow().to_pandas()


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def copy_sources_with_override(source_dir, folder, table, query):
    """Symlink the sources into `folder`, replacing `table` with the result of `query`."""
    for name in SOURCE_SCHEMAS.keys() - {table}:
        (folder / f"{name}.parquet").symlink_to(Path(source_dir, f"{name}.parquet"))
    pq.write_table(run_sql(query, source_dir), folder / f"{table}.parquet")
    return str(folder)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("model", EXACT_PARTS, ids=lambda model: model.__name__)
def test_every_messy_row_gets_one_valid_prediction(spark, messy_dir, model):
    predicate, reference_sql = EXACT_PARTS[model]
    reference_cols = run_sql(reference_sql, messy_dir).column_names
    actual = model(spark, messy_dir).selectExpr(
        *reference_cols, f"{predicate} AS valid"
    )
    assert (
        assert_matches_sql(
            actual, f"SELECT *, true AS valid FROM ({reference_sql})", messy_dir
        )
        > 0
    )


@pytest.mark.parametrize(
    "model", [*EXACT_PARTS, forced_listing_effect], ids=lambda model: model.__name__
)
def test_empty_sources_produce_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


def test_cancellation_risk_ranks_orders_without_target_leakage(
    spark, sample_dir, tmp_path
):
    orders = to_pandas(cancellation_risk(spark, sample_dir).orderBy("odr_order_id"))
    assert roc_auc(orders.was_cancelled, orders.risk) > 0.65
    assert orders.risk.mean() == pytest.approx(orders.was_cancelled.mean(), rel=0.15)

    cancel_holdout_sql = """
        SELECT * REPLACE (
            if(odr_created_dt >= '2020-02-01', 'cancelled', odr_status_id) AS odr_status_id)
        FROM purchase_orders"""
    rescored = cancellation_risk(
        spark,
        copy_sources_with_override(
            sample_dir, tmp_path, "purchase_orders", cancel_holdout_sql
        ),
    )
    assert np.allclose(
        to_pandas(rescored.orderBy("odr_order_id")).risk, orders.risk, atol=1e-9
    )


def test_persisted_risk_model_reproduces_scores(spark, messy_dir, tmp_path):
    expected_scores = dict(
        collect_sorted_rows(
            cancellation_risk(spark, messy_dir, target_dir=tmp_path),
            "odr_order_id",
            "risk",
        )
    )
    features = cancellation.build_order_features(Warehouse(spark, messy_dir), DEFAULTS)
    scored = cancellation.score(
        features, open_table(spark, tmp_path, "cancellation_model")
    )
    assert (
        expected_scores.items()
        <= dict(collect_sorted_rows(scored, "odr_order_id", "risk")).items()
    )


def test_propensity_ranks_candidates_without_future_data_leakage(
    spark, large_sample_dir, tmp_path
):
    listing_keys = ["sit_site_id", "ite_item_id"]
    scored = to_pandas(optin_propensity(spark, large_sample_dir).orderBy(listing_keys))
    assert roc_auc(scored.joined, scored.propensity) > 0.62

    cutoff_sql = "FROM optin_history WHERE tim_day <= '2020-02-15'"
    rescored = optin_propensity(
        spark,
        copy_sources_with_override(
            large_sample_dir, tmp_path, "optin_history", cutoff_sql
        ),
    )
    assert np.allclose(
        to_pandas(rescored.orderBy(listing_keys)).propensity,
        scored.propensity,
        atol=1e-9,
    )


def test_domains_are_predicted_from_titles(spark, sample_dir):
    listings = to_pandas(listing_domain_prediction(spark, sample_dir)).dropna()
    assert (listings.predicted_domain == listings.ite_dom_domain_id).mean() > 0.9


def test_domain_prediction_uses_full_title_and_ignores_case_and_whitespace(
    spark, sources
):
    # Synthetic titles.
    examples = [
        ("red phone", "PHONES"),
        ("blue phone", "PHONES"),
        ("red straße", "TENTS"),
    ]
    titles = [
        None,
        "",
        "unheard of",
        " STRASSE\t RED ",
        " ".join([*map(str, range(3000)), "straße"]),
    ]
    train_listings = [
        {
            "ite_item_id": -1 - n,
            "ite_item_title": title,
            "ite_dom_domain_id": domain,
            **LAST_YEAR,
        }
        for n, (title, domain) in enumerate(examples)
    ]
    holdout_listings = [
        {"ite_item_id": n, "ite_item_title": title} for n, title in enumerate(titles)
    ]
    predictions = listing_domain_prediction(
        spark, sources(listings=train_listings + holdout_listings)
    )
    assert [row[-1] for row in collect_sorted_rows(predictions)] == ["PHONES"] * 3 + [
        "TENTS"
    ] * 2
    untrained_predictions = listing_domain_prediction(
        spark, sources(listings=holdout_listings)
    )
    assert (
        collect_sorted_rows(untrained_predictions, "predicted_domain") == [(None,)] * 5
    )


def test_titles_are_matched_to_their_products(spark, sample_dir):
    products = run_sql(
        "SELECT sit_site_id, prd_product_id AS ctlg_prod_id FROM catalog_products",
        sample_dir,
    )
    listings = to_pandas(listing_product_matching(spark, sample_dir)).merge(
        products.to_pandas()
    )
    assert (listings.matched_product_id == listings.ctlg_prod_id).mean() > 0.88


def test_matching_prefers_most_specific_product_name_on_same_site(spark, sources):
    # Synthetic product names and titles.
    long_name = " ".join(f"w{n}" for n in range(40))
    names = {
        1: "Cámara Zor QX-7",
        2: "Cámara Zor QX-7 negro mini",
        3: long_name,
        4: None,
    }
    expected = {
        "  CAMARA   zor qx7 ": 1,
        "oferta Zor QX-7 negro mini, envío gratis": 2,
        " ".join([*map(str, range(500)), "Cámara Zor QX-7"]): 1,
        long_name.replace("w20 ", ""): 3,
        "Carpa Ulm": None,
        " ": None,
        None: None,
    }
    source_dir = sources(
        catalog_products=[
            {"prd_product_id": 5, "prd_name": "Carpa Ulm", "sit_site_id": "MLA "},
            *(
                {"prd_product_id": product_id, "prd_name": name}
                for product_id, name in names.items()
            ),
        ],
        listings=[
            {"ite_item_id": n, "ite_item_title": title}
            for n, title in enumerate(expected)
        ],
    )
    actual = collect_sorted_rows(
        listing_product_matching(spark, source_dir), "ite_item_id", "matched_product_id"
    )
    assert actual == list(enumerate(expected.values()))


def test_long_product_names_match_within_longer_titles(spark, sources):
    # Synthetic product names and titles.
    shared_prefix, long_name = (
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in (("w", 12), ("x", 160))
    )
    names = [f"{shared_prefix} rojo", f"{shared_prefix} azul", long_name]
    source_dir = sources(
        catalog_products=[
            {"prd_product_id": n, "prd_name": name} for n, name in enumerate(names)
        ],
        listings=[
            {"ite_item_id": n, "ite_item_title": f"oferta {name} hoy"}
            for n, name in enumerate(names)
        ],
    )
    actual = collect_sorted_rows(
        listing_product_matching(spark, source_dir), "ite_item_id", "matched_product_id"
    )
    assert actual == [(0, 0), (1, 1), (2, 2)]


def test_clusters_are_compact_and_sellers_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    sellers = to_pandas(seller_behaviour_clusters(spark, sample_dir))
    log_counts = np.log1p(sellers[["line_count", "domain_count"]])
    features = np.column_stack([log_counts, sellers.bb_share, sellers.eligible_share])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = sellers.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() > 0.95
    assert ((features - centroids[labels]) ** 2).sum() < 0.4 * (features**2).sum()


@pytest.mark.parametrize("count", [1, 8])
def test_sellers_with_identical_features_share_a_cluster(spark, sources, count):
    source_dir = sources(
        bids=[{"cus_cust_id_sel": seller_id} for seller_id in range(count)]
    )
    assert (
        collect_sorted_rows(seller_behaviour_clusters(spark, source_dir), "cluster_id")
        == [(0,)] * count
    )


def test_forecast_beats_90_day_mean_baseline(spark, large_sample_dir):
    baseline_sql = f"""
        SELECT sit_site_id, dom_domain_id, sum(units) / 90 AS naive FROM {SALES}
        WHERE {sql.last_days("sale_day", 90, "DATE '2020-02-23'")} GROUP BY ALL"""
    daily = to_pandas(domain_units_forecast(spark, large_sample_dir))
    daily = daily.merge(
        run_sql(baseline_sql, large_sample_dir).to_pandas(), how="left"
    ).fillna(0)
    assert (daily.si - daily.si_forecast).abs().sum() < 0.8 * (
        daily.si - daily.naive
    ).abs().sum()


def test_forecast_treats_missing_weeks_as_zero_and_uses_full_history(spark):
    forecast_start = date(2020, 2, 23)
    sales = [("faded", "A", 8, 10), ("faded", "A", 7, 100), ("steady", "old", 12, 70)]
    sales += [("steady", "A", weeks_ago, 70) for weeks_ago in range(1, 12)]
    daily = spark.createDataFrame(
        [
            (site, domain, forecast_start - timedelta(weeks=weeks_ago), units)
            for site, domain, weeks_ago, units in sales
        ],
        ["sit_site_id", "dom_domain_id", "tim_day", "si"],
    )
    weekly = (
        forecast_week(daily, forecast_start)
        .groupBy("sit_site_id", "dom_domain_id")
        .sum("si_forecast")
    )
    faded_forecast, steady_forecast, old_forecast = (
        row[2] for row in collect_sorted_rows(weekly)
    )
    assert faded_forecast == 0
    assert 0 < old_forecast < 1
    assert steady_forecast + old_forecast == pytest.approx(70)


def test_forcing_effect_is_net_of_control_group_growth(spark, sources):
    forced_on = date(2020, 1, 15)
    pre_start = forced_on - timedelta(14)
    non_catalog = {"ite_catalog_listing": 0, **LAST_YEAR}
    forced = {"ite_referrer_id": FORCING_TOOL_ID, "ite_auction_start": forced_on}

    def make_sale(item_id, day, units):
        return {
            "ite_item_id": item_id,
            "tim_day_winning_date": day,
            "bid_quantity_ok": units,
        }

    source_dir = sources(
        listings=[
            *({"ite_item_id": item_id, **non_catalog} for item_id in (1, 2, 3, 4, 4)),
            {"ite_item_id": 5, **non_catalog, "ite_dom_domain_id": "TENTS"},
            {"ite_item_id": 6, **non_catalog, "ite_auction_start": forced_on},
            *(
                {"ite_item_id": 10 + item_id, "parent_item_id": item_id, **forced}
                for item_id in (1, 2)
            ),
        ],
        bids=[
            *(
                make_sale(1, pre_start, 10),
                make_sale(1, forced_on, 4),
                make_sale(11, forced_on, 20),
            ),
            *(
                make_sale(2, pre_start, 10),
                make_sale(12, forced_on + timedelta(13), 26),
            ),
            *(make_sale(3, pre_start, 6), make_sale(3, forced_on, 12)),
            # Excluded: different domain, too new to be a control, and outside the four-week window.
            *(
                make_sale(5, forced_on, 99),
                make_sale(6, forced_on, 99),
                make_sale(11, forced_on + timedelta(14), 99),
            ),
        ],
    )
    effects = forced_listing_effect(spark, source_dir).where(
        "metric = 'units' AND sit_site_id IS NULL"
    )
    assert collect_sorted_rows(effects)[0][2:] == pytest.approx(
        (2, 10, 25, 3, 6, 5, 1, 0.25, 2, 0, 0, 0, 0)
    )


def test_injected_claim_rate_effect_is_recovered_and_placebo_shows_none(spark, sources):
    forced_on = date(2020, 1, 15)
    rng = np.random.default_rng(1)
    forced = {"ite_referrer_id": FORCING_TOOL_ID, "ite_auction_start": forced_on}
    listings, bids, claims = [], [], []
    for site, true_effect in (("MLA", 0.2), ("MLB", 0)):
        for item_id in range(1, 401):
            listing_key = {"sit_site_id": site, "ite_item_id": item_id}
            is_forced = item_id % 2
            listings.append({**listing_key, "ite_catalog_listing": 0, **LAST_YEAR})
            listings += [
                {
                    **listing_key,
                    "ite_item_id": -item_id,
                    "parent_item_id": item_id,
                    **forced,
                }
            ] * is_forced
            for offset in range(-14, 14):
                order = {"sit_site_id": site, "ord_order_id": len(bids)}
                bids.append(
                    {
                        **listing_key,
                        **order,
                        "tim_day_winning_date": forced_on + timedelta(offset),
                    }
                )
                claims += [order] * (
                    rng.random() < 0.2 + (offset >= 0) * (0.1 + is_forced * true_effect)
                )
    parent_listings = [
        LAST_YEAR,
        {"ite_auction_start": forced_on},
        {"ite_dom_domain_id": "TENTS", **LAST_YEAR},
    ]
    listings += [
        {"ite_item_id": 501 + n, "ite_catalog_listing": 0, **row}
        for n, row in enumerate(parent_listings)
    ]
    listings += [
        {"ite_item_id": -n, "parent_item_id": n, **forced} for n in (500, 502, 503)
    ]
    listings += [
        {"ite_item_id": -501, "parent_item_id": 501, "ite_referrer_id": FORCING_TOOL_ID}
    ]

    effects = forced_listing_effect(
        spark, sources(listings=listings, bids=bids, order_issues=claims)
    )
    _, injected, placebo = (
        effects.where("metric = 'claim_rate'").orderBy("sit_site_id").collect()
    )
    assert abs(injected.effect - 0.2) < 3 * injected.std_error < 0.1
    assert abs(placebo.effect) < 3 * placebo.std_error
    # Four binomial proportions of 2,800 order lines each, two scaled by the growth factor of 1.5.
    assert placebo.std_error == pytest.approx(
        (2 * (0.21 + 1.5**2 * 0.16) / 2800) ** 0.5, rel=0.15
    )
    assert (injected.forced_offers, *injected[-5:]) == (200, 204, 1, 1, 1, 1)
