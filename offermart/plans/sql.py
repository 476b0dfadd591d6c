"""DuckDB reference SQL for this package's datasets, using the default `Params`.

Tests compare each Spark query with its reference SQL. The SQL is deliberately naive: it uses
fan-out joins where the Spark plans multiply counts, which keeps the implementations independent.
Date-dependent statements are built by functions of the run date so the jobs' SQL can reuse them.
"""

from __future__ import annotations

RUN_DATE = "DATE '2020-03-01'"
LAUNCH = "DATE '2019-05-28'"
FORCING = "DATE '2019-12-13'"

ON_SITES = "sit_site_id IN ('MLA', 'MLB', 'MLM')"
IS_COUNTED = "photo_id = 'TODATE' AND ite_gmv_flag = 1"
IS_MAIN_SALE = f"{IS_COUNTED} AND mkt_marketplace_id = 'TM'"

# Bids with short aliases for sale date, units and amount in each currency.
LINES = """(
    SELECT *, tim_day_winning_date AS sale_day, bid_quantity_ok AS units,
           units * bid_current_price::DECIMAL(28, 2) AS amount,
           units * bid_base_current_price::DECIMAL(28, 2) AS base_amount,
           units * bid_site_current_price::DECIMAL(28, 2) AS local_amount,
           ite_catalog_listing IS NOT DISTINCT FROM 1 AS is_catalog
    FROM bids)"""

SALES_SINCE_LAUNCH = f"""(
    FROM {LINES}
    WHERE {IS_MAIN_SALE} AND {ON_SITES} AND sale_day >= {LAUNCH} AND sale_day < {RUN_DATE})"""

ACTIVE_STATUS = "(FROM product_status WHERE status = 'active')"
CURRENT_LISTINGS = "(FROM listings WHERE photo_id = 'TODATE')"


def last_days(date_col: str, num_days: int, run_date: str = RUN_DATE) -> str:
    """Return a predicate matching the `num_days` days before the run date."""
    return f"({run_date} - {date_col}) BETWEEN 1 AND {num_days}"


def utc_day(timestamp_col: str) -> str:
    return f"({timestamp_col} AT TIME ZONE 'UTC')::DATE"


ACTIVE_DOMAINS = f"""
    SELECT DISTINCT product.dom_domain_id
    FROM {ACTIVE_STATUS} LEFT JOIN catalog_products product USING (prd_product_id, sit_site_id)"""


def is_active(domain_col: str) -> str:
    """Return a predicate testing whether the domain is active. It never evaluates to null."""
    return f"coalesce({domain_col} IN ({ACTIVE_DOMAINS}), false)"


def _active_domain_or_null(domain_col: str) -> str:
    return f"if({is_active(domain_col)}, {domain_col}, NULL)"


ACTIVE_PRODUCTS = f"""
    SELECT prd_product_id, sit_site_id, prd_name, product.dom_domain_id,
           CASE WHEN prd_parent_id IS NULL THEN product.prd_product_id
                WHEN regexp_full_match(prd_parent_id[4:], '[0-9]{{1,18}}')
                THEN try_cast(prd_parent_id[4:] AS BIGINT) END AS parent_id,
           {utc_day("aud_ins_dt")} AS last_upd
    FROM {ACTIVE_STATUS} LEFT JOIN catalog_products product USING (prd_product_id, sit_site_id)"""

CATALOG_ACTIVE = f"""
    SELECT dom_domain_id, sit_site_id, prd_product_id, prd_name,
           concat(trim(sit_site_id, ' '), prd_product_id) AS prd_id_string, prd_parent_id
    FROM catalog_products WHERE {is_active("dom_domain_id")}"""

PRODUCT_HIERARCHY = f"""
    WITH scoped AS ({CATALOG_ACTIVE})
    SELECT own.prd_id_string, own.dom_domain_id, own.sit_site_id, own.prd_product_id AS prd_id,
           own.prd_name, ifnull(above.prd_product_id, own.prd_product_id) AS par_id,
           ifnull(above.prd_name, own.prd_name) AS par_name,
           if(above.prd_id_string IS NULL, 'parent', 'child') AS rama,
           if(aud_ins_dt IS NULL, 'no bb', 'bb') AS status_bb, {utc_day("aud_ins_dt")} AS last_upd
    FROM scoped own LEFT JOIN product_status USING (prd_product_id, sit_site_id)
    LEFT JOIN scoped above ON own.prd_parent_id = above.prd_id_string"""

_JOIN_ON_PRODUCT_ID = f"""
    LEFT JOIN (SELECT sit_site_id, prd_id AS ctlg_prod_id, prd_id FROM ({PRODUCT_HIERARCHY}))
    USING (sit_site_id, ctlg_prod_id)"""

_JOIN_ON_PRODUCT_CODE = f"""
    LEFT JOIN (SELECT sit_site_id, prd_id_string AS ite_catalog_product_id_str, prd_id
               FROM ({PRODUCT_HIERARCHY}))
    USING (sit_site_id, ite_catalog_product_id_str)"""


def new_listings_by_product(run_date: str) -> str:
    return f"""
    SELECT sit_site_id, pool AS dom_domain_id, prd_id AS prd_product_id, count(*) AS nol,
           sum(ite_catalog_listing)::BIGINT AS nol_bb
    FROM (SELECT *, {_active_domain_or_null("ite_dom_domain_id")} AS pool FROM {CURRENT_LISTINGS}) {_JOIN_ON_PRODUCT_ID}
    WHERE {ON_SITES} AND {last_days("ite_auction_start", 1, run_date)} GROUP BY ALL"""


def sales_by_product(run_date: str) -> str:
    return f"""
    SELECT sit_site_id, pool AS dom_domain_id, prd_id AS prd_product_id,
           sum(base_amount) AS gmv, sum(base_amount) FILTER (is_catalog) AS gmv_bb,
           sum(base_amount) FILTER (prd_id NOTNULL) AS gmv_prod,
           sum(units)::BIGINT AS si, (sum(units) FILTER (is_catalog))::BIGINT AS si_bb,
           (sum(units) FILTER (prd_id NOTNULL))::BIGINT AS si_prod,
           count(DISTINCT cus_cust_id_sel) AS sellers,
           count(DISTINCT cus_cust_id_sel) FILTER (is_catalog) AS sellers_bb,
           count(DISTINCT cus_cust_id_sel) FILTER (prd_id NOTNULL) AS sellers_prod
    FROM (SELECT *, {_active_domain_or_null("dom_domain_id")} AS pool FROM {LINES}) {_JOIN_ON_PRODUCT_CODE}
    WHERE {IS_COUNTED} AND {ON_SITES} AND {last_days("sale_day", 1, run_date)} GROUP BY ALL"""


SUPPLY_MEASURES = """
    sum(livelistings)::BIGINT AS ll, sum(livelistings_catalog)::BIGINT AS ll_bb,
    count(DISTINCT cus_cust_id_sel) AS ls,
    count(DISTINCT cus_cust_id_sel) FILTER (livelistings_catalog > 0) AS ls_bb"""


def live_listings_by_product(run_date: str) -> str:
    return f"""
    SELECT sit_site_id, dom_domain_id, prd_id AS prd_product_id, {SUPPLY_MEASURES}
    FROM live_listings {_JOIN_ON_PRODUCT_ID}
    WHERE {ON_SITES} AND {is_active("dom_domain_id")} AND {last_days("tim_day", 1, run_date)}
    GROUP BY ALL"""


def core_day_rows(run_date: str) -> str:
    return f"""
    WITH fact AS (
        ({sales_by_product(run_date)})
        UNION ALL BY NAME ({new_listings_by_product(run_date)})
        UNION ALL BY NAME ({live_listings_by_product(run_date)})),
    product AS (SELECT * RENAME (prd_id AS prd_product_id) FROM ({PRODUCT_HIERARCHY}))
    SELECT {run_date} - 1 AS tim_day, sit_site_id, prd_product_id,
           ifnull(fact.dom_domain_id, product.dom_domain_id) AS dom_domain_id,
           prd_name, par_id, last_upd, par_name, rama, status_bb,
           sum(nol)::BIGINT AS nols_site, sum(nol_bb)::BIGINT AS nols_bb,
           sum(gmv) AS gmv_site, sum(COLUMNS(['gmv_bb', 'gmv_prod'])),
           sum(si)::BIGINT AS si_site, sum(COLUMNS(['si_bb', 'si_prod']))::BIGINT,
           sum(sellers)::BIGINT AS sellers_site,
           sum(COLUMNS(['sellers_bb', 'sellers_prod', 'll', 'll_bb', 'ls', 'ls_bb']))::BIGINT
    FROM fact FULL JOIN product USING (sit_site_id, prd_product_id) GROUP BY ALL"""


def _order_combinations(run_date: str, seen: str) -> str:
    in_range = f"BETWEEN {LAUNCH} AND {run_date} - 1"
    return f"""
    SELECT odr_created_dt AS tim_day, sit_site_id, prd_id AS prd_product_id, pool AS dom_domain_id,
           ord_order_id, odr_status_id = 'paid' AS paid, odr_status_id = 'cancelled' AS cancelled,
           odr_cancel_cause_id = 'Seller has refunded all the payments' AS refunded
    FROM (SELECT ord_order_id, prd_id, {_active_domain_or_null("dom_domain_id")} AS pool FROM {LINES} {_JOIN_ON_PRODUCT_CODE}
          WHERE photo_id = 'TODATE' AND is_catalog AND sale_day {in_range} AND {seen})
    JOIN (SELECT ord_order_id FROM payments
          WHERE pay_status_id IN ('approved', 'refunded') AND pay_move_date {in_range} AND {seen})
    USING (ord_order_id)
    JOIN (FROM purchase_orders WHERE {seen}) ON odr_order_id = ord_order_id"""


def order_counters(run_date: str, seen: str = "true") -> str:
    """Return the order counter SQL, filtering bids, orders and payments by the `seen` predicate."""
    return f"""
    SELECT tim_day, sit_site_id, prd_product_id, dom_domain_id, count(*) AS orders_totales,
           nullif(count(*) FILTER (paid), 0) AS orders_paid,
           nullif(count(*) FILTER (cancelled), 0) AS orders_cancelled,
           nullif(count(*) FILTER (refunded), 0) AS cancelled_by_seller
    FROM ({_order_combinations(run_date, seen)}) GROUP BY ALL"""


def with_order_counters(daily_rows_sql: str) -> str:
    """Return SQL that left-joins core mart rows to the order counters for the default run date."""
    return f"""
    FROM ({daily_rows_sql}) LEFT JOIN ({order_counters(RUN_DATE)})
    USING (tim_day, sit_site_id, prd_product_id, dom_domain_id)"""


NEW_LISTINGS_BY_PRODUCT = new_listings_by_product(RUN_DATE)
SALES_BY_PRODUCT = sales_by_product(RUN_DATE)
LIVE_LISTINGS_BY_PRODUCT = live_listings_by_product(RUN_DATE)
CORE_DAY_ROWS = core_day_rows(RUN_DATE)
ORDER_COUNTERS = order_counters(RUN_DATE)
CORE_MART = with_order_counters(CORE_DAY_ROWS)

ORDER_COUNTERS_DISTINCT = f"""
    SELECT tim_day, sit_site_id, prd_product_id, dom_domain_id,
           count(DISTINCT ord_order_id) AS orders_totales,
           count(DISTINCT ord_order_id) FILTER (paid) AS orders_paid,
           count(DISTINCT ord_order_id) FILTER (cancelled) AS orders_cancelled,
           count(DISTINCT ord_order_id) FILTER (refunded) AS cancelled_by_seller,
           count(*) - count(DISTINCT ord_order_id) AS surplus
    FROM ({_order_combinations(RUN_DATE, "true")}) GROUP BY ALL"""

PRODUCT_OFFERS = f"""
    WITH named AS (
        SELECT DISTINCT child.sit_site_id, child.prd_product_id, child.prd_name,
               parent_id AS prd_parent_id, above.prd_name AS par_name
        FROM ({ACTIVE_PRODUCTS}) child LEFT JOIN catalog_products above
        ON above.sit_site_id = child.sit_site_id AND above.prd_product_id = parent_id),
    listed AS (SELECT sit_site_id, ctlg_prod_id AS prd_product_id FROM {CURRENT_LISTINGS}),
    live AS (
        SELECT * EXCLUDE (dom_domain_id) RENAME (ctlg_prod_id AS prd_product_id)
        FROM live_listings WHERE {last_days("tim_day", 1)})
    SELECT * EXCLUDE (ll, ll_bb), ifnull(ll, 0) AS ll, ifnull(ll_bb, 0) AS ll_bb FROM (
        SELECT sit_site_id, dom_domain_id, prd_product_id, prd_name, prd_parent_id, par_name,
               ite_item_id_winner AS ite_winner_bb, ite_price_winner AS precio_win_bb,
               {SUPPLY_MEASURES}
        FROM {ACTIVE_STATUS} NATURAL JOIN named NATURAL LEFT JOIN listed NATURAL LEFT JOIN live
        GROUP BY ALL)"""

PRODUCT_SALES_31D = f"""
    WITH standing AS (SELECT DISTINCT * EXCLUDE (aud_ins_dt) FROM {ACTIVE_STATUS}),
    sold AS (
        SELECT *, ctlg_prod_id AS prd_product_id FROM {LINES}
        WHERE {IS_COUNTED} AND {ON_SITES} AND {last_days("sale_day", 31)})
    SELECT sit_site_id, prd_product_id, sum(base_amount) AS gmv, sum(local_amount) AS gmv_lc,
           sum(base_amount) FILTER (is_catalog) AS gmv_bb,
           sum(local_amount) FILTER (is_catalog) AS gmv_bb_lc,
           sum(units)::BIGINT AS si, (sum(units) FILTER (is_catalog))::BIGINT AS si_bb
    FROM standing LEFT JOIN sold USING (sit_site_id, prd_product_id) GROUP BY ALL"""

COMPETITOR_PRICES = """
    SELECT sit_site_id, prd_product_id, min(comp_item_price) AS precio_comp
    FROM (SELECT sit_site_id, prd_product_id, unnest(comp_prices, recursive := true)
          FROM catalog_products)
    WHERE photo_id = 'TODATE' GROUP BY ALL"""

PRICE_FLOOR = f"""
    FROM (SELECT sit_site_id, ctlg_prod_id AS prd_product_id, min(ite_current_price) AS precio_vip
          FROM {CURRENT_LISTINGS}
          WHERE {ON_SITES} AND ite_auction_start >= {LAUNCH} AND ite_condition = 'new'
            AND ite_status = 'active' AND ite_ll_flag = 1 AND ite_catalog_listing = 0
          GROUP BY ALL)
    SEMI JOIN {ACTIVE_STATUS} USING (sit_site_id, prd_product_id)
    LEFT JOIN ({COMPETITOR_PRICES}) USING (sit_site_id, prd_product_id)"""

PRODUCT_SNAPSHOT = f"""
    FROM ({PRODUCT_OFFERS})
    LEFT JOIN ({PRODUCT_SALES_31D}) USING (sit_site_id, prd_product_id)
    LEFT JOIN ({PRICE_FLOOR}) USING (sit_site_id, prd_product_id)"""


def product_readiness(run_date: str) -> str:
    return f"""
    SELECT {run_date} - 1 AS tim_day_winning_date, sit_site_id, dom_domain_id,
           count(DISTINCT prd_product_id) AS bb_ready,
           count(DISTINCT prd_product_id) FILTER (offered) AS bb_with_offer,
           count(DISTINCT prd_product_id) FILTER (offered AND ite_item_id_winner NOTNULL)
               AS bb_with_winner
    FROM (SELECT *, (SELECT sum(livelistings_catalog) > 0 FROM live_listings live
                     WHERE live.sit_site_id = state.sit_site_id AND ctlg_prod_id = prd_product_id
                       AND {last_days("tim_day", 1, run_date)}) AS offered
          FROM {ACTIVE_STATUS} state)
    GROUP BY ALL"""


READINESS_HISTORY = product_readiness(RUN_DATE)

# Main marketplace sales, with one row per match in the two app lookup joins.
SALES_WITH_CHANNEL = f"""(
    FROM (SELECT *, ifnull(mapp_app_id, '-1') AS app FROM {LINES} WHERE {IS_MAIN_SALE})
    LEFT JOIN (SELECT mapp_app_id AS app,
                      if(starts_with(mapp_app_desc, 'VIP-Mobile'), 'Mobile-WEB', mapp_app_desc)
                          AS app_type
               FROM apps) USING (app)
    LEFT JOIN (SELECT mapp_app_type AS app_type, mapp_mobile_flag FROM apps) USING (app_type))"""

APP_CHANNEL_SALES = f"""
    SELECT tim_day_winning_date, sit_site_id, app_type, mapp_mobile_flag, count(*) AS line_count,
           ifnull(sum(units), 0)::BIGINT AS si, ifnull(sum(amount), 0) AS gmv
    FROM {SALES_WITH_CHANNEL} GROUP BY ALL"""

IS_CATALOG_READY = (
    "1 IN (ite_catalog_listing, ite_var_opt_elegible, ite_var_opt_already_opted_in)"
)

_CATALOG_STATUS_CONDITIONS = {
    "ts": "true",
    "optineable": IS_CATALOG_READY,
    "optineable_fuera_bb": "ite_var_opt_elegible = 1",
    "clon": "ite_var_opt_already_opted_in = 1",
    "bb": "is_catalog",
}
_CATALOG_STATUS_MEASURES = ", ".join(
    f"ifnull(sum({source_col}) FILTER ({condition}), 0)::{sql_type} AS {measure}_{status}"
    for measure, source_col, sql_type in (
        ("si", "units", "BIGINT"),
        ("gmv", "amount", "DECIMAL(38, 2)"),
    )
    for status, condition in _CATALOG_STATUS_CONDITIONS.items()
)

ORDERS_DETAIL_OF_ALL_DAYS = f"""
    SELECT tim_day_winning_date, sit_site_id, dom_domain_id, bid_sell_rep_level,
           seller_segmento AS segmento, mapp_mobile_flag, {_CATALOG_STATUS_MEASURES}
    FROM {SALES_WITH_CHANNEL} LEFT JOIN sellers ON cus_cust_id = cus_cust_id_sel
    WHERE {is_active("dom_domain_id")} GROUP BY ALL"""


def orders_detail(run_date: str) -> str:
    return f"""
    FROM ({ORDERS_DETAIL_OF_ALL_DAYS}) WHERE {last_days("tim_day_winning_date", 1, run_date)}"""


def orders_site_total(run_date: str) -> str:
    return f"""
    SELECT tim_day_winning_date, sit_site_id, ifnull(sum(units), 0)::BIGINT AS si_ts,
           ifnull(sum(amount), 0) AS gmv_ts
    FROM {LINES} WHERE {IS_MAIN_SALE} AND {ON_SITES} AND {last_days("sale_day", 1, run_date)}
    GROUP BY ALL"""


def orders_mart(run_date: str) -> str:
    return f"""
    SELECT tim_day_winning_date, sit_site_id, ifnull(dom_domain_id, 'TOTAL SITE') AS dom_domain_id,
           bid_sell_rep_level, segmento, mapp_mobile_flag, coalesce(COLUMNS('^(si|gmv)_'), 0)
    FROM (({orders_detail(run_date)}) UNION ALL BY NAME ({orders_site_total(run_date)}))"""


ORDERS_DETAIL = orders_detail(RUN_DATE)
ORDERS_SITE_TOTAL = orders_site_total(RUN_DATE)
ORDERS_MART = orders_mart(RUN_DATE)

# Opt-in rows that match a catalog product, enriched with the product's domain.
_LISTED_OPTINS = """(
    FROM optin_history
    JOIN (SELECT sit_site_id, prd_product_id AS ctlg_prod_id, dom_domain_id FROM catalog_products)
    USING (sit_site_id, ctlg_prod_id))"""

IS_CANDIDATE = "ite_opt_elegible = 1 AND ite_var_opt_competing = 0"


def supply_by_domain(run_date: str) -> str:
    return f"""
    SELECT tim_day, sit_site_id, dom_domain_id, {SUPPLY_MEASURES} FROM live_listings
    WHERE {ON_SITES} AND {is_active("dom_domain_id")} AND {last_days("tim_day", 31, run_date)}
    GROUP BY ALL"""


def optin_candidates(run_date: str) -> str:
    return f"""
    SELECT tim_day, sit_site_id, dom_domain_id,
           count(DISTINCT ite_item_id) FILTER ({IS_CANDIDATE}) AS ll_optineables,
           count(DISTINCT cus_cust_id_sel) FILTER ({IS_CANDIDATE}) AS ls_optineables
    FROM {_LISTED_OPTINS} WHERE {last_days("tim_day", 31, run_date)} GROUP BY ALL"""


def sellers_listings(run_date: str) -> str:
    return f"""
    SELECT tim_day AS tim_day_winning_date, sit_site_id, dom_domain_id, max(COLUMNS('^l[ls]'))
    FROM (({supply_by_domain(run_date)}) UNION ALL BY NAME ({optin_candidates(run_date)}))
    GROUP BY ALL"""


LIVE_LISTINGS_31D = supply_by_domain(RUN_DATE)
OPTIN_CANDIDATES = optin_candidates(RUN_DATE)
SELLERS_LISTINGS = sellers_listings(RUN_DATE)


def recent_sales(run_date: str) -> str:
    return f"""
    SELECT tim_day_winning_date, sit_site_id, dom_domain_id, ord_order_id, ite_official_store_id,
           bid_quantity_ok, bid_current_price, cus_cust_id_sel, ite_catalog_listing
    FROM {LINES}
    WHERE {IS_MAIN_SALE} AND {ON_SITES} AND {is_active("dom_domain_id")}
      AND {last_days("sale_day", 90, run_date)}"""


def segmented_sales(run_date: str) -> str:
    return f"""
    SELECT sale.* EXCLUDE (store),
           if(store > 0, 'TIENDA OFICIAL',
              if(store = 0 AND since NOTNULL, 'CARTERA GESTIONADA', 'LONG TAIL')) AS segmento
    FROM (SELECT *, ifnull(ite_official_store_id, 0) AS store FROM ({recent_sales(run_date)})) sale
    LEFT JOIN (SELECT cus_cust_id_sel AS managed_seller, ite_official_store_id AS managed_store,
                      fecha_desde AS since, ifnull(fecha_hasta, {run_date} + 1) AS until
               FROM seller_portfolio)
    ON managed_seller = cus_cust_id_sel AND managed_store = store
       AND since <= tim_day_winning_date AND tim_day_winning_date <= until"""


def join_issues(kind: str) -> str:
    """Return a left join clause that fans out per order issue of `kind` and adds `has_<kind>`."""
    return f"""
    LEFT JOIN (SELECT ord_order_id, sit_site_id, true AS has_{kind},
                      cla_reason_detail AS {kind}_reason
               FROM order_issues WHERE issue_kind = '{kind}') USING (ord_order_id, sit_site_id)"""


def cancellations(run_date: str) -> str:
    return f"""
    SELECT tim_day_winning_date, sit_site_id, dom_domain_id, segmento,
           ifnull(sum(amount), 0) AS gmv_domains_active,
           ifnull(sum(amount) FILTER (has_cancellation), 0) AS gmv_domains_active_cancelled,
           ifnull(sum(amount) FILTER (is_catalog), 0) AS gmv_bb,
           ifnull(sum(amount) FILTER (is_catalog AND has_cancellation), 0) AS gmv_bb_cancelled,
           count(ord_order_id) AS orders_domains_active,
           count(has_case) AS orders_cases_domains_active,
           count(ord_order_id) FILTER (is_catalog) AS orders_bb,
           count(has_case) FILTER (is_catalog) AS orders_cases_bb
    FROM (SELECT *, bid_quantity_ok * bid_current_price::DECIMAL(28, 2) AS amount,
                 ite_catalog_listing = 1 AS is_catalog
          FROM ({segmented_sales(run_date)}))
    {join_issues("cancellation")} {join_issues("case")} GROUP BY ALL"""


SALES_90D = recent_sales(RUN_DATE)
SEGMENTED_SALES_90D = segmented_sales(RUN_DATE)
CANCELLATIONS = cancellations(RUN_DATE)

FORCED_ROWS = f"""(
    SELECT sit_site_id, ite_item_id, ite_dom_domain_id, ite_item_status, ite_auction_start,
           parent_item_id, parent_var_id
    FROM {CURRENT_LISTINGS}
    WHERE {ON_SITES} AND ite_auction_start >= {FORCING} AND ite_referrer_id = 128902916174848)"""

FORCED_ITEMS = f"SELECT DISTINCT * FROM {FORCED_ROWS}"

# Each forced listing row joined to its own sales and its original's sales, with no date filter.
ALL_FORCED_PAIRS = f"""(
    WITH sale AS (
        SELECT sit_site_id AS site, ite_item_id AS item, ifnull(ite_variation_id, 0) AS variation,
               tim_day_winning_date, ord_order_id, units, base_amount
        FROM {LINES} WHERE {IS_MAIN_SALE})
    SELECT *, 'BB' AS site_bb
    FROM {FORCED_ROWS} JOIN sale ON site = sit_site_id AND item = ite_item_id
    UNION ALL
    SELECT *, 'SITE'
    FROM {FORCED_ROWS}
    JOIN sale ON site = sit_site_id AND item = parent_item_id AND variation = parent_var_id)"""

FORCED_PAIRS = f"""(
    FROM {ALL_FORCED_PAIRS}
    WHERE tim_day_winning_date >= {FORCING} AND tim_day_winning_date < {RUN_DATE})"""

FORCED_ORDERS_REPORT = f"""
    SELECT tim_day_winning_date, sit_site_id, ite_dom_domain_id, ite_item_id, ite_item_status,
           site_bb, ifnull(sum(units), 0)::BIGINT AS si, ifnull(sum(base_amount), 0) AS gmv
    FROM {FORCED_PAIRS} GROUP BY ALL"""

FORCED_CLAIMS_REPORT = f"""
    SELECT tim_day_winning_date, sit_site_id, ite_dom_domain_id, ite_item_id, site_bb,
           claim_reason AS cla_reason_detail, count(has_claim) AS cant_cases,
           ifnull(sum(base_amount), 0) AS gmv_bb
    FROM {FORCED_PAIRS} {join_issues("claim")} GROUP BY ALL HAVING bool_or(has_claim)"""


def forced_status_counts(run_date: str) -> str:
    return f"""
    SELECT {run_date} - 1 AS tim_day_winning_date, sit_site_id, ite_dom_domain_id AS dom_domain_id,
           ite_item_status, count(DISTINCT ite_item_id) AS items
    FROM {FORCED_ROWS} GROUP BY ALL"""


ITEM_STATUS_DAILY = forced_status_counts(RUN_DATE)

ADVISOR_CANDIDATES = f"""
    SELECT tim_day, sit_site_id, cus_cust_id_sel, dom_domain_id, cus_nickname, asesor, asesor_id,
           tipofoco, ite_item_id, ite_item_title, 1::DOUBLE AS optineable,
           avg(ite_var_opt_competing) AS en_bb
    FROM {_LISTED_OPTINS}
    JOIN (FROM seller_portfolio WHERE fecha_hasta IS NULL) USING (sit_site_id, cus_cust_id_sel)
    JOIN sellers ON cus_cust_id = cus_cust_id_sel
    LEFT JOIN listings USING (sit_site_id, ite_item_id)
    WHERE {ON_SITES} AND {last_days("tim_day", 1)}
      AND 1 IN (ite_var_opt_ready_for_optin, ite_var_opt_competing)
    GROUP BY ALL"""
