"""The audits stated in DuckDB SQL, for the default `Params`. The tests compare the two."""

from __future__ import annotations

from offermart.plans import sql as plans

_KEYS = {
    "bids": "ord_order_id, sit_site_id, photo_id, ite_item_id",
    "purchase_orders": "odr_order_id",
    "payments": "ord_order_id",
    "order_issues": "ord_order_id, sit_site_id, issue_kind",
    "listings": "ite_item_id, sit_site_id, photo_id",
    "optin_history": "tim_day, sit_site_id, ite_item_id, ite_var_id",
    "catalog_products": "prd_product_id, sit_site_id",
    "product_status": "prd_product_id, sit_site_id",
    "sellers": "cus_cust_id",
}


def _key_audit_sql(table: str, keys: str) -> str:
    complete = " AND ".join(f"{key} NOTNULL" for key in keys.split(", "))
    return f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM (FROM {table} EXCEPT ALL SELECT DISTINCT * FROM {table}))
               AS exact_repeats,
           (SELECT count(*) FROM {table} WHERE NOT ({complete})) AS null_key_rows,
           count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
           ifnull(max(n), 0) AS max_rows_per_key
    FROM (SELECT count(*) AS n FROM {table} WHERE {complete} GROUP BY {keys})"""


SOURCE_KEY_AUDIT = " UNION ALL ".join(
    _key_audit_sql(table, keys) for table, keys in _KEYS.items()
)

_ORDERS = "purchase_orders WHERE odr_order_id = id"
_PRODUCTS = "catalog_products WHERE prd_product_id = id AND sit_site_id = site"
_LISTINGS = f"{plans.CURRENT_LISTINGS} WHERE ite_item_id = id AND sit_site_id = site"

SOURCE_REFERENCE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, count(*) AS row_count, count(*) - count(id) AS null_rows,
           count(*) FILTER (orphan) AS orphan_rows,
           count(DISTINCT (site, id)) FILTER (orphan) AS orphan_keys
    FROM (SELECT *, id NOTNULL AND NOT EXISTS (FROM {matches}) AS orphan
          FROM (SELECT {column} AS id, {site} AS site FROM {table}))"""
    for name, table, column, site, matches in [
        ("bid_order", "bids", "ord_order_id", "''", _ORDERS),
        ("payment_order", "payments", "ord_order_id", "''", _ORDERS),
        ("issue_order", "order_issues", "ord_order_id", "''", _ORDERS),
        (
            "bid_seller",
            "bids",
            "cus_cust_id_sel",
            "''",
            "sellers WHERE cus_cust_id = id",
        ),
        ("bid_listing", "bids", "ite_item_id", "sit_site_id", _LISTINGS),
        ("bid_product", "bids", "ctlg_prod_id", "sit_site_id", _PRODUCTS),
        ("optin_product", "optin_history", "ctlg_prod_id", "sit_site_id", _PRODUCTS),
        (
            "status_product",
            "product_status",
            "prd_product_id",
            "sit_site_id",
            _PRODUCTS,
        ),
    ]
)

ORDERS_MART_RECONCILIATION = f"""
    SELECT tim_day_winning_date, sit_site_id, gmv_total, ifnull(detail, 0) AS gmv_detail,
           gmv_detail - active AS gmv_multiplied, gmv_inactive, gmv_no_domain
    FROM (SELECT tim_day_winning_date, sit_site_id, ifnull(sum(amount), 0) AS gmv_total,
                 ifnull(sum(amount) FILTER (is_active), 0) AS active,
                 ifnull(sum(amount) FILTER (dom_domain_id NOTNULL AND NOT is_active), 0)
                     AS gmv_inactive,
                 ifnull(sum(amount) FILTER (dom_domain_id IS NULL), 0) AS gmv_no_domain
          FROM (SELECT *, {plans.is_active("dom_domain_id")} AS is_active
                FROM {plans.SALES_SINCE_LAUNCH})
          GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT tim_day_winning_date, sit_site_id, sum(gmv_ts) AS detail
                       FROM ({plans.ORDERS_DETAIL_OF_ALL_DAYS}) GROUP BY ALL)"""

ORDER_PAYMENT_RECONCILIATION = """
    WITH bid AS (SELECT ord_order_id FROM bids WHERE photo_id = 'TODATE'),
    known(id) AS (
        FROM bid UNION SELECT ord_order_id FROM payments
        UNION SELECT odr_order_id FROM purchase_orders),
    counted AS (
        SELECT id, (SELECT count(*) FROM bid WHERE ord_order_id = id) AS lines,
               (SELECT count(*) FROM payments WHERE ord_order_id = id) AS attempts,
               (SELECT count(*) FROM payments
                WHERE ord_order_id = id AND pay_status_id IN ('approved', 'refunded')) AS settled
        FROM known WHERE id NOTNULL)
    SELECT sit_site_id, odr_status_id, odr_order_id NOTNULL AS has_order, lines > 0 AS has_bid,
           CASE WHEN settled > 1 THEN 'several' WHEN settled = 1 THEN 'single'
                WHEN attempts > 0 THEN 'unsettled' ELSE 'none' END AS payment_state,
           count(*) AS order_count, sum(lines)::BIGINT AS bid_rows,
           sum(settled)::BIGINT AS settled_payments
    FROM counted LEFT JOIN purchase_orders ON odr_order_id = id GROUP BY ALL"""

ISSUE_MATURITY = f"""
    SELECT sit_site_id, issue_kind, order_month, count(*) AS issue_count,
           count(*) FILTER (lag <= 7) AS within_7, count(*) FILTER (lag <= 31) AS within_31,
           count(*) FILTER (lag <= 90) AS within_90,
           list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS lag_p50,
           list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS lag_p99, max(lag) AS lag_max
    FROM (SELECT issue.sit_site_id, issue_kind,
                 date_trunc('month', odr_created_dt)::DATE AS order_month,
                 ({plans.utc_day("issue.aud_ins_dt")} - odr_created_dt)::INT AS lag
          FROM order_issues issue JOIN purchase_orders purchase
          ON odr_order_id = ord_order_id AND purchase.sit_site_id = issue.sit_site_id)
    GROUP BY ALL"""

WINNER_AUDIT = f"""
    WITH offer AS (
        SELECT DISTINCT sit_site_id, ctlg_prod_id AS prd_product_id, ite_item_id, ite_current_price
        FROM {plans.CURRENT_LISTINGS}
        WHERE ite_catalog_listing = 1 AND ite_status = 'active' AND ite_ll_flag = 1),
    compared AS (
        SELECT sit_site_id AS site, prd_product_id, ite_item_id_winner AS winner,
               count(ite_item_id) AS offer_count, min(ite_current_price) AS best_price,
               count(*) FILTER (ite_item_id = ite_item_id_winner) AS own_offers,
               min(ite_current_price) FILTER (ite_item_id = ite_item_id_winner) AS own_price
        FROM (SELECT DISTINCT sit_site_id, prd_product_id, ite_item_id_winner
              FROM {plans.ACTIVE_STATUS})
        NATURAL LEFT JOIN offer GROUP BY ALL)
    SELECT site AS sit_site_id, prd_product_id, winner AS ite_item_id_winner, offer_count,
           best_price,
           CASE WHEN winner IS NULL THEN if(offer_count = 0, 'no_offer', 'no_winner')
                WHEN NOT EXISTS (FROM {plans.CURRENT_LISTINGS}
                                 WHERE sit_site_id = site AND ite_item_id = winner) THEN 'unknown'
                WHEN own_offers = 0 THEN 'not_an_offer'
                WHEN own_price IS NULL THEN 'unpriced'
                WHEN own_price = best_price THEN 'cheapest' ELSE 'undercut' END AS verdict
    FROM compared"""

SOURCE_FRESHNESS = f"""
    WITH dated(table_name, sit_site_id, day) AS (
        SELECT 'bids', sit_site_id, tim_day_winning_date FROM bids WHERE photo_id = 'TODATE'
        UNION ALL SELECT 'purchase_orders', sit_site_id, odr_created_dt FROM purchase_orders
        UNION ALL SELECT 'payments', NULL, pay_move_date FROM payments
        UNION ALL SELECT 'order_issues', sit_site_id, opened_dt FROM order_issues
        UNION ALL SELECT 'listings', sit_site_id, ite_auction_start FROM {plans.CURRENT_LISTINGS}
        UNION ALL SELECT 'live_listings', sit_site_id, tim_day FROM live_listings
        UNION ALL SELECT 'optin_history', sit_site_id, tim_day FROM optin_history)
    SELECT table_name, sit_site_id, count(*) FILTER (age = 1) AS row_count,
           count(*) FILTER (age > 1) / 4 AS usual_rows,
           CASE WHEN row_count = 0 THEN 'missing' WHEN 2 * row_count >= usual_rows THEN 'loaded'
                ELSE 'thin' END AS verdict
    FROM (SELECT *, {plans.RUN_DATE} - day AS age FROM dated WHERE age IN (1, 8, 15, 22, 29)
          UNION ALL BY NAME SELECT 'payments' AS table_name
          UNION ALL BY NAME SELECT table_name, unnest(['MLA', 'MLB', 'MLM']) AS sit_site_id
          FROM unnest(['bids', 'purchase_orders', 'order_issues', 'listings', 'live_listings',
                       'optin_history']) expected(table_name))
    GROUP BY table_name, sit_site_id"""
