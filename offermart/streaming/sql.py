"""DuckDB queries that compute each replay's expected result from full tables with default `Params`."""

from __future__ import annotations

from offermart.plans import sql as plans

STREAM_SITE_TOTALS = f"""
    SELECT tim_day_winning_date, sit_site_id, count(*) AS line_count,
           ifnull(sum(units), 0)::BIGINT AS si_ts, ifnull(sum(amount), 0) AS gmv_ts,
           ifnull(sum(amount) FILTER (is_catalog), 0) AS gmv_bb
    FROM {plans.LINES} WHERE {plans.IS_MAIN_SALE} AND {plans.ON_SITES} GROUP BY ALL"""

STREAM_ORDERS_MART = plans.ORDERS_DETAIL_OF_ALL_DAYS

STREAM_BIDS_DEDUP = f"""
    SELECT photo_id, tim_day_winning_date, sit_site_id, count(*) AS row_count,
           ifnull(sum(units), 0)::BIGINT AS si, ifnull(sum(base_amount), 0) AS gmv
    FROM (SELECT DISTINCT * FROM {plans.LINES}) GROUP BY ALL"""

STREAM_ORDER_PAYMENTS = """
    SELECT odr_order_id, sit_site_id, odr_created_dt, odr_status_id, pay_status_id,
           (pay_move_date - odr_created_dt)::INT AS days_to_pay,
           greatest(purchase.aud_ins_dt, payment.aud_ins_dt) AS paired_at
    FROM payments payment JOIN purchase_orders purchase ON odr_order_id = ord_order_id
    WHERE pay_status_id IN ('approved', 'refunded')
      AND abs(epoch_us(purchase.aud_ins_dt) - epoch_us(payment.aud_ins_dt)) <= 90 * 86400000000"""

STREAM_WINNER_CHANGES = """
    WITH version AS (
        SELECT sit_site_id, prd_product_id, aud_ins_dt, max(ite_item_id_winner) AS winner
        FROM product_status GROUP BY ALL)
    SELECT sit_site_id, prd_product_id, count(*) AS version_count,
           count(*) FILTER (changed) AS winner_changes,
           last(winner ORDER BY aud_ins_dt) AS current_winner,
           ifnull(max(aud_ins_dt) FILTER (changed), min(aud_ins_dt)) AS winner_since
    FROM (SELECT *, winner IS DISTINCT FROM lag(winner, 1, winner) OVER (
              PARTITION BY sit_site_id, prd_product_id ORDER BY aud_ins_dt) AS changed
          FROM version)
    GROUP BY ALL"""

STREAM_OPTIN_PROGRESS = """
    SELECT sit_site_id, ite_item_id, min(tim_day) AS first_seen, max(tim_day) AS last_seen,
           min(tim_day) FILTER (ite_opt_elegible = 1) AS first_eligible,
           min(tim_day) FILTER (ite_var_opt_ready_for_optin = 1) AS first_ready,
           min(tim_day) FILTER (competing) AS first_competing,
           (first_competing - first_ready)::INT AS days_to_compete,
           last(competing ORDER BY tim_day, competing) AS competing_now
    FROM (SELECT *, ite_var_opt_competing IS NOT DISTINCT FROM 1 AS competing FROM optin_history)
    GROUP BY sit_site_id, ite_item_id"""

STREAM_FORCED_ISSUE_WINDOWS = f"""
    SELECT window_start, window_start + 6 AS window_end, sit_site_id, issue_kind,
           count(*) AS issue_count
    FROM (SELECT *, opened_dt - unnest(range(7))::INT AS window_start FROM order_issues)
    SEMI JOIN (FROM {plans.FORCED_PAIRS} WHERE site_bb = 'BB') USING (ord_order_id, sit_site_id)
    GROUP BY window_start, sit_site_id, issue_kind"""
