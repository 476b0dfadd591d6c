"""The exact reports stated in DuckDB SQL, for the default `Params`. The tests compare the two."""

from __future__ import annotations

from offermart.plans import sql as plans
from offermart.plans.sql import (
    LAUNCH,
    LINES,
    ON_SITES,
    RUN_DATE,
    SALES_SINCE_LAUNCH,
    last_days,
)


def _date_spine_sql(first: str) -> str:
    return (
        f"(SELECT unnest(range({first}, {RUN_DATE}, INTERVAL 1 DAY))::DATE AS tim_day)"
    )


CATALOG_SHARE_ROLLUP = f"""
    SELECT CASE grouping(sit_site_id, sale_month, dom_domain_id)
               WHEN 0 THEN 'domain' WHEN 1 THEN 'month' WHEN 3 THEN 'site' ELSE 'all' END AS grain,
           sit_site_id, sale_month, dom_domain_id, ifnull(sum(amount), 0) AS gmv,
           ifnull(sum(amount) FILTER (is_catalog), 0) AS gmv_bb,
           count(DISTINCT cus_cust_id_sel) AS sellers,
           count(DISTINCT cus_cust_id_sel) FILTER (is_catalog) AS sellers_bb,
           gmv_bb::DOUBLE / nullif(gmv, 0) AS bb_share
    FROM (SELECT *, date_trunc('month', sale_day)::DATE AS sale_month FROM {SALES_SINCE_LAUNCH})
    GROUP BY ROLLUP (sit_site_id, sale_month, dom_domain_id) HAVING count(*) > 0"""

CATALOG_SHARE_ROLLING = f"""
    WITH sale AS (
        SELECT sit_site_id, dom_domain_id, sale_day,
               ifnull(sum(amount) FILTER (is_catalog), 0) AS won,
               ifnull(sum(amount) FILTER ({plans.IS_CATALOG_READY}), 0) AS open
        FROM {SALES_SINCE_LAUNCH} WHERE dom_domain_id NOTNULL GROUP BY ALL)
    SELECT sit_site_id, dom_domain_id, tim_day, sum(if(age = 0, won, 0)) AS gmv_bb,
           sum(if(age = 0, open, 0)) AS gmv_optineable,
           sum(won) FILTER (age BETWEEN 0 AND 6)::DOUBLE
               / nullif(sum(open) FILTER (age BETWEEN 0 AND 6), 0) AS share_7,
           sum(won) FILTER (age BETWEEN 0 AND 30)::DOUBLE
               / nullif(sum(open) FILTER (age BETWEEN 0 AND 30), 0) AS share_31,
           sum(if(age >= 0, won, 0)) AS gmv_bb_to_date
    FROM (SELECT *, tim_day - sale_day AS age FROM sale, {_date_spine_sql(LAUNCH)}) GROUP BY ALL"""

PRODUCT_SUPPLY_DAILY = f"""
    WITH daily AS (
        SELECT * REPLACE (ifnull(ll, 0) AS ll, ifnull(ll_bb, 0) AS ll_bb) FROM (
            SELECT tim_day, sit_site_id, prd_product_id, {plans.SUPPLY_MEASURES}
            FROM (SELECT DISTINCT tim_day, sit_site_id, prd_product_id
                  FROM {plans.ACTIVE_STATUS}, {_date_spine_sql(f"{RUN_DATE} - 31")})
            NATURAL LEFT JOIN (
                SELECT DISTINCT * RENAME (ctlg_prod_id AS prd_product_id) FROM live_listings)
            GROUP BY ALL))
    SELECT *, ll_bb <= 0 AND (tim_day - 1, sit_site_id, prd_product_id) IN (
               SELECT (tim_day, sit_site_id, prd_product_id) FROM daily
               WHERE ll_bb > 0) AS lost_offer
    FROM daily"""

PRODUCTS_TO_ACTIVATE = f"""
    SELECT sit_site_id, dom_domain_id,
           row_number() OVER (PARTITION BY sit_site_id, dom_domain_id
                              ORDER BY gmv DESC, prd_product_id)::INT AS place,
           prd_product_id, prd_name, gmv, sellers,
           {plans.is_active("dom_domain_id")} AS domain_active
    FROM catalog_products ANTI JOIN {plans.ACTIVE_STATUS} USING (sit_site_id, prd_product_id)
    JOIN (SELECT sit_site_id, ctlg_prod_id AS prd_product_id, ifnull(sum(base_amount), 0) AS gmv,
                 count(DISTINCT cus_cust_id_sel) AS sellers
          FROM {LINES} WHERE {plans.IS_COUNTED} AND {ON_SITES} AND {last_days("sale_day", 31)}
          GROUP BY ALL) USING (sit_site_id, prd_product_id)
    QUALIFY place <= 10"""

PRICE_COMPETITIVENESS = f"""
    SELECT sit_site_id, dom_domain_id, benchmark_kind, count(*) AS compared,
           count(*) FILTER (price < benchmark) AS cheaper,
           count(*) FILTER (price = benchmark) AS same_price,
           count(*) FILTER (price > benchmark) AS dearer,
           median(price::DOUBLE / benchmark) AS median_ratio
    FROM (SELECT DISTINCT sit_site_id, dom_domain_id, prd_product_id, ite_price_winner AS price
          FROM {plans.ACTIVE_STATUS} WHERE {ON_SITES})
    NATURAL JOIN (
        SELECT sit_site_id, prd_product_id, precio_vip AS benchmark, 'ordinary' AS benchmark_kind
        FROM ({plans.PRICE_FLOOR})
        UNION ALL SELECT *, 'competitor' FROM ({plans.COMPETITOR_PRICES}))
    WHERE price > 0 AND benchmark > 0 GROUP BY ALL"""

SELLER_CONCENTRATION = f"""
    WITH seller AS (
        SELECT sit_site_id, ctlg_prod_id, cus_cust_id_sel, sum(base_amount) AS own
        FROM {SALES_SINCE_LAUNCH}
        WHERE is_catalog AND ctlg_prod_id NOTNULL AND {last_days("sale_day", 90)}
        GROUP BY ALL HAVING own > 0)
    SELECT sit_site_id, ctlg_prod_id, count(*) AS sellers, sum(own) AS gmv,
           first(cus_cust_id_sel ORDER BY own DESC, cus_cust_id_sel) AS top_seller,
           max(share) AS top_share, sum(share * share) AS hhi
    FROM (SELECT *, own::DOUBLE / sum(own) OVER (PARTITION BY sit_site_id, ctlg_prod_id) AS share
          FROM seller)
    GROUP BY ALL"""

SELLER_ADOPTION_COHORTS = f"""
    WITH member AS (
        SELECT sit_site_id, cus_cust_id_sel,
               date_trunc('month', min(sale_day))::DATE AS cohort_month
        FROM {SALES_SINCE_LAUNCH} WHERE is_catalog GROUP BY ALL),
    followed AS (
        SELECT *, unnest(range(date_diff('month', cohort_month, {RUN_DATE} - 1) + 1))::INT
                      AS months_since
        FROM member)
    SELECT sit_site_id, cohort_month, months_since, count(DISTINCT cus_cust_id_sel) AS cohort_size,
           count(DISTINCT cus_cust_id_sel) FILTER (that_month) AS sellers_selling,
           count(DISTINCT cus_cust_id_sel) FILTER (that_month AND is_catalog) AS sellers_bb,
           sellers_bb / cohort_size AS retention
    FROM (SELECT *, date_diff('month', cohort_month, sale_day) = months_since AS that_month
          FROM followed NATURAL JOIN {SALES_SINCE_LAUNCH})
    GROUP BY sit_site_id, cohort_month, months_since"""

PORTFOLIO_PERIODS_MERGED = """
    WITH period AS (
        SELECT cus_cust_id_sel, ite_official_store_id, fecha_desde AS since,
               ifnull(fecha_hasta, 'infinity') AS until
        FROM seller_portfolio WHERE ite_official_store_id NOTNULL AND since <= until),
    opening AS (
        SELECT DISTINCT cus_cust_id_sel, ite_official_store_id, since, since AS fecha_desde
        FROM period this
        WHERE NOT EXISTS (FROM period
                          WHERE cus_cust_id_sel = this.cus_cust_id_sel
                            AND ite_official_store_id = this.ite_official_store_id
                            AND this.since - 1 BETWEEN since AND until))
    SELECT cus_cust_id_sel, ite_official_store_id, fecha_desde,
           nullif(max(until), 'infinity') AS fecha_hasta, count(*) AS source_rows
    FROM period ASOF JOIN opening USING (cus_cust_id_sel, ite_official_store_id, since)
    GROUP BY ALL"""

ADVISOR_SCORECARD = f"""
    SELECT *, rank() OVER (PARTITION BY sit_site_id ORDER BY attainment DESC)::INT AS place
    FROM (SELECT sit_site_id, asesor_id, count(DISTINCT cus_cust_id_sel) AS sellers,
                 count(DISTINCT ite_item_id) AS target_items,
                 count(DISTINCT ite_item_id) FILTER (en_bb > 0) AS items_in_bb,
                 items_in_bb / target_items AS attainment
          FROM ({plans.ADVISOR_CANDIDATES}) GROUP BY sit_site_id, asesor_id)"""

TOP_OPTIN_OPPORTUNITIES = f"""
    SELECT sit_site_id, asesor_id, cus_cust_id_sel, ite_item_id, ifnull(sold, 0) AS gmv,
           row_number() OVER (PARTITION BY sit_site_id, asesor_id
                              ORDER BY gmv DESC, ite_item_id, cus_cust_id_sel)::INT AS place
    FROM (SELECT DISTINCT sit_site_id, asesor_id, cus_cust_id_sel, ite_item_id
          FROM optin_history NATURAL JOIN seller_portfolio
          WHERE {ON_SITES} AND {last_days("tim_day", 1)} AND {plans.IS_CANDIDATE}
            AND fecha_hasta IS NULL AND asesor_id NOTNULL)
    NATURAL LEFT JOIN (
        SELECT sit_site_id, ite_item_id, sum(base_amount) AS sold FROM {SALES_SINCE_LAUNCH}
        WHERE {last_days("sale_day", 31)} GROUP BY ALL)
    QUALIFY place <= 20"""

OPTIN_SPELLS = """
    WITH daily AS (
        SELECT sit_site_id, ite_item_id, ite_var_id, tim_day,
               ['ineligible', 'eligible', 'ready', 'competing'][max(
                   CASE 1 WHEN ite_var_opt_competing THEN 4 WHEN ite_var_opt_ready_for_optin THEN 3
                          WHEN ite_opt_elegible THEN 2 ELSE 1 END)] AS standing
        FROM optin_history GROUP BY ALL),
    spell AS (
        SELECT sit_site_id, ite_item_id, ite_var_id, min(tim_day) AS first_day,
               max(tim_day) AS last_day, standing, count(*)::INT AS day_count
        FROM (SELECT *, tim_day - row_number() OVER (
                  PARTITION BY sit_site_id, ite_item_id, ite_var_id, standing
                  ORDER BY tim_day)::INT AS island
              FROM daily)
        GROUP BY sit_site_id, ite_item_id, ite_var_id, standing, island)
    FROM spell NATURAL LEFT JOIN (
        SELECT * EXCLUDE (tim_day, standing), tim_day - 1 AS last_day, standing AS next_standing
        FROM daily)"""

FORCED_BEFORE_AFTER = f"""
    SELECT sit_site_id, ite_item_id, parent_item_id, ite_auction_start,
           ifnull(sum(units) FILTER (of_parent AND age BETWEEN -14 AND -1), 0)::BIGINT AS si_before,
           ifnull(sum(units) FILTER (of_parent AND age BETWEEN 0 AND 13), 0)::BIGINT
               AS si_after_site,
           ifnull(sum(units) FILTER (item = ite_item_id AND age BETWEEN 0 AND 13), 0)::BIGINT
               AS si_after_bb,
           if(si_before > 0, (si_after_site + si_after_bb) / si_before, NULL) AS lift
    FROM (SELECT *, sale_day - ite_auction_start AS age,
                 item = parent_item_id AND variation = parent_var_id AS of_parent
          FROM ({plans.FORCED_ITEMS})
          LEFT JOIN (SELECT sit_site_id, ite_item_id AS item, sale_day, units,
                            ifnull(ite_variation_id, 0) AS variation
                     FROM {LINES} WHERE {plans.IS_MAIN_SALE}) USING (sit_site_id))
    WHERE parent_item_id NOTNULL AND parent_var_id NOTNULL AND ite_auction_start + 14 <= {RUN_DATE}
    GROUP BY sit_site_id, ite_item_id, parent_item_id, ite_auction_start"""

FORCED_CLAIM_RATES = f"""
    SELECT sit_site_id, ite_dom_domain_id, site_bb, count(DISTINCT ord_order_id) AS order_count,
           count(DISTINCT ord_order_id) FILTER (has_claim) AS claim_orders,
           claim_orders / order_count AS claim_rate,
           any_value(claim_reason ORDER BY with_reason DESC, claim_reason) AS top_reason
    FROM (SELECT *, count(DISTINCT ord_order_id) OVER (
              PARTITION BY sit_site_id, ite_dom_domain_id, site_bb, claim_reason) AS with_reason
          FROM {plans.FORCED_PAIRS} {plans.join_issues("claim")} WHERE ord_order_id NOTNULL)
    GROUP BY sit_site_id, ite_dom_domain_id, site_bb"""

CANCELLATION_RATES = f"""
    SELECT sit_site_id, dom_domain_id, segmento,
           ite_catalog_listing IS NOT DISTINCT FROM 1 AS is_catalog,
           count(DISTINCT ord_order_id) AS order_count,
           count(DISTINCT ord_order_id) FILTER (issue_kind = 'cancellation') AS cancelled_orders,
           count(DISTINCT ord_order_id) FILTER (issue_kind = 'case') AS case_orders,
           count(DISTINCT ord_order_id) FILTER (issue_kind = 'claim') AS claim_orders,
           cancelled_orders / order_count AS cancel_rate, case_orders / order_count AS case_rate,
           claim_orders / order_count AS claim_rate
    FROM ({plans.SEGMENTED_SALES_90D}) LEFT JOIN order_issues USING (ord_order_id, sit_site_id)
    WHERE ord_order_id NOTNULL GROUP BY sit_site_id, dom_domain_id, segmento, is_catalog"""

_NUMBERED_SALES = f"""(
    SELECT *, row_number() OVER () AS line, date_trunc('month', sale_day)::DATE AS sale_month
    FROM {plans.SALES_SINCE_LAUNCH})"""

ADVISOR_SALES_CREDIT = f"""
    SELECT sit_site_id, sale_month, asesor_id, count(DISTINCT cus_cust_id_sel) AS sellers,
           count(*) AS line_count, count(*) FILTER (advisors > 1) AS shared_lines,
           ifnull(fsum(amount::DOUBLE / advisors), 0) AS gmv,
           ifnull(fsum(amount::DOUBLE / advisors) FILTER (is_catalog), 0) AS gmv_bb
    FROM (SELECT *, count(*) OVER (PARTITION BY line) AS advisors
          FROM (SELECT DISTINCT sale.*, asesor_id
                FROM {_NUMBERED_SALES} sale LEFT JOIN seller_portfolio period
                ON period.cus_cust_id_sel = sale.cus_cust_id_sel AND asesor_id NOTNULL
                AND period.sit_site_id = sale.sit_site_id
                AND sale_day BETWEEN fecha_desde AND ifnull(fecha_hasta, DATE '9999-12-31')))
    GROUP BY ALL"""

WINNER_SALES_CAPTURE = f"""
    SELECT sit_site_id, dom_domain_id, sale_month,
           CASE WHEN recorded ISNULL THEN 'no_state'
                WHEN status IS DISTINCT FROM 'active' THEN 'not_active'
                WHEN winner ISNULL THEN 'no_winner' WHEN winner = ite_item_id THEN 'winner'
                ELSE 'other' END AS outcome,
           count(*) AS line_count, ifnull(sum(base_amount), 0) AS gmv
    FROM (SELECT DISTINCT ON (line) sale.*, state.aud_ins_dt AS recorded, status,
                 ite_item_id_winner AS winner
          FROM {_NUMBERED_SALES} sale LEFT JOIN product_status state
          ON state.sit_site_id = sale.sit_site_id AND prd_product_id = ctlg_prod_id
          AND {plans.utc_day("state.aud_ins_dt")} < sale_day
          WHERE is_catalog
          ORDER BY recorded DESC, winner DESC NULLS LAST, ite_price_winner DESC NULLS LAST,
                   status DESC NULLS LAST)
    GROUP BY ALL"""
