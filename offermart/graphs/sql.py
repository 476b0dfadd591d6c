"""Recursive DuckDB reference queries for testing the graph reports with the default `Params`."""

from __future__ import annotations

from offermart.plans.sql import CURRENT_LISTINGS, IS_COUNTED, LINES, ON_SITES, last_days

_PRODUCT_EDGES_CTE = """
    link AS (
        SELECT own.sit_site_id, own.prd_product_id, own.prd_parent_id,
               above.prd_product_id AS parent
        FROM catalog_products own LEFT JOIN catalog_products above
        ON above.sit_site_id = own.sit_site_id
           AND own.prd_parent_id = concat(trim(above.sit_site_id, ' '), above.prd_product_id))"""

PRODUCT_TREE_ROOTS = f"""
    WITH RECURSIVE {_PRODUCT_EDGES_CTE},
    descent AS (
        SELECT sit_site_id, prd_product_id, prd_product_id AS root_id, 0 AS depth,
               if(prd_parent_id IS NULL, 'rooted', 'dangling') AS outcome
        FROM link WHERE parent IS NULL
        UNION ALL
        SELECT link.sit_site_id, link.prd_product_id, root_id, depth + 1, outcome
        FROM link JOIN descent
        ON descent.sit_site_id = link.sit_site_id AND descent.prd_product_id = parent)
    SELECT sit_site_id, prd_product_id, root_id, depth, ifnull(outcome, 'loop') AS outcome
    FROM link NATURAL LEFT JOIN descent"""

PRODUCT_TREE_SALES = f"""
    WITH RECURSIVE {_PRODUCT_EDGES_CTE},
    family AS (
        SELECT sit_site_id, prd_product_id, prd_product_id AS ctlg_prod_id
        FROM link WHERE {ON_SITES}
        UNION
        SELECT sit_site_id, parent, ctlg_prod_id FROM family NATURAL JOIN link WHERE parent NOTNULL)
    SELECT sit_site_id, prd_product_id, count(DISTINCT ctlg_prod_id) AS family_size,
           ifnull(sum(base_amount) FILTER (ctlg_prod_id = prd_product_id), 0) AS gmv_own,
           ifnull(sum(base_amount), 0) AS gmv_family,
           ifnull(sum(base_amount) FILTER (is_catalog), 0) AS gmv_family_bb
    FROM family NATURAL LEFT JOIN (FROM {LINES} WHERE {IS_COUNTED} AND {last_days("sale_day", 31)})
    GROUP BY ALL"""

LISTING_LINEAGES = f"""
    WITH RECURSIVE listing AS (SELECT DISTINCT * FROM {CURRENT_LISTINGS}),
    upward AS (
        SELECT sit_site_id, ite_item_id AS here, parent_item_id AS there FROM listing
        SEMI JOIN (SELECT sit_site_id, ite_item_id AS parent_item_id FROM listing)
        USING (sit_site_id, parent_item_id)),
    link AS (SELECT * FROM (FROM upward UNION SELECT sit_site_id, there, here FROM upward)),
    reach AS (
        SELECT sit_site_id, ite_item_id, ite_item_id AS here FROM listing
        UNION SELECT sit_site_id, ite_item_id, there FROM reach NATURAL JOIN link)
    SELECT sit_site_id, lineage_id, count(*) AS listing_count,
           count(*) FILTER (ite_catalog_listing = 1) AS catalog_count,
           min(ite_auction_start) AS first_start, ifnull(sum(sold), 0) AS gmv
    FROM listing
    NATURAL JOIN (SELECT sit_site_id, ite_item_id, min(here) AS lineage_id FROM reach GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT sit_site_id, ite_item_id, sum(base_amount) AS sold FROM {LINES}
                       WHERE {IS_COUNTED} GROUP BY ALL)
    GROUP BY ALL"""

SELLER_COMPETITION_GROUPS = f"""
    WITH RECURSIVE offer AS (
        SELECT DISTINCT sit_site_id, ctlg_prod_id, cus_cust_id_sel AS here FROM live_listings
        WHERE {ON_SITES} AND {last_days("tim_day", 31)} AND ctlg_prod_id NOTNULL
          AND livelistings_catalog > 0),
    rival AS (
        SELECT DISTINCT sit_site_id, here, there
        FROM offer NATURAL JOIN (SELECT * RENAME (here AS there) FROM offer)),
    reach AS (
        SELECT sit_site_id, here AS cus_cust_id_sel, here FROM offer
        UNION SELECT sit_site_id, cus_cust_id_sel, there FROM reach NATURAL JOIN rival)
    SELECT sit_site_id, cus_cust_id_sel, min(here) AS group_id,
           count(DISTINCT here) AS group_sellers, count(DISTINCT ctlg_prod_id) AS group_products,
           count(*) FILTER (here = cus_cust_id_sel) AS own_products
    FROM reach NATURAL JOIN offer GROUP BY ALL"""
