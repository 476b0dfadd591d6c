"""DuckDB reference queries for the expected output of each job simulation with default `Params`."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from offermart.audits.builds import PAIRED_BY
from offermart.plans import sql as plans
from offermart.sources.schemas import SALE_DAY, SOURCE_SCHEMAS


def _run_date_sql(offset: int) -> str:
    return f"({plans.RUN_DATE} + {offset})"


def _union_runs_sql(build_query: Callable[[str], str], offsets: Iterable[int]) -> str:
    return " UNION ALL ".join(
        f"({build_query(_run_date_sql(offset))})" for offset in offsets
    )


def _core_mart_sql(offsets: Iterable[int]) -> str:
    return plans.with_order_counters(_union_runs_sql(plans.core_day_rows, offsets))


CORE_MART_JOB = _core_mart_sql(range(-2, 1))
CORE_MART_BACKFILL = _core_mart_sql(range(-28, 1))
READINESS_HISTORY_JOB = _union_runs_sql(plans.product_readiness, range(-2, 1))
ORDERS_MART_JOB = _union_runs_sql(plans.orders_mart, range(-2, 1))
SELLERS_LISTINGS_JOB = _union_runs_sql(plans.sellers_listings, (-1, 0))
SELLERS_LISTINGS_WINDOW_REFRESH = f"SELECT DISTINCT * FROM ({SELLERS_LISTINGS_JOB})"
FORCED_STATUS_HISTORY_JOB = _union_runs_sql(plans.forced_status_counts, (-1, 0, 0))
PRODUCT_SNAPSHOT_JOB = plans.PRODUCT_SNAPSHOT
ADVISOR_TARGETS_JOB = plans.ADVISOR_CANDIDATES

CANCELLATIONS_JOB = f"""
    FROM ({plans.cancellations(_run_date_sql(-2))}) WHERE tim_day_winning_date < {_run_date_sql(-90)}
    UNION ALL ({plans.CANCELLATIONS})"""

ORDER_COUNTERS_INCREMENTAL = plans.order_counters(
    plans.RUN_DATE, seen=f"{plans.utc_day('aud_ins_dt')} < {plans.RUN_DATE}"
)


def stored_rows_sql(
    offsets: tuple[int, ...], build_source_ctes: Callable[[str], str] = lambda _: ""
) -> dict[str, str]:
    """Return a query per target for its rows after the runs in `offsets`, which must end with 0.

    `build_source_ctes` maps a run date to a WITH clause that shadows the source tables with their
    contents as of that date.
    """

    def union_runs(
        build_query: Callable[[str], str], run_offsets: Iterable[int] = offsets
    ) -> str:
        return _union_runs_sql(
            lambda night: f"{build_source_ctes(night)} FROM ({build_query(night)})",
            run_offsets,
        )

    def select_last_run(query: str) -> str:
        return union_runs(lambda _: query, [0])

    counters_sql = select_last_run(plans.ORDER_COUNTERS)
    return {
        "core_mart": f"""
            FROM ({union_runs(plans.core_day_rows)}) LEFT JOIN ({counters_sql})
            USING (tim_day, sit_site_id, prd_product_id, dom_domain_id)""",
        "product_snapshot": select_last_run(plans.PRODUCT_SNAPSHOT),
        "readiness_history": union_runs(plans.product_readiness),
        "orders_mart": union_runs(plans.orders_mart),
        "sellers_listings": union_runs(plans.sellers_listings),
        "cancellations": f"""
            FROM ({union_runs(plans.cancellations, offsets[:1])}) WHERE {SALE_DAY} < {_run_date_sql(-90)}
            UNION ALL {select_last_run(plans.CANCELLATIONS)}""",
        "forced_status_history": union_runs(plans.forced_status_counts),
        "advisor_targets": select_last_run(plans.ADVISOR_CANDIDATES),
    }


def control_rows_sql(
    target_queries: dict[str, str], core_control_col: str
) -> dict[str, str]:
    """Return a query per target that selects the day, site and control value of each row."""
    columns = {
        "core_mart": ("tim_day", core_control_col),
        "product_snapshot": ("NULL::DATE", "si"),
        "readiness_history": (SALE_DAY, "bb_ready"),
        "orders_mart": (SALE_DAY, "si_ts"),
        "sellers_listings": (SALE_DAY, "ll"),
        "cancellations": (SALE_DAY, "orders_domains_active"),
        "forced_status_history": (SALE_DAY, "items"),
        "advisor_targets": ("tim_day", "optineable"),
    }
    return {
        target: f"""(
            SELECT {date_expr} AS stored_day, sit_site_id, {control_col} AS control FROM ({target_queries[target]}))"""
        for target, (date_expr, control_col) in columns.items()
    }


NIGHTLY_RUN = " UNION ALL ".join(
    f"""
    SELECT '{target}' AS target, count(*) AS row_count, min(stored_day) AS first_day,
           max(stored_day) AS last_day, ifnull(sum(control), 0)::BIGINT AS control_total
    FROM {query}"""
    for target, query in control_rows_sql(stored_rows_sql((0,)), "si_site").items()
)

NIGHTLY_RUN_RESTART = " UNION ALL ".join(
    f"""
    SELECT '{target}' AS target, stored_day AS tim_day, count(*) AS row_count,
           ifnull(sum(control), 0)::BIGINT AS control_total
    FROM {query} GROUP BY stored_day"""
    for target, query in control_rows_sql(
        stored_rows_sql((-1, 0)), "orders_totales"
    ).items()
)

_TWO_NIGHT_CTES = ", ".join(
    f"{target} AS ({query})" for target, query in stored_rows_sql((-1, 0)).items()
)
_SITE_AND_DOMAIN = "sit_site_id, dom_domain_id"
_DAY_SITE_AND_DOMAIN = f"{SALE_DAY} AS tim_day, {_SITE_AND_DOMAIN}"

MARTS_SQL_DASHBOARD = f"""
    WITH {_TWO_NIGHT_CTES}
    SELECT tim_day, {_SITE_AND_DOMAIN}, sum(gmv_site) AS gmv_site,
           sum(orders_totales)::BIGINT AS orders_totales, sum(gmv_lc) AS gmv_lc,
           sum(bb_ready)::BIGINT AS bb_ready, sum(bb_with_winner)::BIGINT AS bb_with_winner,
           sum(gmv_ts) AS gmv_ts, sum(gmv_bb) AS gmv_bb, sum(ll)::BIGINT AS ll,
           sum(ll_optineables)::BIGINT AS ll_optineables, sum(gmv_bb_cancelled) AS gmv_bb_cancelled,
           sum(items)::BIGINT AS items, count(optineable) AS advisor_rows
    FROM (SELECT tim_day, {_SITE_AND_DOMAIN}, gmv_site, orders_totales FROM core_mart
          UNION ALL BY NAME SELECT {_run_date_sql(-1)} AS tim_day, {_SITE_AND_DOMAIN}, gmv_lc FROM product_snapshot
          UNION ALL BY NAME SELECT {_DAY_SITE_AND_DOMAIN}, bb_ready, bb_with_winner FROM readiness_history
          UNION ALL BY NAME SELECT {_DAY_SITE_AND_DOMAIN}, gmv_ts, gmv_bb FROM orders_mart
          UNION ALL BY NAME SELECT {_DAY_SITE_AND_DOMAIN}, ll, ll_optineables
                            FROM (SELECT DISTINCT * FROM sellers_listings)
          UNION ALL BY NAME SELECT {_DAY_SITE_AND_DOMAIN}, gmv_bb_cancelled FROM cancellations
          UNION ALL BY NAME SELECT {_DAY_SITE_AND_DOMAIN}, items FROM forced_status_history
          UNION ALL BY NAME SELECT tim_day, {_SITE_AND_DOMAIN}, optineable FROM advisor_targets)
    GROUP BY ALL"""


def _sources_as_of_sql(night: str) -> str:
    return "WITH " + ", ".join(
        f"{table} AS (FROM {table} WHERE {plans.utc_day('aud_ins_dt')} < {night})"
        for table in ("bids", "purchase_orders", "payments", "order_issues")
    )


def _comparison_sql(target: str, join_keys: list[str], measures: list[str]) -> str:
    old_sql = stored_rows_sql((0,), _sources_as_of_sql)[target]
    new_sql = stored_rows_sql((0,))[target]
    join_condition = " AND ".join(
        f"old.{name} IS NOT DISTINCT FROM new.{name}" for name in join_keys
    )
    mismatch_counts_sql = ", ".join(
        f"count(*) FILTER (in_old AND in_new AND old.{name} IS DISTINCT FROM new.{name})"
        for name in measures
    )
    return f"""
    SELECT '{target}' AS target, unnest({measures}) AS column_name, paired, only_old, only_new,
           unnest(counts) AS differing
    FROM (SELECT count(*) FILTER (in_old AND in_new) AS paired,
                 count(*) - count(in_new) AS only_old, count(*) - count(in_old) AS only_new,
                 [{mismatch_counts_sql}] AS counts
          FROM (SELECT *, true AS in_old FROM ({old_sql})) old
          FULL JOIN (SELECT *, true AS in_new FROM ({new_sql})) new ON {join_condition})"""


MART_BUILD_COMPARISON = " UNION ALL ".join(
    _comparison_sql(
        spec.name, join_keys, [name for name in spec.columns if name not in join_keys]
    )
    for spec, join_keys in PAIRED_BY
)

# Assumes every daily partition is smaller than half the target file size.
LANDED_BIDS_COMPACTION = f"""
    SELECT photo_id, {SALE_DAY}, 1::BIGINT AS file_count, count(*) AS row_count,
           ifnull(sum(units), 0)::BIGINT AS si, ifnull(sum(base_amount), 0) AS gmv
    FROM {plans.LINES} GROUP BY ALL"""

_SLICES = {
    "day": plans.last_days("sale_day", 1),
    "last_31": plans.last_days("sale_day", 31),
    "last_90": plans.last_days("sale_day", 90),
    "since_launch": f"sale_day >= {plans.LAUNCH} AND sale_day < {plans.RUN_DATE}",
    "all": "true",
}

BIDS_DAILY_LOAD = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS slice_name, photo_id, sit_site_id, count(*) AS row_count,
           ifnull(sum(units), 0)::BIGINT AS si, ifnull(sum(base_amount), 0) AS gmv
    FROM {plans.LINES} WHERE {condition} GROUP BY photo_id, sit_site_id"""
    for name, condition in _SLICES.items()
)

PRODUCT_STATUS_UPSERT = """
    SELECT DISTINCT ON (sit_site_id, prd_product_id) * FROM product_status
    ORDER BY aud_ins_dt DESC, ite_item_id_winner DESC NULLS LAST, ite_price_winner DESC NULLS LAST,
             status DESC NULLS LAST, dom_domain_id DESC NULLS LAST"""

_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(old.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)"
    for name in sorted(SOURCE_SCHEMAS["listings"])
    if name != "photo_id"
)

LISTING_PHOTO_MERGE = f"""
    SELECT sit_site_id, ite_item_id,
           CASE WHEN old.photo_id IS NULL THEN 'inserted' WHEN new.photo_id IS NULL THEN 'deleted'
                ELSE 'updated' END AS change_kind,
           if(change_kind = 'updated', concat_ws(',', {_CHANGED_COLUMNS_SQL}), NULL) AS changed_columns,
           old.ite_current_price AS old_price, new.ite_current_price AS new_price
    FROM (SELECT DISTINCT * FROM listings WHERE photo_id = 'M-1') old
    FULL JOIN (SELECT DISTINCT * FROM {plans.CURRENT_LISTINGS}) new USING (sit_site_id, ite_item_id)
    WHERE changed_columns IS DISTINCT FROM ''"""
