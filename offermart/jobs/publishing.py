"""Publish the reporting tables as SQL views and query them for the dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offermart.jobs.nightly import JOBS
from offermart.sinks.table import StoredTable
from offermart.sinks.views import publish_view
from offermart.sources.schemas import DOMAIN, SALE_DAY, SITE

# Dashboard inputs as (source view or subquery, date expression, measure columns).
_PANELS = [
    ("core_mart", "tim_day", ["gmv_site", "orders_totales"]),
    ("product_snapshot", ":snapshot_day", ["gmv_lc"]),
    ("readiness_history", SALE_DAY, ["bb_ready", "bb_with_winner"]),
    ("orders_mart", SALE_DAY, ["gmv_ts", "gmv_bb"]),
    ("(SELECT DISTINCT * FROM sellers_listings)", SALE_DAY, ["ll", "ll_optineables"]),
    ("cancellations", SALE_DAY, ["gmv_bb_cancelled"]),
    ("forced_status_history", SALE_DAY, ["items"]),
    ("(SELECT *, 1 AS advisor_row FROM advisor_targets)", "tim_day", ["advisor_row"]),
]


def publish_targets(
    spark: SparkSession, target_dir: str, database: str | None = None
) -> list[str]:
    """Register a view for each nightly target, in this session or in `database`. No job is run."""
    tables = (StoredTable(spark, target_dir, job.target) for job in JOBS)
    return [publish_view(table, database=database) for table in tables]


def dashboard(spark: SparkSession, snapshot_day: date) -> DataFrame:
    """Aggregate the main measures of all published targets by day, site and domain.

    The targets are unioned because a join would fan out rows and inflate the measures. The product
    snapshot has no date column and is reported under `snapshot_day`.
    """
    *sum_cols, count_col = measures = [
        name for _, _, source_measures in _PANELS for name in source_measures
    ]
    union_sql = " UNION ALL ".join(f"""SELECT {date_expr} AS tim_day, {SITE}, {DOMAIN},
                   {", ".join(name if name in source_measures else f"NULL AS {name}" for name in measures)}
            FROM {source}""" for source, date_expr, source_measures in _PANELS)
    query = f"""
        SELECT tim_day, {SITE}, {DOMAIN}, {", ".join(f"sum({name}) AS {name}" for name in sum_cols)},
               count({count_col}) AS advisor_rows
        FROM ({union_sql}) GROUP BY ALL"""
    return spark.sql(query, {"snapshot_day": snapshot_day})
