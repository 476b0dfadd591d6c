"""Arrival lag of order issues, which determines the lookback window a mart must recompute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermart.functions.dates import utc_date
from offermart.functions.measures import total
from offermart.operators.bags import count_by
from offermart.sources.schemas import ARRIVAL_TIME, ORDER, SITE
from offermart.sources.warehouse import Warehouse

MATURITY_THRESHOLD_DAYS = (7, 31, 90)
PERCENTILES = (50, 99)


def issue_maturity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the lag from order creation to issue arrival by site, issue kind and order month.

    Lags are whole days, so each group's histogram has at most one row per day of lag. Exact
    percentiles are computed from that histogram, which avoids sorting individual issues.
    """
    warehouse = Warehouse(spark, source_dir)
    group_columns = [SITE, "issue_kind", "order_month"]
    arrival_date = utc_date(ARRIVAL_TIME).alias("arrived")
    arrivals = count_by(
        warehouse["order_issues"], ORDER, SITE, "issue_kind", arrival_date
    )
    orders = warehouse["purchase_orders"].selectExpr(
        f"odr_order_id AS {ORDER}", SITE, "odr_created_dt"
    )
    histogram = (
        arrivals.join(orders, [ORDER, SITE])
        .withColumn("order_month", F.trunc("odr_created_dt", "month"))
        .groupBy(*group_columns, F.datediff("arrived", "odr_created_dt").alias("lag"))
        .agg(F.sum("copies").alias("issues"))
    )
    group_window = Window.partitionBy(*group_columns)
    window_totals = {
        "so_far": F.sum("issues").over(group_window.orderBy("lag")),
        "all": F.sum("issues").over(group_window),
    }
    lag = F.col("lag")

    def percentile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("so_far") >= percent * F.col("all"), lag))

    return (
        histogram.withColumns(window_totals)
        .groupBy(*group_columns)
        .agg(
            F.sum("issues").alias("issue_count"),
            *(
                total("issues", lag <= days).alias(f"within_{days}")
                for days in MATURITY_THRESHOLD_DAYS
            ),
            *(percentile(percent).alias(f"lag_p{percent}") for percent in PERCENTILES),
            F.max(lag).alias("lag_max"),
        )
    )
