"""Share of catalog sales captured by each product's winning listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.dates import utc_date
from offermart.functions.measures import in_catalog, line_value, total
from offermart.jobs.dimensions import get_latest_status
from offermart.operators.periods import as_of_join
from offermart.params import DEFAULTS, Params
from offermart.sources.schemas import ARRIVAL_TIME, DOMAIN, PRODUCT_KEY, SALE_DAY, SITE
from offermart.sources.slices import filter_qualifying_sales
from offermart.sources.warehouse import Warehouse


def winner_sales_capture(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Aggregate catalog sales by site, domain, month and whether the winning listing made the sale.

    Sales are matched to the product's status as of the start of the sale day. The outcome is
    'no_state' before the first status takes effect, then 'not_active', 'no_winner', 'winner' or
    'other'. Only a day's latest status row can be in effect at midnight, so statuses are
    deduplicated to one per product and day before the join.
    """
    warehouse = Warehouse(spark, source_dir)
    status_history = warehouse["product_status"].withColumn(
        "since", F.date_add(utc_date(ARRIVAL_TIME), 1)
    )
    daily_status = get_latest_status(status_history, "since").select(
        *PRODUCT_KEY, "since", "status", "ite_item_id_winner"
    )
    sales = filter_qualifying_sales(
        warehouse["bids"], params, params.since_launch
    ).filter(in_catalog())
    sales = sales.withColumnRenamed("ctlg_prod_id", "prd_product_id")
    daily_sales = sales.groupBy(*PRODUCT_KEY, "ite_item_id", DOMAIN, SALE_DAY).agg(
        F.count("*").alias("lines"),
        F.sum(line_value("bid_base_current_price")).alias("value"),
    )
    winner_id = F.col("ite_item_id_winner")
    outcome = (
        F.when(F.col("since").isNull(), "no_state")
        .when(~F.col("status").eqNullSafe("active"), "not_active")
        .when(winner_id.isNull(), "no_winner")
        .when(winner_id == F.col("ite_item_id"), "winner")
        .otherwise("other")
    )
    return (
        as_of_join(
            daily_sales,
            daily_status,
            PRODUCT_KEY,
            day=SALE_DAY,
            since="since",
            probe=sales,
        )
        .groupBy(
            SITE,
            DOMAIN,
            F.trunc(SALE_DAY, "month").alias("sale_month"),
            outcome.alias("outcome"),
        )
        .agg(total("lines").alias("line_count"), total("value").alias("gmv"))
    )
