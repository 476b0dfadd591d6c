"""Cancellation, case and claim rates for catalog and non-catalog orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.measures import in_catalog, ratio
from offermart.operators.joins import skew_join
from offermart.params import DEFAULTS, Params
from offermart.plans.cancellations import issue_counts, recent_sales, with_segment
from offermart.sources.schemas import DOMAIN, ORDER, SITE
from offermart.sources.warehouse import Warehouse

# Maps each output column prefix to its issue kind.
_ISSUE_KINDS = {"cancel": "cancellation", "case": "case", "claim": "claim"}


def cancellation_rates(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compute 90-day cancellation, case and claim rates for catalog and non-catalog orders.

    Unlike in the cancellations mart, orders are deduplicated per site, domain and segment.
    """
    warehouse = Warehouse(spark, source_dir)
    group_cols = [SITE, DOMAIN, "segmento", "is_catalog"]
    sales = recent_sales(warehouse, params).dropna(subset=[ORDER])
    segmented_sales = with_segment(warehouse, sales).withColumn(
        "is_catalog", in_catalog()
    )
    orders = segmented_sales.select(*group_cols, ORDER).distinct()
    count_exprs = {
        prefix: F.count_if(F.col(f"{kind}s") > 0)
        for prefix, kind in _ISSUE_KINDS.items()
    }
    return (
        skew_join(
            orders,
            issue_counts(warehouse, *_ISSUE_KINDS.values()),
            [ORDER, SITE],
            probe=sales,
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("order_count"),
            count_exprs["cancel"].alias("cancelled_orders"),
            count_exprs["case"].alias("case_orders"),
            count_exprs["claim"].alias("claim_orders"),
            *(
                ratio(count_exprs[prefix], F.count("*")).alias(f"{prefix}_rate")
                for prefix in _ISSUE_KINDS
            ),
        )
    )
