"""Catalog opt-in status history of listing variations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.measures import is_set
from offermart.operators.series import collapse_runs
from offermart.sources.schemas import LISTING_KEY
from offermart.sources.warehouse import Warehouse


def optin_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the periods in which each variation stayed ineligible, eligible, ready or competing.

    The daily status is the most advanced one among that day's rows. A missing day ends a period.
    """
    variation_key = [*LISTING_KEY, "ite_var_id"]
    status = (
        F.when(F.bool_or(is_set("ite_var_opt_competing")), "competing")
        .when(F.bool_or(is_set("ite_var_opt_ready_for_optin")), "ready")
        .when(F.bool_or(is_set("ite_opt_elegible")), "eligible")
        .otherwise("ineligible")
    )
    history = Warehouse(spark, source_dir)["optin_history"]
    daily_status = history.groupBy(*variation_key, "tim_day").agg(
        status.alias("standing")
    )
    return collapse_runs(daily_status, variation_key, "standing")
