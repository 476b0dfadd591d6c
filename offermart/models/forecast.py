"""Forecast one week of daily units per site and domain, as a baseline for commercial targets.

Individual domains are too noisy to estimate trend or weekly seasonality, so the forecast is
top-down: a linear trend over the site's weekly history predicts its next week, which is then
allocated to domains and weekdays by historical share. All weights decay exponentially by week.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.dates import explode_days
from offermart.functions.measures import or_zero, ratio, total
from offermart.operators.staging import stage
from offermart.params import DEFAULTS, DayRange, Params
from offermart.sources.schemas import DOMAIN, SALE_DAY, SITE
from offermart.sources.slices import filter_qualifying_sales
from offermart.sources.warehouse import Warehouse

# Weight of each week relative to the following week.
WEEKLY_DECAY = 0.6

_SERIES = [SITE, DOMAIN]


def forecast_week(daily_units: DataFrame, start_date: date) -> DataFrame:
    """Compute `si_forecast` for the seven days from `start_date`, using earlier daily `si` values."""
    history = daily_units.filter(F.col("tim_day") < start_date)
    units = F.greatest("si", F.lit(0))
    weighted_history = (
        history.withColumn(
            "weeks_ago", F.ceil(F.datediff(F.lit(start_date), "tim_day") / 7)
        )
        .withColumn("weekday", F.weekday("tim_day"))
        .withColumn("weighted", units * WEEKLY_DECAY ** F.col("weeks_ago"))
    )
    weekly_units = weighted_history.groupBy(SITE, "weeks_ago").agg(
        F.sum(units).alias("units")
    )
    week_offsets = F.explode(F.sequence(F.lit(1), F.max("weeks_ago"))).alias(
        "weeks_ago"
    )
    site_trends = (
        weekly_units.groupBy(SITE)
        .agg(week_offsets)
        .join(weekly_units, [SITE, "weeks_ago"], "left")
        .groupBy(SITE)
        .agg(*_trend(F.col("weeks_ago"), or_zero("units")))
    )
    domain_totals = weighted_history.groupBy(*_SERIES).agg(
        F.sum("weighted").alias("of_domain")
    )
    weekday_totals = weighted_history.groupBy(SITE, "weekday").agg(
        F.sum("weighted").alias("of_weekday")
    )
    forecast = (
        F.col("next_week")
        * ratio("of_domain", "of_site")
        * ratio("of_weekday", "of_site")
    )
    return (
        history.select(*_SERIES)
        .distinct()
        .join(domain_totals, _SERIES, "left")
        .withColumn(
            "tim_day", explode_days(DayRange(start_date, start_date + timedelta(6)))
        )
        .withColumn("weekday", F.weekday("tim_day"))
        .join(weekday_totals.join(site_trends, SITE), [SITE, "weekday"], "left")
        .select(*_SERIES, "tim_day", or_zero(forecast).alias("si_forecast"))
    )


def domain_units_forecast(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Backtest the last seven days, returning actual units and the forecast from earlier data."""
    week = params.last_days(7)
    daily_units = stage(
        filter_qualifying_sales(Warehouse(spark, source_dir)["bids"], params)
        .dropna(subset=[DOMAIN])
        .groupBy(*_SERIES, F.col(SALE_DAY).alias("tim_day"))
        .agg(total("bid_quantity_ok").alias("si"))
    )
    backtest = forecast_week(daily_units, week.first).join(
        daily_units, [*_SERIES, "tim_day"], "left"
    )
    return backtest.select(
        *_SERIES, "tim_day", or_zero("si").alias("si"), "si_forecast"
    )


def _trend(age: Column, units: Column) -> list[Column]:
    """Return the weighted least-squares prediction of `units` at age 0, and their weighted sum."""
    weight = WEEKLY_DECAY**age

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    age_variance = F.when(
        F.count("*") > 1, weighted_mean(age * age) - weighted_mean(age) ** 2
    )
    slope = or_zero(
        (weighted_mean(age * units) - weighted_mean(age) * weighted_mean(units))
        / age_variance
    )
    next_week = F.greatest(
        weighted_mean(units) - slope * weighted_mean(age), F.lit(0.0)
    )
    return [next_week.alias("next_week"), F.sum(weight * units).alias("of_site")]
