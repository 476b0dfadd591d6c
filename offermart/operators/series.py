"""Daily time series with one row per key and `tim_day`, so the date range bounds rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offermart.functions.dates import explode_days
from offermart.functions.measures import or_zero
from offermart.params import DayRange


def fill_missing_days(
    daily: DataFrame,
    keys: Sequence[str],
    days: DayRange,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key and day in `days`, filling missing or null measures with 0.

    Keys come from `keys_df` if given, otherwise from `daily`. Each key's days are packed into one
    map and exploded after the last shuffle, so the filled rows are never shuffled.
    """
    measures = [name for name in daily.columns if name not in (*keys, "tim_day")]
    entries = F.collect_list(F.struct("tim_day", F.struct(*measures)))
    packed = daily.groupBy(*keys).agg(F.map_from_entries(entries).alias("_by_day"))
    if keys_df is not None:
        packed = keys_df.join(packed, list(keys), "left")
    return (
        packed.withColumn("tim_day", explode_days(days))
        .withColumn("_day", F.try_element_at("_by_day", "tim_day"))
        .select(
            *keys,
            "tim_day",
            *(or_zero(f"_day.{name}").alias(name) for name in measures),
        )
    )


def collapse_runs(daily: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Collapse consecutive days with the same `value_col`, which must be non-null, into runs.

    Each run has `first_day`, `last_day`, `day_count` and `next_<value_col>`, which holds the value
    on the day after the run, or null if that day is missing.
    """
    day_window = Window.partitionBy(*keys).orderBy("tim_day")
    has_previous_day = F.datediff("tim_day", F.lag("tim_day").over(day_window)) == 1
    has_next_day = F.datediff(F.lead("tim_day").over(day_window), "tim_day") == 1
    previous_value = F.when(has_previous_day, F.lag(value_col).over(day_window))
    next_value = F.when(has_next_day, F.lead(value_col).over(day_window))
    run_start = F.when(~previous_value.eqNullSafe(F.col(value_col)), F.col("tim_day"))
    next_value_col = f"next_{value_col}"
    return (
        daily.withColumns({"_start": run_start, next_value_col: next_value})
        .withColumn("first_day", F.max("_start").over(day_window))
        .filter(~F.col(next_value_col).eqNullSafe(F.col(value_col)))
        .select(
            *keys,
            "first_day",
            F.col("tim_day").alias("last_day"),
            value_col,
            (F.datediff("tim_day", "first_day") + 1).alias("day_count"),
            next_value_col,
        )
    )
