"""Operators on validity periods: `first` to `last` inclusive, open-ended if `last` is null.

Period starts and ends are aggregated to a net change per day before any window function runs, so a
window partition has at most one row per calendar day, however many periods its key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offermart.functions.measures import or_zero
from offermart.operators.joins import HotKeys, skew_join


def count_covering_periods(
    facts: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    *,
    day: str,
    first: str,
    last: str,
    name: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add column `name` counting the periods that match each fact's key and cover its `day`, or 0.

    Periods are first split into disjoint intervals, so overlaps never cause join fan-out.
    """
    day_window = Window.partitionBy(*keys).orderBy("_day")
    intervals = (
        _sweep_boundaries(periods, keys, first, last)
        .select(
            *keys, "_day", F.lead("_day").over(day_window).alias("_next_day"), "_depth"
        )
        .filter(F.col("_depth") > 0)
    )
    fact_day = F.unix_date(day)
    before_end = F.col("_next_day").isNull() | (fact_day < F.col("_next_day"))
    in_interval = (fact_day >= F.col("_day")) & before_end
    joined = skew_join(facts, intervals, keys, residual=in_interval, hot=hot)
    return joined.select(*facts.columns, or_zero("_depth").alias(name))


def as_of_join(
    facts: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    *,
    day: str,
    since: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Left join each fact to the state in effect for its key on its `day`.

    `states` has one row per key and effective date `since`, valid until the key's next row.
    """
    state_periods = states.withColumn(
        "_until", F.lead(since).over(Window.partitionBy(*keys).orderBy(since))
    )
    is_effective = F.expr(f"{day} >= {since} AND (_until IS NULL OR {day} < _until)")
    return skew_join(
        facts, state_periods, keys, residual=is_effective, probe=probe
    ).drop("_until")


def merge_periods(
    periods: DataFrame, keys: Sequence[str], *, first: str, last: str
) -> DataFrame:
    """Merge overlapping or adjacent periods per key, counting the merged rows in `source_rows`."""
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_gap = F.col("_depth") == 0
    return (
        _sweep_boundaries(periods, keys, first, last)
        .withColumn("_run", F.count_if(is_gap).over(preceding_rows))
        .groupBy(*keys, "_run")
        .agg(
            F.date_from_unix_date(F.min("_day")).alias(first),
            F.date_from_unix_date(F.max(F.when(is_gap, F.col("_day") - 1))).alias(last),
            F.sum("_begun").alias("source_rows"),
        )
        .drop("_run")
    )


def _sweep_boundaries(
    periods: DataFrame, keys: Sequence[str], first: str, last: str
) -> DataFrame:
    """Count starting (`_begun`) and active (`_depth`) periods per key and boundary epoch day."""
    boundaries = F.array(
        F.struct(F.unix_date(first).alias("_day"), F.lit(1).alias("_step")),
        F.struct((F.unix_date(last) + 1).alias("_day"), F.lit(-1).alias("_step")),
    )
    return (
        periods.filter(F.coalesce(last, first) >= F.col(first))
        .select(*keys, F.inline(boundaries))
        .filter(F.col("_day").isNotNull())
        .groupBy(*keys, "_day")
        .agg(
            F.sum("_step").alias("_step"),
            F.count_if(F.col("_step") > 0).alias("_begun"),
        )
        .withColumn(
            "_depth", F.sum("_step").over(Window.partitionBy(*keys).orderBy("_day"))
        )
    )
