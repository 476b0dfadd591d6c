"""Exact per-group order statistics that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermart.operators.bags import count_by
from offermart.operators.joins import skew_join

_SKETCH_ACCURACY = 10_000
_SHARE_BANDS = 4_096


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's first `n` rows by `order_by`, with a 1-based row number in `place`.

    For `n` up to 1,000, Spark applies the row number filter before the shuffle, so each input
    partition shuffles at most `n` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def rank_by_share(df: DataFrame, keys: Sequence[str], share_col: str) -> DataFrame:
    """Add `place`, the SQL RANK within each group by descending `share_col`, a value in [0, 1].

    Ties are aggregated, and the range is split into buckets that are ranked independently and then
    offset by the row count of all higher buckets. `df` is read three times.
    """
    counts = count_by(df, *keys, share_col).withColumn(
        "_band", F.floor(F.col(share_col) * _SHARE_BANDS)
    )
    buckets = counts.groupBy(*keys, "_band").agg(F.sum("copies").alias("copies"))
    offsets = buckets.select(
        *keys, "_band", _count_rows_above(keys, "_band").alias("_offset")
    )
    rank = 1 + F.col("_offset") + _count_rows_above([*keys, "_band"], share_col)
    ranks = counts.join(offsets, [*keys, "_band"]).select(
        *keys, share_col, rank.cast("int").alias("place")
    )
    return skew_join(df, ranks, [*keys, share_col])


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of `value_col` per group, including groups with null keys.

    Even-sized groups use the mean of the two middle values. For large groups, a quantile sketch
    with a guaranteed rank error gives lower and upper bounds on the median. Clamping to those
    bounds preserves the median and collapses the tails to two values, so at most about 1/500 of
    the group is sorted. `df` is read twice.
    """
    values = df.select(F.struct(*keys).alias("_group"), value_col).dropna(
        subset=[value_col]
    )
    margin = 10 / _SKETCH_ACCURACY
    bounds = F.percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    group_bounds = values.groupBy("_group").agg(
        F.when(F.count("*") >= _SKETCH_ACCURACY, bounds).alias("_bracket")
    )
    clamped = F.least(F.greatest(value_col, F.get("_bracket", 0)), F.get("_bracket", 1))
    counts = count_by(
        skew_join(values, group_bounds, ["_group"]), "_group", clamped.alias(value_col)
    )

    group_window = Window.partitionBy("_group")
    running_count = F.sum("copies").over(group_window.orderBy(value_col))
    total = F.sum("copies").over(group_window)
    is_middle = (2 * running_count >= total) & (
        2 * (running_count - F.col("copies")) <= total
    )
    return (
        counts.withColumn("_middle", is_middle)
        .filter("_middle")
        .groupBy("_group")
        .agg(F.avg(value_col).alias(output_col))
        .select("_group.*", output_col)
    )


def _count_rows_above(keys: Sequence[str], column: str) -> Column:
    descending_window = Window.partitionBy(*keys).orderBy(F.desc(column))
    return F.sum("copies").over(descending_window) - F.col("copies")
