"""Bag (multiset) operators that represent duplicate rows with a count column.

The marts count a fact once per combination of its join matches. Joining to one row per key with a
match count gives the same sums without the join fan-out.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermart.operators.staging import is_small_input


def count_by(df: DataFrame, *columns: Column | str, name: str = "copies") -> DataFrame:
    """Group by `columns` and return each group's row count in column `name`."""
    return df.groupBy(*columns).agg(F.count("*").alias(name))


def scale_measures(df: DataFrame, measures: Collection[str], *, by: str) -> DataFrame:
    """Multiply `measures` by the match count `by`, treating null as 1, and drop the count."""
    columns = (name for name in df.columns if name != by)
    return df.selectExpr(
        *(
            f"{name} * coalesce({by}, 1) AS {name}" if name in measures else name
            for name in columns
        )
    )


def repeat_rows(
    df: DataFrame, count_col: str = "copies", block: int = 100_000
) -> DataFrame:
    """Repeat each row `count_col` times, reversing `count_by`. Counts must be at least 1.

    Large counts are first split into blocks so that multiple tasks can explode them.
    """
    offsets = F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1, F.lit(block))
    blocks = df.withColumn("_start", F.explode(offsets))
    if not is_small_input(df):
        blocks = blocks.repartition(*blocks.columns)
    block_size = F.least(F.col(count_col) - F.col("_start"), F.lit(block)).cast("int")
    repeated = blocks.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), block_size))
    )
    return repeated.drop(count_col, "_start", "_copy")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
