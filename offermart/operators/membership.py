"""Membership tests against a set of values that is usually small but may be large."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermart.operators.joins import skew_join
from offermart.operators.staging import stage

INLINE_LIMIT_SETTING = "spark.offermart.inlineValues"
_INLINE_LIMIT = 2_000


class ValueSet:
    """A set built from a single-column DataFrame of distinct values. Null is never a member.

    A small set becomes an IN predicate, which avoids a join and is pushed down to the scan. The
    size check collects at most `limit + 1` values; a larger set is staged and joined.
    """

    def __init__(self, values: DataFrame):
        limit = int(
            values.sparkSession.conf.get(INLINE_LIMIT_SETTING, str(_INLINE_LIMIT))
        )
        values = values.dropna()
        collected = sorted(row[0] for row in values.take(limit + 1))
        self._table = stage(values) if len(collected) > limit else None
        self._is_listed = cache(lambda column: F.col(column).isin(collected))

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to rows whose `column` value is in the set."""
        if self._table is None:
            return df.filter(self._is_listed(column))
        return skew_join(df, self._table.toDF(column), [column], "left_semi")

    def flag(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add a boolean `flag_col` indicating whether the `column` value is in the set."""
        if self._table is None:
            flagged = df.withColumn(flag_col, self._is_listed(column))
        else:
            members = self._table.toDF(column).withColumn(flag_col, F.lit(True))
            flagged = skew_join(df, members, [column])
        return flagged.fillna({flag_col: False})

    def blank_others(self, df: DataFrame, column: str) -> DataFrame:
        """Set `column` to null where its value isn't in the set."""
        flagged = self.flag(df, column, "_member")
        return flagged.withColumn(column, F.when(F.col("_member"), F.col(column))).drop(
            "_member"
        )
