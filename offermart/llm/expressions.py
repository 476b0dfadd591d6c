"""Column expressions and small DataFrame transformations shared by corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermart.llm.documents import DOCUMENT_KEY

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element recomputation in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array where `sequence` would descend."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def ceil_fraction(fraction: float, count: Column) -> Column:
    """Return `ceil(count * fraction)`, with a tolerance for floating-point error."""
    return F.ceil(count * fraction - 1e-9)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) ranges into a `spans` array per document."""
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end")))
            .cast(_SPANS_TYPE)
            .alias("spans")
        )
    )


def spans_or_empty(annotation: Column) -> Column:
    """Return the `spans` of a `merge_spans` row, or an empty array if the row is null."""
    return F.coalesce(annotation["spans"], F.array().cast(_SPANS_TYPE))
