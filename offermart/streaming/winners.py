"""Track each product's current winner and change count from the product status stream.

A product has one version per arrival time. The latest version stays open because more rows with
that timestamp may still arrive. Older versions are aggregated into one summary, a "segment", so the
state per product has a fixed size. Segments are mergeable, so a hot product's versions can be
pre-aggregated by hour across many tasks before a single task merges the hourly segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offermart.functions.measures import or_zero
from offermart.operators.joins import filter_by_keys, skew_join
from offermart.operators.staging import staged
from offermart.sinks.merges import upsert
from offermart.sinks.table import CommitMetadata, StoredTable, TableSpec
from offermart.sources.schemas import ARRIVAL_TIME, PRODUCT_KEY, SITE
from offermart.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    start_stream,
)

_SEGMENT_COLUMNS = {
    "began": "timestamp",
    "first_winner": "bigint",
    "last_winner": "bigint",
    "versions": "bigint",
    "changes": "bigint",
    "last_change": "timestamp",
}

WINNERS = TableSpec(
    "product_winners",
    {
        SITE: "string",
        "prd_product_id": "bigint",
        "version_count": "bigint",
        "winner_changes": "bigint",
        "current_winner": "bigint",
        "winner_since": "timestamp",
        "open_version": "timestamp",
        "closed": f"struct<{','.join(f'{name}:{dtype}' for name, dtype in _SEGMENT_COLUMNS.items())}>",
    },
    key=tuple(PRODUCT_KEY),
)

_MICROS_PER_HOUR = 3_600_000_000


def start_winner_changes(
    status: DataFrame,
    table: StoredTable,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Start tracking winners. The query fails if a product's rows are out of arrival-time order."""

    def upsert_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        updates_df = batch_df.selectExpr(
            *PRODUCT_KEY, f"{ARRIVAL_TIME} AS began", "ite_item_id_winner AS winner"
        )
        with (
            staged(_aggregate_versions(updates_df)) as versions_df,
            staged(
                filter_by_keys(
                    table.read(), versions_df.select(*PRODUCT_KEY).distinct()
                )
            ) as affected_df,
        ):
            upsert(table, _update_state(affected_df, versions_df), metadata)

    return start_stream(status, table, upsert_batch, options)


def read_winners(table: StoredTable) -> DataFrame:
    """Read the winners table without its internal state columns."""
    return table.read().drop("open_version", "closed")


def _aggregate_versions(df: DataFrame) -> DataFrame:
    return df.groupBy(*PRODUCT_KEY, "began").agg(F.max("winner").alias("winner"))


def _update_state(state_df: DataFrame, new_versions_df: DataFrame) -> DataFrame:
    """Apply `new_versions_df` to `state_df` and return the new state of the affected products."""
    time_bounds_df = new_versions_df.groupBy(*PRODUCT_KEY).agg(
        F.min("began").alias("oldest"), F.max("began").alias("newest")
    )
    validated_open_version = F.when(
        F.col("oldest") >= F.col("open_version"), F.col("open_version")
    ).otherwise(
        F.raise_error(
            F.concat_ws(" ", F.lit("Status rows out of order for"), *PRODUCT_KEY)
        )
    )
    affected_df = state_df.join(time_bounds_df, PRODUCT_KEY)
    open_versions_df = affected_df.select(
        *PRODUCT_KEY,
        validated_open_version.alias("began"),
        F.col("current_winner").alias("winner"),
    )
    versions_df = _aggregate_versions(new_versions_df.unionByName(open_versions_df))
    versions_df = skew_join(
        versions_df, time_bounds_df, PRODUCT_KEY, "inner", probe=new_versions_df
    )

    new_segments_df = versions_df.filter("began < newest").selectExpr(
        *PRODUCT_KEY,
        "began",
        "winner AS first_winner",
        "winner AS last_winner",
        "1L AS versions",
        "0L AS changes",
        "CAST(NULL AS timestamp) AS last_change",
    )
    hourly_df = _merge_segments(
        new_segments_df, F.floor(F.unix_micros("began") / _MICROS_PER_HOUR)
    )
    prev_closed_df = affected_df.filter("closed IS NOT NULL").select(
        *PRODUCT_KEY, "closed.*"
    )
    closed_df = _merge_segments(hourly_df.unionByName(prev_closed_df)).select(
        *PRODUCT_KEY, F.struct(*_SEGMENT_COLUMNS).alias("closed")
    )

    winner_changed = F.col("closed").isNotNull() & ~F.col(
        "closed.last_winner"
    ).eqNullSafe(F.col("winner"))
    unchanged_since = F.coalesce("closed.last_change", "closed.began", "began")
    return (
        versions_df.filter("began = newest")
        .join(closed_df, PRODUCT_KEY, "left")
        .select(
            *PRODUCT_KEY,
            (or_zero("closed.versions") + 1).alias("version_count"),
            (or_zero("closed.changes") + winner_changed.cast("int")).alias(
                "winner_changes"
            ),
            F.col("winner").alias("current_winner"),
            F.when(winner_changed, F.col("began"))
            .otherwise(unchanged_since)
            .alias("winner_since"),
            F.col("began").alias("open_version"),
            "closed",
        )
    )


def _merge_segments(segments_df: DataFrame, *group_cols: Column) -> DataFrame:
    """Merge consecutive segments into one per product and, if given, per value of `group_cols`."""
    window_spec = Window.partitionBy(*PRODUCT_KEY, *group_cols).orderBy("began")
    has_previous = F.row_number().over(window_spec) > 1
    previous_winner = F.lag("last_winner").over(window_spec)
    opens_with_change = has_previous & ~previous_winner.eqNullSafe(
        F.col("first_winner")
    )
    last_change = F.coalesce(
        "last_change", F.when(F.col("opens_with_change"), F.col("began"))
    )
    return (
        segments_df.withColumn("opens_with_change", opens_with_change)
        .groupBy(*PRODUCT_KEY, *group_cols)
        .agg(
            F.min("began").alias("began"),
            F.min_by("first_winner", "began").alias("first_winner"),
            F.max_by("last_winner", "began").alias("last_winner"),
            F.sum("versions").alias("versions"),
            (F.sum("changes") + F.count_if("opens_with_change")).alias("changes"),
            F.max(last_change).alias("last_change"),
        )
        .select(*PRODUCT_KEY, *_SEGMENT_COLUMNS)
    )
