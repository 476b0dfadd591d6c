"""Row- and column-level diff of two stored builds of the reporting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermart.functions.measures import or_zero
from offermart.jobs import targets
from offermart.operators.bags import union_all, count_by
from offermart.plans.catalog import ATTRIBUTES
from offermart.plans.core import KEY as CORE_KEY
from offermart.plans.orders import KEY as ORDERS_KEY
from offermart.sinks.table import StoredTable, TableSpec, open_table
from offermart.sources.schemas import (
    DOMAIN,
    PRODUCT_KEY,
    SALE_DAY,
    SITE,
    validate_columns,
)

_DAY_AND_DOMAIN = [SALE_DAY, SITE, DOMAIN]

# Each reporting table and the key columns used to match its rows across builds.
PAIRED_BY = [
    (targets.CORE_MART, [*CORE_KEY, *ATTRIBUTES]),
    (
        targets.PRODUCT_SNAPSHOT,
        [*PRODUCT_KEY, DOMAIN, "ite_winner_bb", "precio_win_bb"],
    ),
    (targets.READINESS_HISTORY, _DAY_AND_DOMAIN),
    (targets.ORDERS_MART, ORDERS_KEY),
    (targets.SELLERS_LISTINGS, _DAY_AND_DOMAIN),
    (targets.CANCELLATIONS, [*_DAY_AND_DOMAIN, "segmento"]),
    (targets.FORCED_STATUS_HISTORY, [*_DAY_AND_DOMAIN, "ite_item_status"]),
    (
        targets.ADVISOR_TARGETS,
        [
            name
            for name in targets.ADVISOR_TARGETS.columns
            if name not in ("optineable", "en_bb")
        ],
    ),
]

BUILD_DIFFERENCES = TableSpec(
    "build_differences",
    dict.fromkeys(
        ["target", "key", "kind", "column_name", "old_value", "new_value"], "string"
    ),
)

_KEEP_NULLS_JSON_OPTIONS = {"ignoreNullFields": "false"}


def compare_builds(
    spark: SparkSession, old_dir: str, new_dir: str, report_dir: str
) -> DataFrame:
    """Count matched, unmatched and differing rows for each reporting table and measure.

    Comparisons are null-safe. Rows with duplicate keys, which can come from multiple nightly runs,
    are matched in order of their measure values. Neither build is modified. Every unmatched row and
    differing value is written to `build_differences` in `report_dir`, with its key as JSON.
    """
    comparisons = []
    for spec, key_columns in PAIRED_BY:
        measures = [name for name in spec.columns if name not in key_columns]
        comparisons.append(
            (
                spec.name,
                key_columns,
                measures,
                *_read_builds(spark, spec, old_dir, new_dir),
            )
        )
    report = StoredTable(spark, report_dir, BUILD_DIFFERENCES)
    report.replace(union_all(_diff_rows(*comparison) for comparison in comparisons))

    old_row_counts = union_all(
        old_df.agg(
            F.lit(name).alias("target"), F.count("*").alias("old_rows")
        ).withColumn("column_name", F.explode(F.lit(measures)))
        for name, _, measures, old_df, _ in comparisons
    )
    unmatched_aggs = (
        F.count_if(F.col("kind") == kind).alias(kind)
        for kind in ("only_old", "only_new")
    )
    diff_counts = count_by(report.read(), "target", "column_name", name="differing")
    return (
        old_row_counts.join(
            report.read().groupBy("target").agg(*unmatched_aggs), "target", "left"
        )
        .join(diff_counts, ["target", "column_name"], "left")
        .select(
            "target",
            "column_name",
            (F.col("old_rows") - or_zero("only_old")).alias("paired"),
            *(
                or_zero(name).alias(name)
                for name in ("only_old", "only_new", "differing")
            ),
        )
    )


def _read_builds(
    spark: SparkSession, spec: TableSpec, *build_dirs: str
) -> list[DataFrame]:
    builds = [
        open_table(spark, build_dir, spec.name).read() for build_dir in build_dirs
    ]
    for build_dir, df in zip(build_dirs, builds):
        validate_columns(
            f"{spec.name} in {build_dir}", df, spec.columns, allow_extra=True
        )
    return builds


def _join_builds(
    key_columns: list[str], measures: list[str], **builds: DataFrame
) -> DataFrame:
    """Align rows by key and row number, with one measures struct per build (null if unmatched)."""
    structs = F.struct(*key_columns).alias("key"), F.struct(*measures).alias("measures")
    combined = union_all(
        df.select(*structs, F.lit(name).alias("build")) for name, df in builds.items()
    )
    row_number = F.row_number().over(
        Window.partitionBy("key", "build").orderBy("measures")
    )
    pivot_aggs = (
        F.expr(f"max(IF(build = '{name}', measures, NULL))").alias(name)
        for name in builds
    )
    # Repartition by key so the window and the aggregation share a single shuffle.
    return (
        combined.repartition("key")
        .withColumn("turn", row_number)
        .groupBy("key", "turn")
        .agg(*pivot_aggs)
    )


def _diff_rows(
    target: str,
    key_columns: list[str],
    measures: list[str],
    old_df: DataFrame,
    new_df: DataFrame,
) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    joined = _join_builds(key_columns, measures, old=old_df, new=new_df)
    kind = (
        F.when(new.isNull(), "only_old")
        .when(old.isNull(), "only_new")
        .otherwise("differing")
    )
    diff_exprs = (
        F.when(
            ~old[name].eqNullSafe(new[name]),
            F.array(F.lit(name), old[name].cast("string"), new[name].cast("string")),
        )
        for name in measures
    )
    row_diff = F.array(
        F.lit(None),
        F.to_json(old, _KEEP_NULLS_JSON_OPTIONS),
        F.to_json(new, _KEEP_NULLS_JSON_OPTIONS),
    )
    column_diffs = F.array_compact(F.array(*diff_exprs))
    entries = F.when(kind == "differing", column_diffs).otherwise(F.array(row_diff))
    return joined.withColumn("entry", F.explode(entries)).select(
        F.lit(target).alias("target"),
        F.to_json("key", _KEEP_NULLS_JSON_OPTIONS).alias("key"),
        kind.alias("kind"),
        F.col("entry")[0].alias("column_name"),
        F.col("entry")[1].alias("old_value"),
        F.col("entry")[2].alias("new_value"),
    )
