"""Audit of null and duplicate join keys, which cause dropped rows or join fan-out in the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.measures import or_zero, total
from offermart.operators.bags import union_all, count_by
from offermart.operators.joins import find_hot_keys
from offermart.session import create_scratch_dir
from offermart.sinks.table import StoredTable, TableSpec
from offermart.sources.schemas import LISTING_KEY, ORDER, PRODUCT_KEY, SITE
from offermart.sources.warehouse import Warehouse

AUDITED_KEYS = {
    "bids": [ORDER, "photo_id", *LISTING_KEY],
    "purchase_orders": ["odr_order_id"],
    "payments": [ORDER],
    "order_issues": [ORDER, SITE, "issue_kind"],
    "listings": ["photo_id", *LISTING_KEY],
    "optin_history": ["tim_day", *LISTING_KEY, "ite_var_id"],
    "catalog_products": PRODUCT_KEY,
    "product_status": PRODUCT_KEY,
    "sellers": ["cus_cust_id"],
}

DUPLICATE_KEYS = TableSpec(
    "repeated_keys",
    {
        "table_name": "string",
        "key": "string",
        "key_is_complete": "boolean",
        "row_count": "bigint",
        "distinct_rows": "bigint",
    },
)

_DIGEST_COLUMNS = ["digest_0", "digest_1"]
# Keys are nearly unique, so a task aggregating by key holds all of its rows in memory at once.
_ROWS_PER_TASK = 400_000


def source_key_audit(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count exact duplicate rows, null-key rows and duplicate keys in each audited table.

    Duplicate keys are written as JSON, with their row counts, to the `repeated_keys` table in
    `target_dir`. The summary needs only that table and row counts from each source. Only the key
    and a 128-bit digest of each row are shuffled, never the full row. The partition count scales
    with the table's row count to keep task size bounded.
    """
    warehouse = Warehouse(spark, source_dir)
    warehouse.check(AUDITED_KEYS)
    report = StoredTable(spark, target_dir or create_scratch_dir(spark), DUPLICATE_KEYS)
    report.replace(
        union_all(
            _find_duplicate_keys(table, warehouse[table]) for table in AUDITED_KEYS
        )
    )

    row_count = F.col("row_count")
    key_is_complete = F.col("key_is_complete")
    duplicate_stats = (
        report.read()
        .groupBy("table_name")
        .agg(
            F.sum(row_count - F.col("distinct_rows")).alias("exact_repeats"),
            total(row_count - 1, key_is_complete).alias("extra_rows"),
            F.count_if(key_is_complete).alias("repeated_keys"),
            F.max(F.when(key_is_complete, row_count)).alias("most_rows"),
        )
    )
    source_counts = union_all(_size(table, warehouse[table]) for table in AUDITED_KEYS)
    non_null_key_rows = row_count - F.col("null_key_rows")
    return source_counts.join(duplicate_stats, "table_name", "left").select(
        "table_name",
        "row_count",
        or_zero("exact_repeats").alias("exact_repeats"),
        "null_key_rows",
        (non_null_key_rows - or_zero("extra_rows")).alias("distinct_keys"),
        or_zero("repeated_keys").alias("repeated_keys"),
        F.coalesce("most_rows", F.least(non_null_key_rows, F.lit(1))).alias(
            "max_rows_per_key"
        ),
    )


def _find_duplicate_keys(table: str, df: DataFrame) -> DataFrame:
    key_columns = AUDITED_KEYS[table]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    values = [
        F.to_json(name) if dtype.startswith("array") else F.col(name)
        for name, dtype in df.dtypes
    ]
    hash_inputs = [*values, *(value.isNull() for value in values)]
    digest_exprs = (
        F.xxhash64(F.lit(salt), *hash_inputs).alias(name)
        for salt, name in enumerate(_DIGEST_COLUMNS)
    )
    digests = df.select(*key_columns, *digest_exprs)

    hot_key_hashes = [key_hash for key_hash, _ in find_hot_keys(df, key_columns)]
    is_hot = F.xxhash64(*key_columns).isin(hot_key_hashes)
    num_partitions = df.count() // _ROWS_PER_TASK + 1
    non_hot_duplicates = _count_duplicates(
        table, digests.filter(~is_hot).repartition(num_partitions, *key_columns)
    )
    # To avoid skew on hot keys, pre-aggregate exact duplicates and shuffle by key and digest.
    return (
        non_hot_duplicates.union(_count_duplicates(table, digests.filter(is_hot)))
        if hot_key_hashes
        else non_hot_duplicates
    )


def _count_duplicates(table: str, digests: DataFrame) -> DataFrame:
    key_columns = AUDITED_KEYS[table]
    return (
        count_by(digests, *key_columns, *_DIGEST_COLUMNS)
        .groupBy(*key_columns)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
        .select(
            F.lit(table).alias("table_name"),
            F.to_json(F.struct(*key_columns), {"ignoreNullFields": "false"}).alias(
                "key"
            ),
            _is_key_complete(table).alias("key_is_complete"),
            "row_count",
            "distinct_rows",
        )
    )


def _size(table: str, df: DataFrame) -> DataFrame:
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_if(~_is_key_complete(table)).alias("null_key_rows"),
    )


def _is_key_complete(table: str) -> Column:
    return F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in AUDITED_KEYS[table])
    )
