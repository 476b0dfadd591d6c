"""Test helpers for writing small source tables and comparing results with reference SQL."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from offermart.operators.joins import BROADCAST_KEYS_SETTING, HOT_KEY_SETTING
from offermart.operators.membership import INLINE_LIMIT_SETTING
from offermart.operators.staging import SMALL_INPUT_SETTING
from offermart.sources.schemas import PRICE_TYPE, SOURCE_SCHEMAS

YESTERDAY = date(2020, 2, 29)
FORCING_TOOL_ID = 128902916174848

# Force the large-input code paths on small test data: disable broadcasts and salt hot keys.
LARGE_INPUT_SETTINGS = {
    SMALL_INPUT_SETTING: "0",
    HOT_KEY_SETTING: "3",
    INLINE_LIMIT_SETTING: "1",
    BROADCAST_KEYS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_PRICE_TYPE = pa.decimal128(18, 2)
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    PRICE_TYPE: _PRICE_TYPE,
    SOURCE_SCHEMAS["catalog_products"]["comp_prices"]: pa.list_(
        pa.struct({"photo_id": pa.string(), "comp_item_price": _PRICE_TYPE})
    ),
}

# Defaults for omitted columns describe a typical row: yesterday, product 1, listing 1, order 1.
_DEFAULTS = {
    **dict.fromkeys(["tim_day", "tim_day_winning_date", "odr_created_dt"], YESTERDAY),
    **dict.fromkeys(["pay_move_date", "opened_dt", "ite_auction_start"], YESTERDAY),
    **dict.fromkeys(
        ["ord_order_id", "odr_order_id", "cus_cust_id_sel", "cus_cust_id"], 1
    ),
    **dict.fromkeys(["prd_product_id", "ctlg_prod_id", "ite_item_id"], 1),
    **dict.fromkeys(
        ["bid_quantity_ok", "ite_gmv_flag", "ite_catalog_listing", "ite_ll_flag"], 1
    ),
    **dict.fromkeys(["livelistings", "livelistings_catalog"], 1),
    **dict.fromkeys(
        ["bid_site_current_price", "bid_base_current_price", "bid_current_price"], 10
    ),
    **dict.fromkeys(["dom_domain_id", "ite_dom_domain_id"], "PHONES"),
    **dict.fromkeys(["status", "ite_status", "ite_item_status"], "active"),
    "sit_site_id": "MLA",
    "photo_id": "TODATE",
    "mkt_marketplace_id": "TM",
    "ite_catalog_product_id_str": "MLA1",
    "ite_condition": "new",
    "ite_var_id": 0,
    "ite_official_store_id": 0,
    "odr_status_id": "paid",
    "pay_status_id": "approved",
    "issue_kind": "claim",
    "fecha_desde": date(2019, 1, 1),
    "aud_ins_dt": datetime(2020, 2, 29, 12, tzinfo=UTC),
}


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_arrow_table(table_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with the source's schema, using defaults for omitted columns."""
    columns = SOURCE_SCHEMAS[table_name]
    rows_with_defaults = []
    for row in rows:
        assert set(row) <= set(
            columns
        ), f"{table_name} has no {set(row) - set(columns)}"
        rows_with_defaults.append({**_DEFAULTS, **row})
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(rows_with_defaults, schema)


def write_sources(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write all twelve source tables as Parquet, leaving unspecified tables empty."""
    assert set(tables) <= set(SOURCE_SCHEMAS)
    for table_name in SOURCE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only `columns` if given."""
    return _get_sorted_rows((df.select(*columns) if columns else df).toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the full physical plan, as printed by `explain("formatted")`."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def rows_read(spark: SparkSession, folder: Path) -> Iterator[Callable[[], int]]:
    """Log Spark events to `folder` and yield a function to count input records after the block."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_path = folder / uuid4().hex
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_path.name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
    )

    def count_input_records() -> int:
        events = map(json.loads, log_path.read_text().splitlines())
        task_metrics = (
            event["Task Metrics"] for event in events if "Task Metrics" in event
        )
        return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)

    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield count_input_records
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


def run_sql(statement: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in SOURCE_SCHEMAS:
            conn.read_parquet(f"{source_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(conn.sql(statement))


def assert_matches_sql(df: DataFrame, statement: str, source_dir: str) -> int:
    """Assert that schema and rows match the SQL result in any order, and return the row count."""
    found = df.toArrow()
    expected = run_sql(statement, source_dir)
    assert _get_column_types(found) == _get_column_types(expected)
    columns = sorted(
        found.column_names, key=lambda name: pa.types.is_floating(found[name].type)
    )
    found_rows, expected_rows = (
        _get_sorted_rows(table.select(columns)) for table in (found, expected)
    )
    if len(found_rows) != len(expected_rows) or not all(
        map(_rows_match, found_rows, expected_rows)
    ):
        unexpected = list(Counter(found_rows) - Counter(expected_rows))
        missing = list(Counter(expected_rows) - Counter(found_rows))
        raise AssertionError(
            f"columns {columns}\nunexpected {unexpected[:3]}\nmissing {missing[:3]}"
        )
    return len(found_rows)


def money(amount: float) -> Decimal:
    return Decimal(f"{amount:.2f}")


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).split("[")[0] for field in table.schema}


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _rows_match(found: tuple, expected: tuple) -> bool:
    return found == expected or all(
        (
            math.isclose(a, b, rel_tol=1e-12)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(found, expected, strict=True)
    )
