"""Tests for publishing target tables as SQL views and reading sources by table name."""

from __future__ import annotations

from datetime import date

import pytest

from offermart import DEFAULTS, Warehouse
from offermart.jobs import bids_load, core_mart, targets
from offermart.plans.orders import orders_mart
from offermart.sinks.merges import upsert
from offermart.sinks.table import StoredTable, TableSpec
from offermart.sinks.views import publish_view
from offermart.sources.schemas import SchemaError, to_ddl
from tests.support import YESTERDAY, collect_sorted_rows, rows_read

COLUMNS = {"day": "date", "name": "string", "n": "bigint"}
MONDAY = date(2020, 2, 24)


def test_view_returns_only_current_rows_after_writes_from_another_session(
    spark, tmp_path
):
    def make_df(rows):
        return spark.createDataFrame(rows, to_ddl(COLUMNS))

    spec = TableSpec("counts", COLUMNS, ("name", "day"))
    reader_session = spark.newSession()
    publish_view(StoredTable(reader_session, tmp_path / "my [marts]", spec))
    assert reader_session.table("counts").dtypes == list(COLUMNS.items())
    assert reader_session.table("counts").isEmpty()

    table = StoredTable(spark, tmp_path / "my [marts]", spec)
    table.append(
        make_df(
            [
                (day, name, 1)
                for day in (MONDAY, None)
                for name in ("", "007", "a/b+c %")
            ]
        )
    )
    table.replace(make_df([(MONDAY, "007", 2)]), lambda name, day: name == "007")
    assert len(collect_sorted_rows(table.read())) == 5
    assert collect_sorted_rows(
        reader_session.sql("SELECT * FROM counts")
    ) == collect_sorted_rows(table.read())


def test_database_view_exposes_latest_counters_to_other_sessions(
    spark, sources, tmp_path
):
    source_names = (
        "bids",
        "purchase_orders",
        "payments",
        "catalog_products",
        "product_status",
    )
    table = StoredTable(spark, tmp_path, targets.CORE_MART)
    view_name = publish_view(table, "published_in_a_test", "default")
    core_mart.store_core_mart(
        Warehouse(spark, sources(**dict.fromkeys(source_names, [{}]))), table, DEFAULTS
    )
    upsert(table.annex(), table.annex().read().replace(1, 5, "orders_totales"))
    view_df = spark.newSession().table(view_name)
    assert collect_sorted_rows(view_df, "si_site", "orders_totales") == [(1, 5)]
    assert collect_sorted_rows(view_df) == collect_sorted_rows(table.read())
    spark.sql(f"DROP VIEW {view_name}")


def test_orders_mart_prunes_landed_bids_view_to_one_day(spark, sources, tmp_path):
    bids = [{"tim_day_winning_date": day} for day in [YESTERDAY] * 3 + [MONDAY] * 1000]
    source_dir = sources(bids=bids, catalog_products=[{}], product_status=[{}])
    landed_bids = StoredTable(spark, tmp_path, bids_load.LANDED_BIDS)
    bids_load.load_bids(landed_bids, Warehouse(spark, source_dir)["bids"])
    view_warehouse = Warehouse(
        spark, source_dir, {"bids": publish_view(landed_bids, "landed_in_a_test")}
    )
    with rows_read(spark, tmp_path) as read_count:
        actual = collect_sorted_rows(orders_mart(view_warehouse, DEFAULTS))
    assert actual == collect_sorted_rows(
        orders_mart(Warehouse(spark, source_dir), DEFAULTS)
    )
    assert 0 < read_count() < 100


def test_missing_or_incompatible_table_raises_schema_error(spark):
    spark.range(1).createOrReplaceTempView("unfit_in_a_test")
    warehouse = Warehouse(
        spark, tables={"apps": "nowhere", "sellers": "unfit_in_a_test"}
    )
    with pytest.raises(
        SchemaError, match="(?s)no table nowhere.*cus_cust_id is missing.*neither"
    ):
        warehouse.check(["apps", "sellers", "bids"])
