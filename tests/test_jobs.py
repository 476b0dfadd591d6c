"""Tests for job output tables under source changes, failed runs and late-arriving data."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from offermart import DEFAULTS, DayRange, Warehouse, open_table
from offermart.jobs import bids_load, core_mart, dimensions, marts, nightly, targets
from offermart.operators.staging import SMALL_INPUT_SETTING
from offermart.plans import catalog, forced
from offermart.plans.counters import order_counters
from offermart.sinks.table import StoredTable
from offermart.sources.schemas import SchemaError
from tests.support import (
    FORCING_TOOL_ID,
    YESTERDAY,
    make_arrow_table,
    assert_matches_sql,
    at,
    collect_sorted_rows,
    rows_read,
)

JOBS = {job.name: job for job in nightly.JOBS}
FEB_27 = date(2020, 2, 27)
FEB_28 = date(2020, 2, 28)
FORCED_LISTING = {
    "ite_item_id": 10,
    "ite_referrer_id": FORCING_TOOL_ID,
    "ite_auction_start": FEB_27,
}


@pytest.fixture
def warehouse(spark, sources):
    """Return a Warehouse factory. By default, product 1 is in the catalog and active."""
    return lambda **tables: Warehouse(
        spark, sources(**{"catalog_products": [{}], "product_status": [{}], **tables})
    )


def make_paid_orders(*days):
    """Build a bid, order and payment for each of `days`, all ingested on that day."""
    tables = {"bids": [], "purchase_orders": [], "payments": []}
    for order_id, day in enumerate(days):
        audit = {"aud_ins_dt": at(str(day))}
        tables["bids"].append(
            {"ord_order_id": order_id, "tim_day_winning_date": day, **audit}
        )
        tables["purchase_orders"].append(
            {"odr_order_id": order_id, "odr_created_dt": day, **audit}
        )
        tables["payments"].append(
            {"ord_order_id": order_id, "pay_move_date": day, **audit}
        )
    return tables


def get_partition_files(table, partition_date):
    return table.read(lambda day: day == partition_date).inputFiles()


def test_invalid_schema_aborts_nightly_run_before_any_write(spark, sources, tmp_path):
    source_dir = sources()
    pq.write_table(
        make_arrow_table("apps", []).drop(["mapp_app_type"]),
        f"{source_dir}/apps.parquet",
    )
    with pytest.raises(SchemaError, match="mapp_app_type is missing"):
        nightly.run_nightly(Warehouse(spark, source_dir), tmp_path, DEFAULTS)
    assert not list(tmp_path.iterdir())


def test_job_failure_fails_nightly_run_and_retry_skips_completed_jobs(
    spark, warehouse, tmp_path
):
    def fail(*_):
        raise OSError("made up for the test")

    source = warehouse(listings=[{"ite_referrer_id": FORCING_TOOL_ID}])
    append_job = JOBS["forced_status_history"]
    retried_job = JOBS["readiness_history"]
    with pytest.raises(nightly.NightlyRunError, match="readiness_history"):
        nightly.run_nightly(
            source, tmp_path, DEFAULTS, [replace(retried_job, store=fail), append_job]
        )
    run_log = json.loads((tmp_path / "runs/2020-03-01/attempt-1.json").read_text())
    assert [entry["state"] for entry in run_log] == ["failed", "stored"]

    retry_outcomes = nightly.run_nightly(
        source, tmp_path, DEFAULTS, [retried_job, append_job]
    )
    assert [outcome.state for outcome in retry_outcomes] == ["stored", "skipped"]
    assert open_table(spark, tmp_path, append_job.name).read().count() == 1
    nightly.run_nightly(source, tmp_path, DEFAULTS, [append_job], redo=True)
    assert open_table(spark, tmp_path, append_job.name).read().count() == 2


@pytest.mark.parametrize(
    "name", ["core_mart", "orders_mart", "readiness_history", "cancellations"]
)
def test_rerun_with_empty_sources_clears_its_partitions(
    spark, warehouse, empty_dir, tmp_path, name
):
    table = StoredTable(spark, tmp_path, JOBS[name].target)
    JOBS[name].store(warehouse(bids=[{}]), table, DEFAULTS)
    assert table.partitions() == {(YESTERDAY,)}
    JOBS[name].store(Warehouse(spark, empty_dir), table, DEFAULTS)
    assert table.read().isEmpty()


def test_core_mart_rewrites_only_partitions_with_changed_counters(
    spark, warehouse, tmp_path
):
    table = StoredTable(spark, tmp_path, targets.CORE_MART)
    tables = make_paid_orders(FEB_27, FEB_28)
    core_mart.backfill_core_mart(
        warehouse(**tables), table, DEFAULTS, DayRange(FEB_27, FEB_28)
    )
    files_before = get_partition_files(table, FEB_28)

    tables["purchase_orders"][0]["odr_status_id"] = "cancelled"
    del tables["payments"][1]
    core_mart.store_core_mart(warehouse(**tables), table, DEFAULTS)
    assert collect_sorted_rows(
        table.read(), "tim_day", "si_site", "orders_paid", "orders_cancelled"
    ) == [
        (FEB_27, 1, None, 1),
        (FEB_28, 1, 1, None),
        (YESTERDAY, None, None, None),
    ]
    assert get_partition_files(table, FEB_28) == files_before


def test_backfill_keeps_payments_made_after_its_date_range(spark, warehouse, tmp_path):
    table = StoredTable(spark, tmp_path, targets.CORE_MART)
    tables = make_paid_orders(FEB_27)
    tables["payments"].append({"ord_order_id": 0, "pay_move_date": YESTERDAY})
    source = warehouse(**tables)
    core_mart.store_core_mart(source, table, DEFAULTS)
    core_mart.backfill_core_mart(source, table, DEFAULTS, DayRange(FEB_27, FEB_27))
    assert collect_sorted_rows(table.read(), "tim_day", "orders_totales") == [
        (FEB_27, 2),
        (YESTERDAY, None),
    ]


def test_late_payment_updates_only_its_order_date_partition(spark, warehouse, tmp_path):
    old_date = date(2019, 7, 1)
    table = StoredTable(spark, tmp_path, targets.ORDER_COUNTERS)
    tables = make_paid_orders(old_date, FEB_27)
    tables["payments"].append({"ord_order_id": 0, "pay_move_date": old_date})
    source = warehouse(**tables)
    core_mart.advance_order_counters(source, table, DEFAULTS.shifted(-1))
    assert collect_sorted_rows(table.read(), "tim_day", "orders_totales") == [
        (old_date, 1),
        (FEB_27, 1),
    ]
    files_before = get_partition_files(table, FEB_27)

    core_mart.advance_order_counters(source, table, DEFAULTS)
    assert collect_sorted_rows(table.read(), "tim_day", "orders_totales") == [
        (old_date, 2),
        (FEB_27, 1),
    ]
    assert get_partition_files(table, FEB_27) == files_before


def test_late_payment_does_not_rewrite_wide_core_mart_partitions(
    spark, warehouse, tmp_path
):
    table = StoredTable(spark, tmp_path, targets.CORE_MART)
    tables = make_paid_orders(FEB_27, FEB_28)
    core_mart.backfill_core_mart(
        warehouse(**tables), table, DEFAULTS, DayRange(FEB_27, FEB_28)
    )
    tables["payments"].append({"ord_order_id": 0})
    core_mart.store_core_mart(warehouse(**tables), table, DEFAULTS)
    actual = collect_sorted_rows(table.read(), "tim_day", "orders_totales")
    assert actual == [(FEB_27, 2), (FEB_28, 1), (YESTERDAY, None)]
    assert table.superseded() == []


def test_incremental_counter_update_reads_fewer_rows_than_full_recompute(
    spark, sources, tmp_path
):
    source_dir = sources(catalog_products=[{}], product_status=[{}])
    for name, rows in make_paid_orders(
        *sorted(DEFAULTS.last_days(60).days() * 50)
    ).items():
        pq.write_table(
            make_arrow_table(name, rows),
            f"{source_dir}/{name}.parquet",
            row_group_size=50,
        )
    source = Warehouse(spark, source_dir)
    table = StoredTable(spark, tmp_path, targets.ORDER_COUNTERS)
    core_mart.advance_order_counters(source, table, DEFAULTS.shifted(-1))
    with rows_read(spark, tmp_path) as incremental_read_count:
        core_mart.advance_order_counters(source, table, DEFAULTS)
    with rows_read(spark, tmp_path) as full_read_count:
        expected = collect_sorted_rows(order_counters(source, DEFAULTS))
    assert collect_sorted_rows(table.read()) == expected
    assert 0 < incremental_read_count() < full_read_count() / 5


def test_interrupted_counter_update_does_not_double_count(
    spark, warehouse, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made up for the test")

    table = StoredTable(spark, tmp_path, targets.ORDER_COUNTERS)
    source = warehouse(**make_paid_orders(FEB_28, YESTERDAY))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "publish", fail)
        core_mart.advance_order_counters(source, table, DEFAULTS.shifted(-1))
    core_mart.advance_order_counters(source, table, DEFAULTS)
    assert collect_sorted_rows(table.read(), "tim_day", "orders_totales") == [
        (FEB_28, 1),
        (YESTERDAY, 1),
    ]


def test_nightly_rerun_restores_rows_deleted_by_run_for_earlier_date(
    spark, warehouse, tmp_path
):
    source = warehouse(bids=[{"tim_day_winning_date": DEFAULTS.run_date}])
    for day_offset in (1, 0, 1):
        nightly.run_nightly(
            source, tmp_path, DEFAULTS.shifted(day_offset), [JOBS["cancellations"]]
        )
    assert open_table(spark, tmp_path, "cancellations").partitions() == {
        (DEFAULTS.run_date,)
    }


def test_nightly_run_samples_each_table_slice_once(
    spark, sample_dir, tmp_path, monkeypatch
):
    df_class, sampled_dfs = type(spark.range(0)), []
    original_sample = df_class.sample
    monkeypatch.setattr(
        df_class,
        "sample",
        lambda df, **kwargs: sampled_dfs.append(df) or original_sample(df, **kwargs),
    )
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_SETTING, "0")
    nightly.run_nightly(Warehouse(session, sample_dir), tmp_path, DEFAULTS)
    # Five slices of bids, two of the opt-in history, status, catalog, sellers and forced listings.
    assert len(sampled_dfs) == len({df.semanticHash() for df in sampled_dfs}) == 11


def test_forced_reports_share_one_bids_scan(spark, warehouse, tmp_path):
    sales = [{"ite_item_id": item_id} for item_id in range(2000)]
    source = warehouse(listings=[FORCED_LISTING], bids=sales)
    with rows_read(spark, tmp_path) as read_count:
        assert collect_sorted_rows(
            forced.orders_report(source, DEFAULTS), "ite_item_id", "si"
        ) == [(10, 1)]
        forced.claims_report(source, DEFAULTS).collect()
    assert len(sales) <= read_count() < 1.1 * len(sales)


def test_overriding_a_table_rebuilds_only_dependent_plans(warehouse):
    base = warehouse(listings=[FORCED_LISTING], bids=[{"ite_item_id": 10}] * 2)
    fewer_bids, no_status, no_listings = (
        base.with_tables({table: base[table].limit(row_limit)})
        for table, row_limit in [("bids", 1), ("product_status", 0), ("listings", 0)]
    )
    assert catalog.product_dimension(fewer_bids) is catalog.product_dimension(base)
    assert forced.outlets(fewer_bids, DEFAULTS) is forced.outlets(base, DEFAULTS)
    assert [
        catalog.product_dimension(source).count() for source in (base, no_status)
    ] == [1, 0]
    reports = (
        forced.orders_report(source, DEFAULTS)
        for source in (fewer_bids, base, no_listings)
    )
    assert [collect_sorted_rows(report, "si") for report in reports] == [
        [(1,)],
        [(2,)],
        [],
    ]


def test_bid_at_or_before_latest_loaded_timestamp_is_loaded_once(
    spark, warehouse, tmp_path
):
    table = StoredTable(spark, tmp_path, bids_load.LANDED_BIDS)
    older_bid = {"ord_order_id": 3, "aud_ins_dt": at("2020-02-29 11:59:59")}
    all_bids = [{}, {}, {"ord_order_id": 2}, older_bid]
    for batch in ([{}], [{"ord_order_id": 2}], all_bids, [{}], all_bids):
        bids_load.load_bids(table, warehouse(bids=batch)["bids"])
    assert collect_sorted_rows(table.read(), "ord_order_id") == [(1,), (1,), (2,), (3,)]


def test_snapshot_job_stores_malformed_parent_ids(spark, warehouse, tmp_path):
    table = StoredTable(spark, tmp_path, targets.PRODUCT_SNAPSHOT)
    marts.store_product_snapshot(
        warehouse(catalog_products=[{"prd_parent_id": "none"}]), table, DEFAULTS
    )
    assert collect_sorted_rows(
        open_table(spark, tmp_path, "malformed_parents").read()
    ) == [("MLA", 1, "none")]
    assert collect_sorted_rows(table.read(), "prd_product_id", "prd_parent_id") == [
        (1, None)
    ]


def test_landed_bids_match_source_and_filtered_reads_prune_partitions(
    spark, messy_dir, tmp_path
):
    table = StoredTable(spark, tmp_path, bids_load.LANDED_BIDS)
    bids = Warehouse(spark, messy_dir)["bids"]
    for arrived_before in (at("2020-02-15"), at("2020-01-01"), None, None):
        bids_load.load_bids(table, bids, arrived_before)
    assert table.version == 2
    assert_matches_sql(bids_load.read_bids(table), "FROM bids", messy_dir)
    input_files = bids_load.read_bids(
        table, "TODATE", DEFAULTS.last_days(1)
    ).inputFiles()
    assert input_files
    assert all(
        "/photo_id=TODATE/tim_day_winning_date=2020-02-29/" in path
        for path in input_files
    )


def test_interrupted_snapshot_merge_logs_changes_once(
    spark, messy_dir, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made up for the test")

    table = StoredTable(spark, tmp_path, dimensions.LISTING_PHOTO)
    listings = Warehouse(spark, messy_dir)["listings"]
    table.replace(dimensions.get_listing_snapshot(listings, "M-1"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "publish", fail)
        dimensions.merge_listing_snapshot(table, listings, "TODATE")

    change_count = dimensions.merge_listing_snapshot(table, listings, "TODATE").count()
    assert_matches_sql(
        table.read(),
        "SELECT DISTINCT * FROM listings WHERE photo_id = 'TODATE'",
        messy_dir,
    )
    assert dimensions.merge_listing_snapshot(table, listings, "TODATE").isEmpty()
    assert (
        open_table(spark, tmp_path, "listing_changes").read().count()
        == change_count
        > 0
    )
