"""Tests for audit findings and output tables not covered by the SQL summary comparisons."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from offermart import DEFAULTS, open_table
from offermart.audits.builds import PAIRED_BY, compare_builds
from offermart.audits.freshness import source_freshness
from offermart.audits.keys import source_key_audit
from offermart.audits.references import source_reference_audit
from offermart.jobs.targets import FORCED_STATUS_HISTORY
from offermart.sinks.table import StoredTable, TableSpec
from offermart.sources.schemas import SchemaError, to_ddl
from tests.support import YESTERDAY, get_physical_plan, collect_sorted_rows


def test_freshness_flags_sites_with_missing_or_low_volume_data(spark, sources):
    def make_live_listings(site, day, row_count):
        return [{"sit_site_id": site, "tim_day": day}] * row_count

    prior_week_rows = [
        row
        for site in DEFAULTS.sites
        for row in make_live_listings(site, date(2020, 2, 22), 16)
    ]
    rows = (
        prior_week_rows
        + make_live_listings("MLB", YESTERDAY, 1)
        + make_live_listings("MLM", YESTERDAY, 2)
    )
    audit_df = source_freshness(
        spark,
        sources(live_listings=rows, bids=[{"tim_day_winning_date": date(2020, 1, 20)}]),
    )
    actual = collect_sorted_rows(audit_df, "table_name", "sit_site_id", "verdict")
    assert len(actual) == 6 * len(DEFAULTS.sites) + 1
    assert [row for row in actual if row[2] != "missing"] == [
        ("live_listings", "MLB", "thin"),
        ("live_listings", "MLM", "loaded"),
    ]


def test_audits_write_duplicate_keys_and_orphan_rows(spark, sources, tmp_path):
    order_ids = [1, 9, 9, None]
    source_dir = sources(
        purchase_orders=[{}],
        payments=[{"ord_order_id": order_id} for order_id in order_ids],
    )
    source_key_audit(spark, source_dir, target_dir=tmp_path)
    duplicates_df = open_table(spark, tmp_path, "repeated_keys").read()
    assert collect_sorted_rows(duplicates_df, "table_name", "key", "row_count") == [
        ("payments", '{"ord_order_id":9}', 2)
    ]

    source_reference_audit(spark, source_dir, target_dir=tmp_path)
    orphans = collect_sorted_rows(
        open_table(spark, tmp_path, "orphan_rows").read(), "check_name", "row"
    )
    actual = [
        (check_name, json.loads(row)["ord_order_id"]) for check_name, row in orphans
    ]
    assert actual == [("payment_order", 9)] * 2


@pytest.mark.parametrize("audit", [source_key_audit, source_reference_audit])
def test_audit_scans_full_bid_rows_once_without_shuffling_them(
    spark, sample_dir, monkeypatch, audit
):
    plans = []
    monkeypatch.setattr(
        StoredTable, "replace", lambda _, df: plans.append(get_physical_plan(df))
    )
    audit(spark, sample_dir)
    full_row_nodes = [
        node for node in plans[0].split("\n\n") if "bid_sell_rep_level" in node
    ]
    assert sum(") Scan parquet" in node for node in full_row_nodes) == 1
    assert not any(") Exchange" in node for node in full_row_nodes)
    assert "bit_or" not in plans[0]


def test_key_audit_task_count_scales_with_table_size(spark, sources, monkeypatch):
    keys_per_task = []

    def capture_partition_counts(_, df):
        keys_per_task.extend(
            collect_sorted_rows(df.groupBy(F.spark_partition_id()).count(), "count")
        )

    monkeypatch.setattr("offermart.audits.keys._ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(StoredTable, "replace", capture_partition_counts)
    source_key_audit(
        spark, sources(payments=[{"ord_order_id": n // 2} for n in range(2000)])
    )
    assert sum(key_count for (key_count,) in keys_per_task) == 1000
    assert max(key_count for (key_count,) in keys_per_task) <= 100


@pytest.mark.usefixtures("as_if_large")
def test_key_audit_counts_hot_and_regular_keys_once(spark, sources):
    order_ids = [1] * 30 + [None] * 20 + [2, 2, 3]
    rows = [
        {"ord_order_id": order_id, "pay_status_id": str(n % 3)}
        for n, order_id in enumerate(order_ids)
    ]
    audit_df = source_key_audit(spark, sources(payments=rows))
    assert collect_sorted_rows(audit_df.filter("row_count > 0")) == [
        ("payments", 53, 44, 20, 3, 2, 30)
    ]


def test_compare_builds_uses_single_shuffle(spark, tmp_path, monkeypatch):
    single_target = [
        (spec, key) for spec, key in PAIRED_BY if spec == FORCED_STATUS_HISTORY
    ]
    monkeypatch.setattr("offermart.audits.builds.PAIRED_BY", single_target)
    for name, item_count in [("old", 1), ("new", 2)]:
        table = StoredTable(spark, tmp_path / name, FORCED_STATUS_HISTORY)
        rows = [(YESTERDAY, "MLA", None, "active", item_count)]
        table.append(spark.createDataFrame(rows, to_ddl(table.spec.columns)))
    plans, original_replace = [], StoredTable.replace

    def capture_plan_and_replace(table, df):
        plans.append(get_physical_plan(df))
        original_replace(table, df)

    monkeypatch.setattr(StoredTable, "replace", capture_plan_and_replace)
    summary = collect_sorted_rows(
        compare_builds(spark, tmp_path / "old", tmp_path / "new", tmp_path)
    )
    assert [row[1:] for row in summary if any(row[2:])] == [("items", 1, 0, 0, 1)]
    assert [plan.count(") Exchange") for plan in plans] == [1]


def test_compare_builds_matches_by_key_and_distinguishes_null_from_zero(
    spark, tmp_path
):
    def write_build(name, rows):
        for spec, _ in PAIRED_BY:
            StoredTable(spark, tmp_path / name, spec).record({})
        rows = [(YESTERDAY, "MLA", None, *row) for row in rows]
        table = StoredTable(spark, tmp_path / name, FORCED_STATUS_HISTORY)
        table.append(spark.createDataFrame(rows, to_ddl(table.spec.columns)))
        return tmp_path / name

    old_dir = write_build("old", [(None, 0), ("twice", 1), ("twice", 2), ("gone", 3)])
    new_dir = write_build(
        "new", [(None, None), ("twice", 2), ("twice", 1), ("a", 4), ("b", 5)]
    )
    summary = collect_sorted_rows(compare_builds(spark, old_dir, new_dir, tmp_path))
    assert [row for row in summary if any(row[2:])] == [
        ("forced_status_history", "items", 3, 1, 2, 1)
    ]
    diff_df = open_table(spark, tmp_path, "build_differences").read()
    assert collect_sorted_rows(
        diff_df.filter("kind != 'only_new'"), "kind", "old_value", "new_value"
    ) == [
        ("differing", "0", None),
        ("only_old", '{"items":3}', None),
    ]

    StoredTable(spark, new_dir, TableSpec("orders_mart", {"id": "bigint"})).replace(
        spark.range(1)
    )
    with pytest.raises(SchemaError, match="orders_mart in .* is missing"):
        compare_builds(spark, old_dir, new_dir, tmp_path)
