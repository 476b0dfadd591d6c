"""Tests for warehouse sources: schema validation, pushdown and pruning, and CSV extracts."""

from __future__ import annotations

from datetime import date
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offermart import DEFAULTS, Warehouse
from offermart.plans import queries
from offermart.sources.extracts import read_extract, write_extract
from offermart.sources.schemas import SchemaError
from offermart.sources.slices import filter_qualifying_sales
from tests.support import (
    make_arrow_table,
    money,
    get_physical_plan,
    collect_sorted_rows,
)


def test_schema_errors_across_tables_are_reported_together(spark, sources):
    data_dir = sources()
    pq.write_table(
        make_arrow_table("bids", [{}]).drop(["photo_id"]), f"{data_dir}/bids.parquet"
    )
    sellers = make_arrow_table("sellers", [{}]).set_column(
        0, "cus_cust_id", pa.array(["1"])
    )
    pq.write_table(sellers, f"{data_dir}/sellers.parquet")
    with pytest.raises(SchemaError) as exc_info:
        Warehouse(spark, data_dir).check()
    assert str(exc_info.value).splitlines() == [
        "bids: photo_id is missing",
        "sellers: cus_cust_id is string, not bigint",
    ]


@pytest.mark.parametrize("fault", ["missing", "double"])
def test_detects_schema_drift_in_latest_partition(spark, tmp_path, fault):
    table_dir = tmp_path / "bids.parquet"
    partition_by = ["photo_id", "tim_day_winning_date"]
    older_rows = [{"tim_day_winning_date": date(2020, 2, day)} for day in range(1, 9)]
    pq.write_to_dataset(make_arrow_table("bids", older_rows), table_dir, partition_by)
    latest_partition = make_arrow_table("bids", [{}]).drop(["bid_current_price"])
    if fault == "double":
        latest_partition = latest_partition.append_column(
            "bid_current_price", pa.array([1.5])
        )
    pq.write_to_dataset(latest_partition, table_dir, partition_by)
    with pytest.raises(SchemaError, match=f"2020-02-29.*bid_current_price is {fault}"):
        Warehouse(spark, tmp_path).check(["bids"])


def test_titles_are_semi_joined_to_target_listings_before_deduplication(
    spark, sample_dir
):
    plan = (
        queries.advisor_candidates(spark, sample_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    nodes = plan.toString().splitlines()
    (distinct_index,) = (
        i for i, node in enumerate(nodes) if "Aggregate" in node and "_title" in node
    )
    assert "Join LeftSemi" in next(
        node for node in nodes[distinct_index + 1 :] if "Project" not in node
    )


def test_accepts_extra_reordered_and_uppercase_columns(spark, sources):
    data_dir = sources()
    data = {
        "SELLER_SEGMENTO": ["big"],
        "extra": [1.5],
        "cus_nickname": ["A"],
        "cus_cust_id": [7],
    }
    pq.write_table(pa.table(data), f"{data_dir}/sellers.parquet")
    assert collect_sorted_rows(Warehouse(spark, data_dir)["sellers"]) == [
        (7, "A", "big")
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(queries.sales_90d(spark, sample_dir))
    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    (read_schema,) = (
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert "EqualTo(photo_id,TODATE)" in pushed_filters
    assert "GreaterThanOrEqual(tim_day_winning_date,2019-12-02)" in pushed_filters
    assert "In(dom_domain_id" in pushed_filters
    assert "mapp_app_id" not in read_schema
    assert "Exchange" not in plan


def test_partitions_are_pruned_by_snapshot_and_date(spark, tmp_path):
    bids = make_arrow_table(
        "bids", [{}, {"photo_id": "M-1"}, {"tim_day_winning_date": date(2020, 3, 1)}]
    )
    pq.write_to_dataset(
        bids, tmp_path / "bids.parquet", ["photo_id", "tim_day_winning_date"]
    )
    sales_df = filter_qualifying_sales(
        Warehouse(spark, tmp_path)["bids"], DEFAULTS, DEFAULTS.last_days(1)
    )
    (partition_filters,) = (
        line
        for line in get_physical_plan(sales_df).splitlines()
        if line.startswith("PartitionFilters")
    )
    assert "TODATE" in partition_filters
    assert "2020-02-29" in partition_filters
    assert sales_df.count() == 1


def test_extract_round_trip_preserves_strings(spark, tmp_path):
    # Synthetic data: every short sequence of characters that are edge cases for CSV.
    tokens = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "\0", "﻿", "é\U0001f525"]
    texts = [
        None,
        "null",
        r"\N",
        "x" * 100_000,
        *("".join(combination) for combination in product(tokens, repeat=3)),
    ]
    rows = [(text, 2**63 - 1 - n, text) for n, text in enumerate(texts)]
    schema = {"opening": "string", "id": "bigint", "closing": "string"}
    write_extract(spark.createDataFrame(rows, list(schema)), str(tmp_path / "extract"))
    actual = read_extract(spark, str(tmp_path / "extract"), schema).collect()
    assert sorted(map(tuple, actual), key=lambda row: -row[1]) == [
        (*row, {}) for row in rows
    ]


def test_malformed_values_and_records_are_preserved_as_raw_text(spark, tmp_path):
    # Synthetic data with deliberately malformed records.
    (tmp_path / "part.csv").write_text(
        "id,day\n1,2020-02-29\n2,2020-02-30\nx,\n4\n5,,extra\n"
    )
    actual = read_extract(
        spark, str(tmp_path), {"id": "bigint", "day": "date"}
    ).collect()
    assert [tuple(row) for row in actual] == [
        (1, date(2020, 2, 29), {}),
        (2, None, {"day": "2020-02-30"}),
        (None, None, {"id": "x"}),
        (4, None, {"record": "4"}),
        (5, None, {"record": "5,,extra"}),
    ]


def test_values_requiring_lossy_casts_are_treated_as_malformed(spark, tmp_path):
    # Synthetic data with deliberately malformed records.
    (tmp_path / "part.csv").write_text(
        "day,price\n2020,1.239\n2020-02-01 rubbish,1.230\n"
    )
    actual = read_extract(
        spark, str(tmp_path), {"day": "date", "price": "decimal(18,2)"}
    ).collect()
    assert [tuple(row) for row in actual] == [
        (None, None, {"day": "2020", "price": "1.239"}),
        (None, money(1.23), {"day": "2020-02-01 rubbish"}),
    ]


def test_rejects_extract_with_mismatched_header(spark, tmp_path):
    (tmp_path / "part.csv").write_text("day,id\n2020-02-29,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_extract(spark, str(tmp_path), {"id": "bigint", "day": "date"}).collect()
