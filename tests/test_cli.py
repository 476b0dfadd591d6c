"""End-to-end CLI tests, from argument parsing to output tables."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from offermart import Warehouse, open_table
from offermart.cli import main
from offermart.jobs.nightly import JOBS
from offermart.queries import QUERIES
from offermart.sources.extracts import write_extract
from tests.support import make_arrow_table, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(command):
    return main(command.split())


@pytest.fixture
def source_dir(sources):
    tables = ("bids", "purchase_orders", "payments", "listings", "live_listings")
    return sources(
        catalog_products=[{}], product_status=[{}], **dict.fromkeys(tables, [{}])
    )


def test_nightly_writes_all_targets_and_prints_control_totals(
    spark, source_dir, tmp_path, capsys
):
    assert (
        run(
            f"nightly --sources {source_dir} --targets {tmp_path} --run-date 2020-03-01"
        )
        == 0
    )
    assert "control_total" in capsys.readouterr().out
    assert all(open_table(spark, tmp_path, job.name).version == 1 for job in JOBS)

    assert (
        run(f"read --targets {tmp_path} --table core_mart --output {tmp_path}/plain")
        == 0
    )
    assert pq.read_table(tmp_path / "plain")["orders_totales"].to_pylist() == [1]


def test_keep_days_once_avoids_duplicates_and_superseded_lists_old_dirs(
    spark, source_dir, tmp_path, capsys
):
    command = (
        f"nightly --sources {source_dir} --targets {tmp_path} --jobs sellers_listings"
    )
    for run_date in ("2020-03-01", "2020-03-02"):
        assert run(f"{command} --keep-days-once --run-date {run_date}") == 0
    assert open_table(spark, tmp_path, "sellers_listings").read().count() == 1
    capsys.readouterr()
    run(f"superseded --targets {tmp_path} --table sellers_listings")
    assert len(capsys.readouterr().out.splitlines()) == 1


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("backfill --first-day 2020-02-27 --last-day 2020-02-29", "core_mart", 3),
        ("advance-counters --run-date 2020-03-01", "order_counters", 1),
        ("load-bids --run-date 2020-03-01", "bids", 1),
        ("merge-status", "current_product_status", 1),
        ("merge-listings", "listing_photo", 1),
    ],
)
def test_maintenance_commands_populate_target_table(
    spark, source_dir, tmp_path, command, table, rows
):
    assert run(f"{command} --sources {source_dir} --targets {tmp_path}") == 0
    assert open_table(spark, tmp_path, table).read().count() == rows


def test_load_listings_ingests_extract(spark, source_dir, tmp_path):
    listings_df = Warehouse(spark, source_dir)["listings"]
    write_extract(listings_df, f"{tmp_path}/text")
    assert run(f"load-listings --extract {tmp_path}/text --targets {tmp_path}") == 0
    assert collect_sorted_rows(
        open_table(spark, tmp_path, "listings").read()
    ) == collect_sorted_rows(listings_df)


def test_query_uses_given_run_date(source_dir, tmp_path):
    command = f"query readiness_history --sources {source_dir} --run-date 2021-01-01"
    assert run(f"{command} --output {tmp_path}/out") == 0
    assert pq.read_table(tmp_path / "out")["tim_day_winning_date"].to_pylist() == [
        date(2020, 12, 31)
    ]


def test_invalid_schema_returns_exit_code_one(source_dir, tmp_path, caplog):
    pq.write_table(
        make_arrow_table("bids", []).drop(["photo_id"]), f"{source_dir}/bids.parquet"
    )
    assert (
        run(
            f"nightly --sources {source_dir} --targets {tmp_path} --run-date 2020-03-01"
        )
        == 1
    )
    assert "photo_id is missing" in caplog.text


def test_nightly_require_fresh_rejects_stale_sources(source_dir, tmp_path, caplog):
    command = (
        f"nightly --sources {source_dir} --targets {tmp_path} --run-date 2020-03-01"
    )
    assert run(f"{command} --require-fresh") == 1
    assert "2020-02-29 is missing from bids MLB" in caplog.text
    assert not list(tmp_path.iterdir())


def test_nightly_output_from_landed_bids_is_queryable_and_protected_from_dry_runs(
    source_dir, tmp_path
):
    common_args = f"--sources {source_dir} --targets {tmp_path} --run-date 2020-03-01"
    assert (
        run(f"load-bids {common_args}")
        == run(f"compact --targets {tmp_path} --table bids")
        == 0
    )
    pq.write_table(make_arrow_table("bids", []), f"{source_dir}/bids.parquet")
    assert run(f"nightly {common_args} --jobs orders_mart --landed bids") == 0
    assert run(f"query orders_mart_job {common_args}") == 1
    statement = "SELECT si_ts FROM orders_mart"
    assert (
        main(
            [
                "sql",
                "--targets",
                str(tmp_path),
                "--output",
                f"{tmp_path}/out",
                statement,
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "out")["si_ts"].to_pylist() == [1, 1]


def test_queries_command_lists_all_queries(capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_stream_processes_available_files_and_stops(spark, source_dir, tmp_path):
    path_args = f"--landing {tmp_path}/in --sources {source_dir} --targets {tmp_path}"
    (tmp_path / "in/bids").mkdir(parents=True)
    for batch_number in (1, 2):
        pq.write_table(
            make_arrow_table("bids", [{}]), tmp_path / f"in/bids/{batch_number}.parquet"
        )
        assert run(f"stream live_orders_detail {path_args} --run-date 2020-03-01") == 0
        result_df = open_table(spark, tmp_path, "live_orders_detail").read()
        assert collect_sorted_rows(result_df, "si_ts") == [(batch_number,)]


def test_stream_rejects_input_with_missing_column(source_dir, tmp_path):
    path_args = f"--landing {tmp_path} --sources {source_dir} --targets {tmp_path}/out"
    (tmp_path / "bids").mkdir()
    pq.write_table(
        make_arrow_table("bids", [{}]).drop(["ite_gmv_flag"]),
        tmp_path / "bids/1.parquet",
    )
    assert run(f"stream live_site_totals {path_args} --run-date 2020-03-01") == 1
