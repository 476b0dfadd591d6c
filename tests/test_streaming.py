"""Tests for streaming cases that in-order replays miss: out-of-order events, ties and crashes."""

from __future__ import annotations

from functools import partial
from inspect import signature
from shutil import copytree, ignore_patterns
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from offermart import DEFAULTS, Warehouse
from offermart.operators import joins
from offermart.sinks.table import StoredTable
from offermart.streaming import bids, issues, optin, payments, sql, winners
from offermart.streaming.runner import StreamOptions, read_source_stream
from tests.support import make_arrow_table, assert_matches_sql, at, collect_sorted_rows


class CrashAfterCommitTable(StoredTable):
    """Table that fails after committing a batch but before Spark checkpoints it, forcing a replay."""

    def replace(self, *args):
        super().replace(*args)
        raise OSError("made up for the test")


class StreamTestHarness:
    """Runs a streaming job with its own landing directories, restarting it for each input batch."""

    def __init__(self, spark, folder, spec, start, options=StreamOptions(partitions=2)):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self.start = partial(start, options=options)

    def table(self):
        return StoredTable(self.spark, self.folder, self.spec)

    def deliver(self, table_class=StoredTable, **feeds):
        for feed, rows in feeds.items():
            (self.folder / feed).mkdir(exist_ok=True)
            rows = make_arrow_table(feed, rows) if isinstance(rows, list) else rows
            pq.write_table(rows, self.folder / feed / f"{uuid4().hex}.parquet")
        streams = (
            read_source_stream(self.spark, str(self.folder / feed), feed)
            for feed in feeds
        )
        query = self.start(*streams, table_class(self.spark, self.folder, self.spec))
        query.awaitTermination()
        return query

    def deliver_and_crash(self, **feeds):
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            self.deliver(CrashAfterCommitTable, **feeds)


@pytest.mark.parametrize(
    ("feed", "spec", "start", "statement"),
    [
        ("bids", bids.SITE_TOTALS, bids.start_site_totals, sql.STREAM_SITE_TOTALS),
        ("bids", bids.ORDERS_DETAIL, bids.start_orders_detail, sql.STREAM_ORDERS_MART),
        (
            "bids",
            bids.DISTINCT_BIDS,
            bids.start_distinct_bids,
            "SELECT DISTINCT * FROM bids",
        ),
        (
            "optin_history",
            optin.OPTIN_PROGRESS,
            optin.start_optin_progress,
            sql.STREAM_OPTIN_PROGRESS,
        ),
        (
            "order_issues",
            issues.ISSUE_WINDOWS,
            issues.start_forced_issue_windows,
            sql.STREAM_FORCED_ISSUE_WINDOWS,
        ),
    ],
    ids=[
        "site totals",
        "orders detail",
        "distinct bids",
        "opt-in progress",
        "issue windows",
    ],
)
def test_output_is_unaffected_by_row_order_and_batch_replay(
    spark, messy_dir, tmp_path, feed, spec, start, statement
):
    dependencies = {"warehouse": Warehouse(spark, messy_dir), "params": DEFAULTS}
    arg_names = dependencies.keys() & signature(start).parameters.keys()
    start = partial(start, **{name: dependencies[name] for name in arg_names})
    harness = StreamTestHarness(spark, tmp_path, spec, start)
    shuffled = pq.read_table(f"{messy_dir}/{feed}.parquet")
    batch_size = len(shuffled) // 3
    harness.deliver(**{feed: shuffled[:batch_size]})
    harness.deliver_and_crash(**{feed: shuffled[batch_size : 2 * batch_size]})
    harness.deliver(**{feed: shuffled[2 * batch_size :]})
    assert_matches_sql(harness.table().read().drop("arrival_day"), statement, messy_dir)


def test_rejects_table_copied_without_checkpoint(spark, tmp_path):
    harness = StreamTestHarness(
        spark, tmp_path, bids.DISTINCT_BIDS, bids.start_distinct_bids
    )
    harness.deliver(bids=[{}])
    harness.folder = tmp_path / "copy"
    copytree(
        tmp_path / harness.spec.name,
        harness.folder / harness.spec.name,
        ignore=ignore_patterns("stream"),
    )
    with pytest.raises(FileNotFoundError, match="is gone"):
        harness.deliver(bids=[{"ord_order_id": 2}])


def test_version_split_across_batches_can_revert_winner_change(spark, tmp_path):
    def make_status(day, winner):
        return {"aud_ins_dt": at(f"2020-01-0{day}"), "ite_item_id_winner": winner}

    def read_state():
        return collect_sorted_rows(winners.read_winners(harness.table()))[0][2:]

    harness = StreamTestHarness(
        spark, tmp_path, winners.WINNERS, winners.start_winner_changes
    )
    harness.deliver(
        product_status=[
            make_status(1, None),
            make_status(2, 7),
            make_status(3, 7),
            make_status(4, 5),
        ]
    )
    assert read_state() == (4, 2, 5, at("2020-01-04"))
    harness.deliver_and_crash(product_status=[make_status(4, 7)])
    assert read_state() == (4, 1, 7, at("2020-01-02"))
    harness.deliver(product_status=[make_status(4, 6), make_status(5, None)])
    assert read_state() == (5, 2, None, at("2020-01-05"))

    with pytest.raises(StreamingQueryException, match="out of order for MLA 1"):
        harness.deliver(product_status=[make_status(3, 9)])
    assert read_state() == (5, 2, None, at("2020-01-05"))


def make_order_payment_sources(order_events, payment_events):
    return {
        "purchase_orders": [
            {"odr_order_id": order_id, "aud_ins_dt": at(ts)}
            for order_id, ts in order_events
        ],
        "payments": [
            {"ord_order_id": order_id, "aud_ins_dt": at(ts)}
            for order_id, ts in payment_events
        ],
    }


def test_payments_join_within_ninety_days_inclusive_and_expired_state_is_evicted(
    spark, tmp_path
):
    # This range spans a daylight saving transition in the session time zone.
    start = "2019-08-01"
    end = "2019-10-30"
    after_end = "2019-10-30 00:00:00.000001"
    start_with_max_delay = partial(payments.start_order_payments, max_delay_days=2)
    harness = StreamTestHarness(
        spark, tmp_path, payments.ORDER_PAYMENTS, start_with_max_delay
    )
    harness.deliver(
        **make_order_payment_sources([(1, start)], [(2, start), (3, start)])
    )
    harness.deliver_and_crash(
        **make_order_payment_sources(
            [(2, end), (3, after_end)], [(1, end), (1, end), (1, after_end)]
        )
    )
    harness.deliver(
        **make_order_payment_sources([(4, "2020-06-01")], [(5, "2020-06-01")])
    )
    harness.deliver(**make_order_payment_sources([(6, "2020-06-02")], []))
    assert collect_sorted_rows(harness.table().read(), "odr_order_id", "paired_at") == [
        (order_id, at(end)) for order_id in (1, 1, 2)
    ]
    assert harness.table().sibling(payments.JOIN_STATE).read().count() == 3
    with pytest.raises(StreamingQueryException, match="too late"):
        harness.deliver(**make_order_payment_sources([], [(1, end)]))


def test_arbitrarily_late_rows_join_when_max_delay_is_unset(spark, tmp_path):
    harness = StreamTestHarness(
        spark, tmp_path, payments.ORDER_PAYMENTS, payments.start_order_payments
    )
    harness.deliver(
        **make_order_payment_sources([(1, "2019-01-01")], [(2, "2019-01-05")])
    )
    harness.deliver(
        **make_order_payment_sources([(3, "2020-06-01")], [(4, "2020-06-01")])
    )
    harness.deliver(
        **make_order_payment_sources([(2, "2019-01-02")], [(1, "2019-01-07")])
    )
    actual = collect_sorted_rows(harness.table().read(), "odr_order_id", "paired_at")
    assert actual == [(1, at("2019-01-07")), (2, at("2019-01-05"))]


@pytest.mark.usefixtures("as_if_large")
def test_join_key_that_becomes_skewed_mid_stream_is_salted(
    spark, tmp_path, monkeypatch
):
    salt_calls, original_add_salt = [], joins.add_salt
    monkeypatch.setattr(
        joins,
        "add_salt",
        lambda *args: salt_calls.append(args) or original_add_salt(*args),
    )
    harness = StreamTestHarness(
        spark, tmp_path, payments.ORDER_PAYMENTS, payments.start_order_payments
    )
    harness.deliver(**make_order_payment_sources([(1, "2020-01-01")], []))
    assert not salt_calls
    harness.deliver(**make_order_payment_sources([], [(1, "2020-01-02")] * 200))
    assert salt_calls
    assert harness.table().read().count() == 200


@pytest.mark.parametrize(
    "column", ["bid_current_price", "tim_day_winning_date", "aud_ins_dt"]
)
def test_missing_column_in_later_file_fails_stream(spark, tmp_path, column):
    harness = StreamTestHarness(
        spark, tmp_path, bids.DISTINCT_BIDS, bids.start_distinct_bids
    )
    harness.deliver(bids=[{"bid_current_price": None}])
    with pytest.raises(StreamingQueryException, match=f"{column} is missing"):
        harness.deliver(
            bids=make_arrow_table("bids", [{"ord_order_id": 2}]).drop([column])
        )
    assert harness.table().read().count() == 1
