"""Tests comparing the generic operators with plain Spark or Python reference results."""

from __future__ import annotations

import statistics
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from offermart import DayRange
from offermart.functions.dates import utc_date
from offermart.operators.bags import repeat_rows, count_by
from offermart.operators.joins import (
    BROADCAST_KEYS_SETTING,
    HOT_KEY_SETTING,
    find_hot_keys,
    filter_by_keys,
    skew_join,
    update_from,
)
from offermart.operators.membership import INLINE_LIMIT_SETTING, ValueSet
from offermart.operators.periods import count_covering_periods, merge_periods
from offermart.operators.ranking import exact_median, rank_by_share, top_n_per_group
from offermart.operators.series import fill_missing_days
from offermart.session import scoped_settings
from tests.support import (
    LARGE_INPUT_SETTINGS,
    at,
    get_physical_plan,
    collect_sorted_rows,
)


def day(number):
    return date(2020, 1, 1) + timedelta(number)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END AS k"
    )
    facts = spark.range(400).selectExpr(key_expr, "id % 7 AS fact")
    lookup = spark.range(100).selectExpr(
        "nullif(int(id DIV 2), 0) AS k", "id AS detail"
    )
    salted = skew_join(facts, lookup, ["k"], how)
    assert "_salt" in get_physical_plan(salted)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        facts.join(lookup, "k", how)
    )


def test_skew_join_spreads_hot_key_across_partitions(spark):
    facts = spark.range(0, 90_000, 1, 64).selectExpr("IF(id % 3 = 0, 0, id) AS k")
    lookup = count_by(spark.range(90_000).toDF("k"), "k")
    settings = LARGE_INPUT_SETTINGS | {
        HOT_KEY_SETTING: "5000",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }

    def get_max_partition_share(joined):
        return (
            max(
                row.copies for row in count_by(joined, F.spark_partition_id()).collect()
            )
            / 90_000
        )

    with scoped_settings(spark, settings):
        assert get_max_partition_share(facts.join(lookup, "k")) > 0.33
        assert get_max_partition_share(skew_join(facts, lookup, ["k"], "inner")) < 0.12


def test_salt_count_scales_with_key_frequency(spark):
    df = spark.range(1_000).selectExpr(
        "CASE WHEN id < 900 THEN 0 WHEN id < 903 THEN 1 ELSE id END k"
    )
    with scoped_settings(
        spark, LARGE_INPUT_SETTINGS | {"spark.sql.shuffle.partitions": "50"}
    ):
        assert [salt_count for _, salt_count in find_hot_keys(df, ["k"])] == [200, 4]


@pytest.mark.usefixtures("as_if_large")
def test_uniformly_distributed_keys_are_not_salted(spark):
    keys = spark.range(100).toDF("k")
    assert "_salt" not in get_physical_plan(skew_join(keys, keys, ["k"], "inner"))


@pytest.mark.parametrize(("limit", "by_bitmap"), [("50000", False), ("49999", True)])
def test_filter_by_keys_broadcasts_keys_up_to_limit_and_bitmap_above_it(
    spark, limit, by_bitmap
):
    keys = spark.range(-250_000, 250_000, 10)
    with scoped_settings(spark, LARGE_INPUT_SETTINGS | {BROADCAST_KEYS_SETTING: limit}):
        filtered = filter_by_keys(spark.range(-300_000, 300_000), keys)
        assert get_physical_plan(filtered).count("BroadcastHashJoin LeftSemi") == 1
        assert ("bit_or" in get_physical_plan(filtered)) == by_bitmap
        assert collect_sorted_rows(filtered) == collect_sorted_rows(keys)


def test_update_from_writes_null_values_and_never_matches_null_keys(spark):
    target = spark.createDataFrame(
        [(None, 0), (1, 1), (1, 1), (2, 2), (3, 3)], "k int, n int"
    )
    source = spark.createDataFrame(
        [(None, 9), (1, None), (2, 2), (4, 9)], "k int, n int"
    )
    assert collect_sorted_rows(update_from(target, source, ["k"])) == [
        (None, 0, False),
        (1, None, True),
        (1, None, True),
        (2, 2, False),
        (3, 3, False),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_repeat_rows_inverts_count_by_across_block_boundaries(spark):
    counts = spark.range(1, 10).selectExpr("id", "id AS copies")
    assert collect_sorted_rows(
        count_by(repeat_rows(counts, block=4), "id")
    ) == collect_sorted_rows(counts)


@pytest.mark.parametrize("limit", ["0", "10"])
def test_value_set_returns_same_results_inlined_or_joined(spark, limit):
    df = spark.createDataFrame([("a",), ("A",), (None,)], "v string")
    with scoped_settings(spark, {INLINE_LIMIT_SETTING: limit}):
        value_set = ValueSet(
            spark.createDataFrame([("a",), ("b",), (None,)], "x string")
        )
    assert ("Join" in get_physical_plan(value_set.keep(df, "v"))) == (limit == "0")
    assert collect_sorted_rows(value_set.keep(df, "v")) == [("a",)]
    assert collect_sorted_rows(value_set.flag(df, "v", "is_in")) == [
        (None, False),
        ("A", False),
        ("a", True),
    ]
    assert collect_sorted_rows(value_set.blank_others(df, "v")) == [
        (None,),
        (None,),
        ("a",),
    ]


def test_count_covering_periods_matches_brute_force(spark):
    rng = Random(3)
    starts = [rng.randrange(40) for _ in range(60)]
    periods = [
        (
            rng.randrange(6),
            day(start),
            rng.choice([None, *map(day, range(start - 3, start + 9))]),
        )
        for start in starts
    ]
    facts = [(key, day(n)) for key in range(7) for n in range(-1, 52)]
    counts = count_covering_periods(
        spark.createDataFrame(facts, "k int, d date"),
        spark.createDataFrame(periods, "k int, a date, b date"),
        ["k"],
        day="d",
        first="a",
        last="b",
        name="n",
    )
    assert collect_sorted_rows(counts) == [
        (
            key,
            d,
            sum(
                k == key and start_date <= d <= (end_date or date.max)
                for k, start_date, end_date in periods
            ),
        )
        for key, d in facts
    ]


def test_periods_merge_when_overlapping_or_adjacent_but_not_across_gaps(spark):
    periods = [
        (1, day(0), day(4)),
        (1, day(5), day(6)),
        (1, day(1), day(2)),
        (1, day(8), None),
        (1, day(20), day(21)),
        (1, day(7), day(6)),
        (2, day(0), date.max),
    ]
    df = spark.createDataFrame(periods, "k int, a date, b date")
    assert collect_sorted_rows(merge_periods(df, ["k"], first="a", last="b")) == [
        (1, day(0), day(6), 3),
        (1, day(8), None, 2),
        (2, day(0), date.max, 1),
    ]


def test_median_is_exact_for_groups_large_enough_to_use_bracketing(spark):
    rng = Random(5)
    groups = {
        None: [1.0, 2.0],
        "one": [4.0],
        "odd": [rng.expovariate(1) for _ in range(40_001)],
        "even": [rng.random() for _ in range(10_000)],
        "two values": [1.0] * 15_000 + [9.0] * 15_000,
        "mostly ties": [5.0] * 20_000 + [rng.uniform(0, 10) for _ in range(5_000)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians = exact_median(
        spark.createDataFrame(rows, "k string, v double"), ["k"], "v", "m"
    )
    assert dict(collect_sorted_rows(medians)) == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_rank_by_share_handles_ties_and_orders_values_within_a_bucket(spark):
    shares = [1.0, 0.5, 0.5, 0.500001, 0.0, 0.0]
    df = spark.createDataFrame(
        [(k, share) for k in (1, 2) for share in shares], "k int, s double"
    )
    assert collect_sorted_rows(rank_by_share(df, ["k"], "s")) == sorted(
        (k, share, 1 + sum(other > share for other in shares))
        for k in (1, 2)
        for share in shares
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_rows = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS k", "id"), ["k"], [F.desc("id")], 2
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_rows)
    assert collect_sorted_rows(top_rows) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]


def test_fill_missing_days_returns_no_rows_for_inverted_range(spark):
    daily = spark.createDataFrame([(1, day(1), 5)], "k int, tim_day date, n int")
    assert collect_sorted_rows(
        fill_missing_days(daily, ["k"], DayRange(day(0), day(1)))
    ) == [
        (1, day(0), 0),
        (1, day(1), 5),
    ]
    assert (
        collect_sorted_rows(fill_missing_days(daily, ["k"], DayRange(day(1), day(0))))
        == []
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "2020-02-29 23:59:59.999999",
        "2020-03-01 00:00",
    ]
    df = spark.createDataFrame([(at(ts),) for ts in timestamps], "t timestamp")
    assert collect_sorted_rows(df.select(utc_date("t"))) == [
        (at(ts).date(),) for ts in timestamps
    ]
