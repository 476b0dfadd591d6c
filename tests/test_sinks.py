"""Tests for stored tables: append, overwrite, upsert, compaction and atomic commits."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from offermart.operators.staging import stage, staged
from offermart.sinks.compaction import compact
from offermart.sinks.merges import merge_deltas, upsert
from offermart.sinks.table import StoredTable, TableSpec, open_table
from offermart.sources.schemas import SchemaError, to_ddl
from tests.support import collect_sorted_rows

MONDAY = date(2020, 2, 24)
TUESDAY = date(2020, 2, 25)
COUNTS = TableSpec("counts", {"day": "date", "name": "string", "n": "bigint"}, ("day",))
KEYED = replace(COUNTS, name="keyed", key=("day", "name"))
INITIAL_ROWS = [(MONDAY, None, 1), (MONDAY, "a", 2), (TUESDAY, "a", 3)]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), to_ddl(COUNTS.columns))


@pytest.fixture
def table(spark, tmp_path, frame):
    stored_table = StoredTable(spark, tmp_path, COUNTS)
    stored_table.append(frame(*INITIAL_ROWS), {"loaded": 1})
    return stored_table


def make_rows(spark, count):
    return spark.range(count).selectExpr(
        f"DATE '{MONDAY}' AS day", "string(id) AS name", "id AS n"
    )


def reopen_table(table):
    return open_table(table.spark, table.folder, table.spec.name)


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = StoredTable(spark, tmp_path, COUNTS).read()
    assert dict(df.dtypes) == COUNTS.columns
    assert df.isEmpty()


def test_replace_with_empty_dataframe_clears_partition(table, frame):
    table.replace(frame(), lambda day: day == MONDAY)
    assert collect_sorted_rows(reopen_table(table).read()) == [(TUESDAY, "a", 3)]


def test_paths_are_not_treated_as_glob_patterns(spark, tmp_path, frame):
    rows = [(MONDAY, name, 1) for name in ("", "*", "a/b", "a}", "x")]
    table = StoredTable(
        spark, tmp_path / "run [1]", TableSpec("t", COUNTS.columns, ("name",))
    )
    table.append(frame(*rows))
    assert collect_sorted_rows(reopen_table(table).read()) == rows
    assert collect_sorted_rows(table.read(lambda name: name == "*")) == [rows[1]]


def test_append_preserves_duplicates(table, frame):
    table.append(frame(INITIAL_ROWS[-1]))
    assert collect_sorted_rows(reopen_table(table).read()) == [
        *INITIAL_ROWS,
        INITIAL_ROWS[-1],
    ]


def test_replace_can_read_from_target_table(table):
    table.replace(table.read().withColumn("n", F.col("n") * 10))
    assert collect_sorted_rows(reopen_table(table).read(), "n") == [(10,), (20,), (30,)]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["day", "name"], "n is missing"),
        (["day", "name", "int(n) AS n"], "n is int, not bigint"),
        (["day", "name", "NULL AS n"], "n is void, not bigint"),
        (["*", "1 AS extra"], "extra is not declared"),
    ],
)
def test_append_rejects_schema_mismatch(table, columns, complaint):
    with pytest.raises(SchemaError, match=complaint):
        table.append(table.read().selectExpr(*columns))


def test_changing_partitioning_requires_full_overwrite(table, frame):
    unpartitioned = table.sibling(TableSpec(COUNTS.name, COUNTS.columns))
    with pytest.raises(SchemaError):
        unpartitioned.read()
    with pytest.raises(SchemaError):
        unpartitioned.append(frame(INITIAL_ROWS[0]))
    unpartitioned.replace(frame(INITIAL_ROWS[0]))
    assert reopen_table(table).spec == unpartitioned.spec
    assert collect_sorted_rows(reopen_table(table).read()) == [INITIAL_ROWS[0]]


def test_failed_write_leaves_rows_and_commit_metadata_unchanged(table):
    failing_df = table.read().withColumn(
        "n", F.when(F.col("n") < 3, F.col("n")).otherwise(F.raise_error("x"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df, marks={"loaded": 2})
    assert collect_sorted_rows(reopen_table(table).read()) == INITIAL_ROWS
    assert reopen_table(table).marks == {"loaded": 1}


def test_stale_writer_fails_on_commit_conflict(table, frame):
    stale_writer = reopen_table(table)
    table.replace(frame(INITIAL_ROWS[0]))
    with pytest.raises(FileExistsError):
        stale_writer.append(frame(INITIAL_ROWS[1]))
    assert collect_sorted_rows(reopen_table(table).read()) == [INITIAL_ROWS[0]]


def test_replaced_partitions_stay_readable_and_are_listed_as_superseded(table, frame):
    snapshot_df = table.read()
    table.replace(frame((MONDAY, "b", 9)), lambda day: day == MONDAY)
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS
    (superseded_dir,) = table.superseded()
    assert superseded_dir.endswith("day=2020-02-24")
    assert not any(superseded_dir in path for path in table.read().inputFiles())


def test_upsert_matches_null_keys_and_leaves_other_partitions_untouched(table, frame):
    table = table.sibling(KEYED)
    upsert(table, frame(*INITIAL_ROWS))
    tuesday_files = table.read(lambda day: day == TUESDAY).inputFiles()
    upsert(table, frame((MONDAY, None, 7), (MONDAY, "new", None)))
    assert collect_sorted_rows(table.read()) == [
        (MONDAY, None, 7),
        INITIAL_ROWS[1],
        (MONDAY, "new", None),
        INITIAL_ROWS[2],
    ]
    assert table.read(lambda day: day == TUESDAY).inputFiles() == tuesday_files


def test_upsert_writes_incrementally_and_compacts_small_writes(spark, tmp_path, frame):
    table = StoredTable(spark, tmp_path, KEYED)
    upsert(table, make_rows(spark, 20_000))
    base_files = set(table.read().inputFiles())
    for n in range(18):
        upsert(table, frame((MONDAY, str(n % 2), -n)))
    assert base_files < set(table.read().inputFiles())
    assert table.most_writes() == 4
    assert collect_sorted_rows(table.read().filter("n < 2"), "name", "n") == [
        ("0", -16),
        ("1", -17),
    ]
    assert table.read().count() == 20_000


def test_compaction_merges_and_splits_files_and_skips_compacted_partitions(
    spark, table
):
    table.append(make_rows(spark, 20_000))
    rows = collect_sorted_rows(table.read())
    tuesday_files = table.read(lambda day: day == TUESDAY).inputFiles()
    for target_bytes in (10**7, 30_000):
        assert (compact(table, target_bytes), compact(table, target_bytes)) == (1, 0)
        (sizes,) = table.file_sizes()[MONDAY,].values()
        assert max(sizes) <= 2 * target_bytes
        assert len(sizes) == 1 or sum(sizes) >= len(sizes) * target_bytes / 2
    assert collect_sorted_rows(reopen_table(table).read()) == rows
    assert reopen_table(table).marks == {"loaded": 1}
    assert table.read(lambda day: day == TUESDAY).inputFiles() == tuesday_files
    assert table.superseded() == []


def test_compaction_keeps_files_from_previous_runs_and_deletes_nothing_on_failure(
    table, frame, monkeypatch
):
    def fail_publish(*_):
        raise OSError("made up for the test")

    table.append(frame(INITIAL_ROWS[0]))
    monkeypatch.setattr(table, "publish", fail_publish)
    with pytest.raises(OSError):
        compact(table)
    snapshot_df = reopen_table(table).read()
    assert compact(reopen_table(table)) == 1
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(reopen_table(table).read())
        == [INITIAL_ROWS[0], *INITIAL_ROWS]
    )


def test_merge_deltas_sums_values_for_null_keys(table, frame):
    merge_deltas(table, frame((MONDAY, None, 7), (MONDAY, "a", None)), ["day", "name"])
    assert collect_sorted_rows(table.read()) == [(MONDAY, None, 8), *INITIAL_ROWS[1:]]


def test_staging_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path("/", df.inputFiles()[0].removeprefix("file:").lstrip("/"))

    retained_file = get_first_input_file(stage(spark.range(3)))
    with staged(spark.range(3)) as staged_df:
        temp_file = get_first_input_file(staged_df)
        assert temp_file.exists()
    assert not temp_file.exists()
    assert retained_file.exists()
    assert retained_file.is_relative_to(
        spark.conf.get("spark.checkpoint.dir", "/").removeprefix("file:")
    )
