"""Tests for WARC round trips, byte-range splits, and payloads that resemble records."""

from __future__ import annotations

import gzip
import hashlib
import random
from base64 import b32encode
from datetime import UTC, datetime
from shutil import copyfile

import pyarrow as pa
import pytest

from offermart.llm.warc import read_warc, write_warc
from offermart.llm.warc_records import Archive, CorruptArchiveError, build_gzip_member
from tests.llm.corpora import prose
from tests.support import collect_sorted_rows

NOON = datetime(2020, 3, 1, 12, tzinfo=UTC)
PAGES_SCHEMA = "page_id long, url string, html string"


def make_gzip_members(blocks, level=6):
    return b"".join(
        build_gzip_member({"WARC-Type": "resource"}, block, level) for block in blocks
    )


def read_blocks(data, *split_offsets):
    bounds = [0, *split_offsets, len(data)]
    return [
        record.block
        for start, end in zip(bounds, bounds[1:])
        for record in Archive(pa.BufferReader(data), "test").records(start, end)
    ]


def test_reads_each_record_once_for_any_split_offset():
    blocks = [
        b"",
        b"\x1f\x8b\x08\x00" * 9,
        gzip.compress(b"no record"),
        b"WARC/1.1\r\n\r\n",
    ]
    data = make_gzip_members(blocks, level=0)
    for split_offset in range(1, len(data)):
        assert read_blocks(data, split_offset) == blocks


def test_archive_nested_in_payload_is_not_parsed_as_records():
    nested_archive = make_gzip_members(
        random.Random(n).randbytes(900) for n in range(200)
    )
    blocks = [b"before", nested_archive, b"between", make_gzip_members([b"last"])]
    data = make_gzip_members(blocks, level=0)
    assert nested_archive[:5000] in data
    assert read_blocks(data, *range(97, len(data), 9973), len(data) - 150) == blocks


@pytest.mark.parametrize("range_bytes", [150, 30_000, 10**6])
@pytest.mark.parametrize("place", [0, 70_000, -1])
def test_corrupt_archive_raises_for_any_split_size(range_bytes, place):
    # Synthetic archive, deliberately corrupted by flipping one byte.
    data = bytearray(
        make_gzip_members(random.Random(n).randbytes(5000) for n in range(30))
    )
    data[place] ^= 0xFF
    with pytest.raises(CorruptArchiveError):
        read_blocks(bytes(data), *range(range_bytes, len(data), range_bytes))


def test_round_trip_stores_duplicate_payloads_as_revisits(spark, tmp_path):
    adversarial_html = "<p>é🔥</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    pages = [
        (-5, "https://a.example/é", adversarial_html),
        (2**63 - 1, "https://b.example/ x\r\nWARC-Type: forged", adversarial_html),
        (None, None, adversarial_html),
        (3, "https://c.example", None),
        (4, "", ""),
        *[(6, "https://d.example", "twice")] * 2,
        (7, "https://e.example", prose("long", 200_000)),
        *((n, f"https://{n}.example", prose(n % 40, 300)) for n in range(100, 200)),
    ]
    archive_dir = str(tmp_path / "web [archive] 100%")
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS first"
    )
    write_warc(pages_df.repartition(2), archive_dir, NOON)
    records = read_warc(spark, archive_dir, range_bytes=5000).toArrow().to_pylist()

    assert len(records) == len(pages)
    pages_by_id = {
        page_id: (url, (html or "").encode()) for page_id, url, html in pages
    }
    responses = {
        row["record_id"]: row for row in records if row["record_type"] == "response"
    }
    for row in records:
        url, payload = pages_by_id[row["page_id"]]
        response = responses[
            dict(row["headers"]).get("warc-refers-to", row["record_id"])
        ]
        assert response["payload"] == payload
        assert row["payload_bytes"] == len(payload)
        assert (
            row["payload_digest"] == b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert row["url"] == (url and url.replace(" ", "%20").replace("\r\n", "%0D%0A"))
    revisits = {
        row["page_id"]: row["refers_to"] for row in records if row["payload"] is None
    }
    duplicate_to_original = {n: 100 + (n - 100) % 40 for n in range(140, 200)}
    assert revisits == {2**63 - 1: -5, None: -5, 4: 3, **duplicate_to_original}


def test_small_duplicates_remain_responses_and_uncommitted_files_are_ignored(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(
        [(n, "u", "four" if n < 2 else "two") for n in range(4)], PAGES_SCHEMA
    )
    archive_dir = tmp_path / "archives"
    write_warc(pages_df, str(archive_dir), NOON, min_revisit_bytes=4)
    archive_path = next(archive_dir.glob("*.warc.gz"))
    assert gzip.decompress(archive_path.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: re"
    )
    copyfile(archive_path, archive_dir / "part-of-a-lost-executor.warc.gz")
    actual = collect_sorted_rows(
        read_warc(spark, str(archive_dir)), "page_id", "refers_to"
    )
    assert actual == [(0, None), (1, 0), (2, None), (3, None)]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(archive_dir), NOON)


def test_reads_third_party_archives(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type:\r\n warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(record) * 2)
    (tmp_path / "notes.txt").write_text("no archive")
    actual = collect_sorted_rows(
        read_warc(spark, str(tmp_path), 40), "record_type", "page_id", "payload"
    )
    assert actual == [("warcinfo", None, b"hi")] * 2
