"""Write pages to WARC archives, deduplicated as revisit records, and read archives by byte range.

Tasks open the files through Arrow, so the folder must be accessible to Arrow from every
executor: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from offermart import files
from offermart.llm.cluster import ship_library, workspace
from offermart.llm.documents import id_or_sentinel, text_or_empty
from offermart.llm.warc_records import (
    Archive,
    Record,
    build_gzip_member,
    build_message,
    parse_message,
)

_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "position": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)
_ARCHIVE_LIST_SCHEMA = "path string, length long"
_MANIFEST = "manifest"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:invalid#unknown"
_MIN_RANGE_BYTES = 1 << 20
_MAX_RANGE_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compression_level: int = 4,
) -> None:
    """Write each row's `page_id`, `url` and `html` as a WARC record to archives in a new `folder`.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the lowest id is written as a response and
    the others as revisits that refer to it. Null ids sort last, and rows tied for the lowest id are
    all responses. Spaces and control characters in URLs are percent-encoded, and a null URL
    round-trips as null.

    Each task attempt writes its own file, and Spark commits a manifest listing the files from
    successful attempts, so orphaned files from a lost executor are never read.
    """
    spark = pages.sparkSession
    fs, hadoop_path = files.resolve(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    ship_library(spark)
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    write_partition = partial(
        _write_archive,
        folder=fs.makeQualified(hadoop_path).toString(),
        date=captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        level=compression_level,
    )
    canonical_page = F.min(
        F.struct(id_or_sentinel("page_id").alias("rank"), "page_id", "url")
    ).alias("first")
    with workspace(spark) as materialize:
        by_hash = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
            "content"
        )
        duplicates = materialize(
            by_hash.agg(canonical_page, F.count("*").alias("pages")).where("pages > 1")
        )
        records = hashed_pages.join(duplicates, "content", "left").drop(
            "content", "pages"
        )
        records.mapInArrow(write_partition, _ARCHIVE_LIST_SCHEMA).write.json(
            f"{folder}/{_MANIFEST}"
        )


def read_warc(
    spark: SparkSession, folder: str, range_bytes: int | None = None
) -> DataFrame:
    """Read one row per record from the archives in the manifest, or from *.warc.gz if it is absent.

    Files are split into byte ranges so that a large file can be read in parallel without an index.
    Each task scans for the gzip magic bytes, validates the record boundary, and reads the records
    that start in its range. Corrupt data fails the job rather than silently dropping records. The
    result is empty if there are no archives.

    Args:
        range_bytes: The size of each range. Defaults to a size that uses all cores, up to 128 MB.

    Returns:
        The `archive` and `position`, `record_type`, `record_id`, `page_id`, `url`, the `payload`
        without its HTTP header, `payload_bytes`, `payload_digest` (Base32 SHA-1) and all WARC
        `headers`. A revisit has a null payload, the size and digest of the original payload, and
        the original page's id in `refers_to`. Page ids are null in archives written by other tools.
    """
    ship_library(spark)
    archives = _list_archives(spark, folder).where("length > 0")
    total_bytes = archives.agg(F.sum("length")).first()[0] or 0
    if range_bytes is None:
        bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
        range_bytes = min(max(bytes_per_core, _MIN_RANGE_BYTES), _MAX_RANGE_BYTES)
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    )
    ranges = archives.withColumn("start", start_offsets).withColumn(
        "end", F.least(F.col("start") + range_bytes, "length")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // max(range_bytes, _MIN_RANGE_BYTES),
    )
    return ranges.repartition(num_partitions).mapInArrow(
        _read_ranges, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    fs, hadoop_path = files.resolve(spark, folder)
    if files.exists(spark, f"{folder}/{_MANIFEST}"):
        manifest = spark.read.schema(_ARCHIVE_LIST_SCHEMA).json(
            files.escape_glob(f"{folder}/{_MANIFEST}")
        )
        prefix = F.lit(f"{fs.makeQualified(hadoop_path).toString()}/")
        return manifest.withColumn("path", F.concat(prefix, "path"))
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    return reader.load(files.escape_glob(folder)).select("path", "length")


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    filename = f"part-{uuid4().hex}.warc.gz"
    fs, path = _resolve_path(f"{folder}/{filename}")
    with fs.open_output_stream(
        path, compression=None, buffer_size=_BATCH_BYTES
    ) as output:
        for page in chain([first_page], pages):
            output.write(build_gzip_member(*_page_to_record(page, date), level))
        length = output.tell()
    yield pa.record_batch({"path": [filename], "length": [length]})


def _page_to_record(page: dict, date: str) -> tuple[dict[str, object], bytes]:
    payload = page["payload"]
    canonical_page = page["first"]
    digest = _payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if canonical_page is not None and canonical_page["page_id"] != page["page_id"]:
        payload = b""
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(canonical_page, digest, date),
            "WARC-Refers-To-Target-URI": _to_target_uri(canonical_page["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": canonical_page["page_id"],
        }
    return fields, build_message("HTTP/1.1 200 OK", http_headers, payload)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = _resolve_path(byte_range["path"])
        with fs.open_input_file(path) as file:
            for record in Archive(file, byte_range["path"]).records(
                byte_range["start"], byte_range["end"]
            ):
                rows.append(_record_to_row(record, byte_range["path"]))
                buffered_bytes += len(record.block) + record.end - record.start
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _record_to_row(record: Record, archive_path: str) -> dict[str, object]:
    fields = record.fields
    http_headers = {}
    payload = record.block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_headers, payload = parse_message(payload)
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_long(http_headers.get("content-length"))
        algorithm, _, declared_digest = (
            fields.get("warc-payload-digest", "").upper().partition(":")
        )
        digest = declared_digest if algorithm == "SHA1" else None
    else:
        size = len(payload)
        digest = _payload_digest(payload)
    url = fields.get("warc-target-uri")
    return {
        "archive": archive_path,
        "position": record.start,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "page_id": _parse_long(fields.get("page-id")),
        "url": None if url == _NO_URL else url,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_long(fields.get("refers-to-page-id")),
        "headers": list(fields.items()),
    }


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path, which is an unescaped URI, to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic id so that a revisit can reference a record written by another task."""
    capture_key = f"{_to_target_uri(page['url'])} {date} {page['page_id']} {digest}"
    return f"<{uuid5(NAMESPACE_URL, capture_key).urn}>"


def _to_target_uri(url: str | None) -> str:
    return (
        _NO_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )


def _payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _parse_long(value: str | None) -> int | None:
    is_integer = value is not None and re.fullmatch(r"-?[0-9]{1,19}", value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None
