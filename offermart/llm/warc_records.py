"""Encode WARC 1.1 records as gzip members and read those that start in an archive's byte range."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
# Deflate writes incompressible data verbatim, in stored blocks of up to this many bytes.
_STORED_BLOCK = 65_535
_INFLATE_BYTES = 1 << 13
_FETCH_BYTES = 1 << 22


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an expected record offset are not a valid WARC record."""


class Record(NamedTuple):
    """A record's offsets in the compressed file, headers by lowercase name, and content block."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


def build_message(start_line: str, fields: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP message, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((start_line, *lines)).encode() + _BLANK_LINE + body


def parse_message(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = content.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    pairs = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


def build_gzip_member(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    record = build_message(
        "WARC/1.1", {**fields, "Content-Length": len(block)}, block + _BLANK_LINE
    )
    return zlib.compress(record, level, _GZIP_FRAMING)


class Archive:
    """A reader that can start at any byte offset of a file with one gzip member per record."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._fetched, self._fetched_from = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in `[start, end)`, even if they extend past `end`.

        Reading ranges that partition a file either yields each record exactly once or raises
        `CorruptArchiveError` for at least one range.
        """
        offset = self._first_record(start, end) if start else 0
        if offset is None:
            return
        while offset < min(end, self._size):
            record = self._record(offset)
            yield record
            offset = record.end
        # Validate ahead: the next range would skip its first record as a false positive if
        # corruption followed shortly after it.
        self._follow(offset)

    def _first_record(self, start: int, end: int) -> int | None:
        for chunk_start in range(start, end, _INFLATE_BYTES):
            size = min(_INFLATE_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
            for match in re.finditer(
                re.escape(_GZIP_MAGIC), self._read(chunk_start, size)
            ):
                try:
                    self._follow(chunk_start + match.start())
                except CorruptArchiveError:
                    continue
                return chunk_start + match.start()
        return None

    def _follow(self, start: int) -> None:
        """Validate that records are contiguous from `start` for more than a stored block, or to EOF.

        A payload may be a nested archive whose members look like valid records in the outer file.
        Their sequence breaks at the end of the stored block, while top-level records run to EOF.
        """
        offset = start
        while offset < self._size and offset - start <= _STORED_BLOCK:
            offset = self._record(offset).end

    def _record(self, start: int) -> Record:
        decompressor = zlib.decompressobj(_GZIP_FRAMING)
        content = bytearray()
        offset = start
        try:
            while (
                not decompressor.eof
                and offset < self._size
                and b"WARC/".startswith(content[:5])
            ):
                chunk = self._read(offset, _INFLATE_BYTES)
                content += decompressor.decompress(chunk)
                offset += len(chunk) - len(decompressor.unused_data)
        except zlib.error as error:
            raise CorruptArchiveError(f"{self._name}, byte {start}: {error}") from error
        if decompressor.eof and _VERSION.match(content):
            fields, body = parse_message(bytes(content))
            length = fields.get("content-length", "")
            if length.isdecimal() and body[int(length) :] == _BLANK_LINE:
                return Record(start, offset, fields, body[: int(length)])
        raise CorruptArchiveError(
            f"{self._name}, byte {start}: not a gzip member with one WARC record"
        )

    def _read(self, start: int, size: int) -> bytes:
        end = min(start + size, self._size)
        if start < self._fetched_from or end > self._fetched_from + len(self._fetched):
            fetch_size = min(max(size, _FETCH_BYTES), self._size - start)
            self._fetched, self._fetched_from = (
                self._file.read_at(fetch_size, start),
                start,
            )
        return self._fetched[start - self._fetched_from : end - self._fetched_from]
