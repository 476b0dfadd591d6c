"""Tokenize documents into pieces of token ids for packing into training sequences."""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offermart.llm.arrays import (
    as_bytes,
    from_bytes,
    is_space,
    sizes_to_offsets,
    iter_batch_slices,
    concat_ranges,
)
from offermart.llm.cluster import ship_library
from offermart.llm.documents import text_or_empty

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long"
)
_BATCH_BYTES = 4 << 20
_MAX_CACHED_CHUNKS = 750_000
_CHUNKS_PER_CALL = 512
# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_MARKERS = [0x80, 0x81, 0x9A, 0xC2]
_COMMA, _FULL_STOP = b",."


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into pieces of at most `max_tokens`.

    Only a document's first piece can be shorter than `max_tokens`. A null or empty text produces
    one piece containing only `end_id`, and duplicate rows produce duplicate pieces. Invalid UTF-8
    bytes are encoded as replacement characters.

    Args:
        tokenizer_file: Local path to a `tokenizers` JSON file, which is broadcast to executors.

    Returns:
        One row per piece with `doc_id`, `piece` (its index), `start` (its token offset in the
        document), `length`, `ids` and `ids_crc32` (checksum of the ids as little-endian uint32).
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    ship_library(docs.sparkSession)
    definition_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition_bc.value)
        for batch in batches:
            for batch_slice in iter_batch_slices(
                np.diff(as_bytes(batch["text"])[1]), _BATCH_BYTES
            ):
                ids, offsets = encoder.encode(batch["text"][batch_slice])
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][batch_slice],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    text = F.make_valid_utf8(text_or_empty()).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )


class Encoder:
    """A tokenizer wrapper that caches word encodings when doing so cannot change the token ids.

    The byte-level pre-tokenizer always splits before whitespace that follows non-whitespace, and
    before punctuation that follows a letter. Texts can be split at those boundaries into chunks,
    most of which repeat and only need to be encoded once.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _is_plain_byte_level(json.loads(definition))
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each text's start offset plus the end offset."""
        if not self._may_cut:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        data, offsets = as_bytes(texts)
        split_offsets = _find_split_offsets(data, offsets)
        chunks = from_bytes(data, split_offsets).dictionary_encode()
        distinct_chunks = chunks.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        packed, byte_offsets = as_bytes(
            self._packed_ids(distinct_chunks).take(chunks.indices)
        )
        return (
            packed.view(np.int32),
            byte_offsets[np.searchsorted(split_offsets, offsets)] // 4,
        )

    def _packed_ids(self, chunks: np.ndarray) -> pa.Array:
        packed = list(map(self._known.get, chunks))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for batch_start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            indices = cache_misses[batch_start : batch_start + _CHUNKS_PER_CALL]
            words = chunks[indices].tolist()
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = array("i", encoding.ids).tobytes()
            byte_offsets = (
                4 * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            ).tolist()
            for index, start, end in zip(indices, byte_offsets, byte_offsets[1:]):
                packed[index] = ids[start:end]
            # Frequent words appear early, so a full cache needs no eviction.
            if len(self._known) < _MAX_CACHED_CHUNKS:
                cacheable = (
                    (word, packed[i])
                    for word, i in zip(words, indices)
                    if len(word) <= 24
                )
                self._known.update(cacheable)
        return pa.array(packed, pa.large_binary())


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return a cached encoder shared by all tasks in a worker process."""
    return Encoder(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s,.]", token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


def _find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets where the pre-tokenizer is guaranteed to split."""
    is_whitespace = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _MULTIBYTE_SPACE_MARKERS
    )
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == _COMMA) | (data[1:] == _FULL_STOP)
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
    )
    starts = np.maximum(ends - max_tokens, 0)
    offsets = sizes_to_offsets(ends - starts)
    ids_uint32 = ids.astype("<u4")
    bounds = offsets.tolist()
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
            "ids_crc32": [
                zlib.crc32(ids_uint32[start:end])
                for start, end in zip(bounds, bounds[1:])
            ],
        }
    )
