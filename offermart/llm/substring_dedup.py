"""Deduplicate word sequences across a corpus by doubling the window length level by level.

A window can only repeat if both of its halves do. The first level counts all short windows in the
corpus. Only the text *fragments* in which they repeat are passed to the next level, which counts
windows twice as long, until the full length is reached or no fragments remain.

One row per window would make the shuffle many times larger than the corpus. Instead, fragments are
hash-partitioned into *blocks*, and each block sends its distinct windows in packed messages (see
`parcels`). Even a very frequent window therefore reaches its bucket only once per block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from offermart.llm.arrays import (
    as_bytes,
    from_bytes,
    is_space,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    window_hashes,
    word_bounds,
)
from offermart.llm.cluster import ship_library, workspace
from offermart.llm.documents import (
    DOCUMENT_KEY,
    annotate,
    deduplicate_texts,
    keyed,
    text_or_empty,
)
from offermart.llm.expressions import merge_spans, spans_or_empty
from offermart.llm.parcels import MESSAGE_SCHEMA, ShuffleExchange
from offermart.operators.staging import stage

_FRAGMENTS_SCHEMA = "doc long, version long, start long, text binary"
_SPANS_SCHEMA = "doc long, version long, start long, end long"

# Shorter windows repeat by chance, so counting them would prune few candidates.
_MIN_LEVEL_LENGTH = 4
# Early levels only select candidates, so collisions of their 32-bit fingerprints (`name`) affect
# performance but not correctness.
_SHORT_ENTRY_DTYPE = np.dtype([("name", "<u4")])
_FULL_ENTRY_DTYPE = np.dtype([("name", "<u8"), ("doc", "<i8"), ("start", "<i4")])


def remove_repeated_words(
    docs: DataFrame, window: int = 20, block_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id` and then word index, so duplicate rows are not treated as
    repeats of each other. Words are split on ASCII whitespace and compared without normalization.
    Windows are evaluated on the original input and never span documents. Null and empty texts, and
    those shorter than `window`, are unchanged. Windows are considered equal if they share a bucket
    and an additional 64-bit hash.

    Args:
        block_bytes: Average bytes of text per block. A task needs about 30 times this much memory,
            or 30 times the size of its longest text. Does not affect the result.

    Returns:
        `docs` with the remaining `text` (original whitespace preserved), the input word count
        `n_words`, and `removed_spans`, the maximal removed runs as [`start`, `end`) word indices.
    """
    if window < 1 or block_bytes < 1:
        raise ValueError("window and block_bytes must be positive")
    ship_library(docs.sparkSession)
    text = text_or_empty().cast("binary")
    with workspace(docs.sparkSession) as materialize:
        fragments, total_bytes = deduplicate_texts(
            keyed(docs, start=F.lit(0).cast("long"), text=text)
        )
        for length in level_lengths(window)[:-1]:
            if total_bytes == 0:
                break
            fragments = materialize(
                _find_candidate_fragments(
                    fragments, length, window, total_bytes // block_bytes + 1
                )
            )
            total_bytes = fragments.agg(F.sum(F.length("text"))).first()[0] or 0
        removed_spans = stage(
            merge_spans(
                _find_duplicate_spans(fragments, window, total_bytes // block_bytes + 1)
            )
        )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        spans = spans_or_empty(annotation)
        cleaned = F.arrow_udf(_remove_word_spans, "text binary, n_words long")(
            text, spans
        )
        return {
            "text": F.when(F.col("text").isNotNull(), cleaned["text"].cast("string")),
            "n_words": cleaned["n_words"],
            "removed_spans": spans,
        }

    return annotate(docs, removed_spans, build_output_columns)


def level_lengths(window: int) -> list[int]:
    """Return each level's window length, twice the previous one or one less, e.g. 5, 10, 20."""
    half = (window + 1) // 2
    return [*level_lengths(half), window] if half >= _MIN_LEVEL_LENGTH else [window]


def _find_candidate_fragments(
    fragments: DataFrame, length: int, window: int, num_blocks: int
) -> DataFrame:
    """Find fragments of at least `window` words in which every `length`-word window repeats."""

    def select_candidates(block: _WindowBlock, in_other_block: np.ndarray) -> pa.Table:
        is_repeated = np.repeat(in_other_block | (block.copies > 1), block.copies)
        starts, ends = block.stretches(is_repeated)
        long_enough = ends - starts >= window
        starts = starts[long_enough]
        ends = ends[long_enough]
        return pa.table(block.locate(starts) | {"text": block.texts(starts, ends)})

    return _shuffle_windows(
        fragments,
        length,
        num_blocks,
        _SHORT_ENTRY_DTYPE,
        select_candidates,
        _FRAGMENTS_SCHEMA,
    )


def _find_duplicate_spans(
    fragments: DataFrame, window: int, num_blocks: int
) -> DataFrame:
    """Find the spans covered by full-length windows that have an earlier occurrence."""

    def select_duplicates(
        block: _WindowBlock, earlier_in_other_block: np.ndarray
    ) -> pa.Table:
        is_local_duplicate = _is_after_first_occurrence(
            *block.places(), block.firsts, block.copies
        )
        starts, ends = block.stretches(
            is_local_duplicate | np.repeat(earlier_in_other_block, block.copies)
        )
        spans = block.locate(starts)
        return pa.table(spans | {"end": spans["start"] + ends - starts})

    return _shuffle_windows(
        fragments,
        window,
        num_blocks,
        _FULL_ENTRY_DTYPE,
        select_duplicates,
        _SPANS_SCHEMA,
    )


def _shuffle_windows(
    fragments: DataFrame,
    length: int,
    num_blocks: int,
    entry_dtype: np.dtype,
    finalize_block: Callable[[_WindowBlock, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle windows to buckets, then call `finalize_block` with each block's duplicate flags."""
    exchange = ShuffleExchange(num_blocks, entry_dtype)

    def send(rows: pa.Table) -> pa.Table:
        block = _WindowBlock(rows, length)
        return exchange.pack(
            rows["block"][0].as_py(), block.routes, block.entries(entry_dtype)
        )

    def receive(rows: pa.Table, replies: pa.Table) -> pa.Table:
        block = _WindowBlock(rows, length)
        return finalize_block(block, exchange.unpack(block.routes, replies))

    block_id = F.pmod(F.xxhash64(*DOCUMENT_KEY, "start"), F.lit(num_blocks))
    by_block = fragments.withColumn("block", block_id).groupBy("block")
    replies = exchange.deliver(
        by_block.applyInArrow(send, MESSAGE_SCHEMA), _flag_cross_block_duplicates
    )
    return by_block.cogroup(replies.groupBy("block")).applyInArrow(receive, schema)


def _flag_cross_block_duplicates(entries: np.ndarray) -> np.ndarray:
    """Flag windows that also occur in another block (at an earlier position, for full entries)."""
    order = np.argsort(entries["name"])
    group_offsets, group_sizes = find_runs(entries["name"][order])
    flags = np.empty(len(entries), bool)
    if entries.dtype == _FULL_ENTRY_DTYPE:
        flags[order] = _is_after_first_occurrence(
            entries["doc"][order], entries["start"][order], group_offsets, group_sizes
        )
    else:
        flags[order] = np.repeat(group_sizes > 1, group_sizes)
    return flags


class _WindowBlock:
    """The word windows of a block of fragments, sorted by hash. Independent of input row order.

    Attributes:
        firsts: Start index of each distinct window's group in the sorted windows.
        copies: Occurrence count of each distinct window within the block.
        routes: Partitioning hash of each distinct window.
    """

    def __init__(self, fragments: pa.Table, length: int):
        self._fragments, self._length = fragments, length
        self._data, offsets = as_bytes(fragments["text"])
        self._word_starts, self._word_ends = word_bounds(self._data, offsets)
        self._first_words = np.searchsorted(self._word_starts, offsets)
        word_counts = np.diff(self._first_words)
        self._owners = np.repeat(
            np.arange(len(word_counts), dtype=np.int32), word_counts
        )

        partition_hashes, fingerprints = (
            window_hashes(lane, length) for lane in self._word_hashes()
        )
        windows = concat_ranges(
            self._first_words[:-1], np.maximum(word_counts - length + 1, 0)
        )
        self._windows = windows[np.argsort(partition_hashes[windows])]
        partition_hashes = partition_hashes[self._windows]
        self.firsts, self.copies = find_runs(partition_hashes)
        self.routes, self._names = (
            partition_hashes[self.firsts],
            fingerprints[self._windows[self.firsts]],
        )

    def entries(self, entry_dtype: np.dtype) -> np.ndarray:
        """Build one shuffle entry per distinct window."""
        entries = np.empty(len(self.firsts), entry_dtype)
        entries["name"] = self._names
        if entry_dtype == _FULL_ENTRY_DTYPE:
            entries["doc"], entries["start"] = _first(
                *self.places(), self.firsts, self.copies
            )
        return entries

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document ID and starting word index of each sorted window."""
        locations = self.locate(self._windows)
        return locations["doc"], locations["start"]

    def locate(self, word_indices: np.ndarray) -> dict[str, np.ndarray]:
        """Map block-level `word_indices` to document keys and in-document indices (`start`)."""
        fragment_indices = self._owners[word_indices]
        locations = {
            name: self._fragments[name].to_numpy()[fragment_indices]
            for name in (*DOCUMENT_KEY, "start")
        }
        locations["start"] += word_indices - self._first_words[fragment_indices]
        return locations

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the [start, end) word indices of each run of windows selected by `mask`."""
        windows = np.sort(self._windows[mask])
        run_starts, run_lengths = find_runs(
            windows - np.arange(len(windows)), self._owners[windows]
        )
        return windows[run_starts], windows[run_starts] + run_lengths + self._length - 1

    def texts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        bounds = zip(
            self._word_starts[starts].tolist(), self._word_ends[ends - 1].tolist()
        )
        return pa.array(
            [self._data[start:end].tobytes() for start, end in bounds], pa.binary()
        )

    def _word_hashes(self) -> list[np.ndarray]:
        """Return two independent hashes per word, for partitioning and fingerprinting windows."""
        sizes = self._word_ends - self._word_starts
        words = from_bytes(
            self._data[~is_space(self._data)], sizes_to_offsets(sizes)
        ).dictionary_encode()
        digests = b"".join(
            map(xxh3_128_digest, words.dictionary.to_numpy(zero_copy_only=False))
        )
        lanes = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        return [lane.take(words.indices.to_numpy()) for lane in lanes]


def _first(
    docs: np.ndarray,
    starts: np.ndarray,
    group_offsets: np.ndarray,
    group_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest (document, word index) position in each contiguous group."""
    first_docs = np.minimum.reduceat(docs, group_offsets)
    starts = np.where(
        docs == np.repeat(first_docs, group_sizes), starts, np.iinfo(np.int32).max
    )
    return first_docs, np.minimum.reduceat(starts, group_offsets)


def _is_after_first_occurrence(
    docs: np.ndarray,
    starts: np.ndarray,
    group_offsets: np.ndarray,
    group_sizes: np.ndarray,
) -> np.ndarray:
    first_docs, first_starts = _first(docs, starts, group_offsets, group_sizes)
    return (docs != np.repeat(first_docs, group_sizes)) | (
        starts != np.repeat(first_starts, group_sizes)
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove word spans and their trailing whitespace; return the texts and input word counts."""
    cleaned_texts, word_counts = [], []
    for text, removed_spans in zip(texts.to_pylist(), spans.to_pylist()):
        starts, _ = word_bounds(np.frombuffer(text, np.uint8), np.array([0]))
        word_counts.append(len(starts))
        word_indices = [
            index for span in removed_spans for index in (span["start"], span["end"])
        ]
        offsets = [0, *np.append(starts, len(text))[word_indices].tolist(), len(text)]
        cleaned_texts.append(
            b"".join(
                text[start:end] for start, end in zip(offsets[0::2], offsets[1::2])
            )
        )
    columns = [pa.array(cleaned_texts, pa.binary()), pa.array(word_counts, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["text", "n_words"])
