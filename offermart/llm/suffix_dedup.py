"""Removal of every long byte string that occurs twice, found with sharded suffix arrays.

Shards of whole documents would miss repeats between shards. So texts are cut by content: the
*anchor* of a window is the short string in it with the least hash, and a *segment* is a stretch of
windows with the same anchor. Equal windows have equal anchors, so sharding segments by anchor
brings all copies of a window into one suffix array, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from offermart.llm.arrays import (
    as_bytes,
    iter_batch_slices,
    concat_ranges,
    find_runs,
    window_hashes,
)
from offermart.llm.cluster import Materializer, ship_library, workspace
from offermart.llm.documents import (
    DOCUMENT_KEY,
    annotate,
    deduplicate_texts,
    keyed,
    text_or_empty,
)
from offermart.llm.expressions import let, merge_spans, spans_or_empty
from offermart.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from offermart.operators.staging import stage, staged

_SEGMENT_KEY = ["anchor", "digest"]
_SEGMENTS_SCHEMA = "doc long, version long, start long, size long, anchor long, digest long, anchors long"
_SPANS_SCHEMA = "anchor long, digest long, start long, end long"

_INITIAL_ANCHOR_BYTES = 32
_ANCHOR_GROWTH = 4
_BATCH_BYTES = 1 << 20
_WINDOWS_IN_CACHE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_bytes(
    docs: DataFrame, window: int = 200, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every sequence of `window` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. Occurrences may overlap or be in the same
    text, but never cross text boundaries. Duplicate rows count as separate occurrences. Nothing is
    removed from texts that are null, empty or shorter than `window`.

    Args:
        shard_bytes: Average input size of each suffix array. A task needs about 100 times this
            much memory. Does not affect the result.

    Returns:
        `docs` with `removed_spans`, the merged [`start`, `end`) byte ranges that were removed, and
        `kept_bytes`, which is binary because a span may start inside a multibyte character.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be positive")
    ship_library(docs.sparkSession)
    text = text_or_empty().cast("binary")
    with workspace(docs.sparkSession) as materialize:
        anchor_bytes = min(_INITIAL_ANCHOR_BYTES, (window + 1) // 2)
        spans = _find_repeated_spans(
            keyed(docs, text=text), window, anchor_bytes, shard_bytes, materialize
        )
        removed_spans = stage(merge_spans(spans))

    def build_output_columns(doc_spans: Column) -> dict[str, Column]:
        spans = spans_or_empty(doc_spans)
        return {
            "removed_spans": spans,
            "kept_bytes": let(text, lambda data: _remove_spans(data, spans)),
        }

    return annotate(docs, removed_spans, build_output_columns)


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_bytes: int,
    shard_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Return [`start`, `end`) spans that together cover each document's repeated windows."""
    split_segments = partial(
        _split_into_segments, window=window, anchor_bytes=anchor_bytes
    )
    with staged(texts.mapInArrow(split_segments, _SEGMENTS_SCHEMA)) as segments:
        anchor_counts = segments.groupBy("anchor").agg(
            F.sum("anchors").alias("anchors")
        )
        repeated_anchors = materialize(
            anchor_counts.filter("anchors > 1").select("anchor")
        )
        candidates = materialize(
            segments.drop("anchors").join(repeated_anchors, "anchor", "left_semi")
        )

    distinct_segments = materialize(_fetch_distinct_segments(candidates, texts))
    spans = materialize(
        _search_shards(
            distinct_segments, window, anchor_bytes, shard_bytes, materialize
        )
    )
    joined = candidates.withColumnRenamed("start", "origin").join(spans, _SEGMENT_KEY)
    return joined.selectExpr(
        *DOCUMENT_KEY, "origin + start AS start", "origin + end AS end"
    )


def _fetch_distinct_segments(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment's `text`, read from one occurrence, and its count (`copies`)."""
    segments_by_doc = (
        candidates.groupBy(*_SEGMENT_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*DOCUMENT_KEY, "start", "size")).alias("at"),
        )
        .select(*_SEGMENT_KEY, "copies", "at.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_list(F.struct(*_SEGMENT_KEY, "copies", "start", "size")).alias(
                "segments"
            )
        )
    )
    joined = (
        deduplicate_texts(texts)[0]
        .join(segments_by_doc, DOCUMENT_KEY)
        .select("text", F.inline("segments"))
    )
    return joined.selectExpr(
        *_SEGMENT_KEY, "copies", "substring(text, start + 1, size) AS text"
    )


def _search_shards(
    segments: DataFrame,
    window: int,
    anchor_bytes: int,
    shard_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Shard distinct segments by anchor and find their repeated spans.

    Segments of skewed anchors, which exceed one shard, are processed recursively as a separate
    corpus with longer anchors. Recursion stops once an anchor spans a whole window, at which point
    it has few segments.
    """
    anchor_loads = materialize(
        segments.groupBy("anchor").agg(F.sum(F.length("text")).alias("load"))
    )
    total_load, max_load = anchor_loads.agg(F.sum("load"), F.max("load")).first()
    shard_id = F.pmod(F.xxhash64("anchor"), F.lit((total_load or 0) // shard_bytes + 1))

    def search(df: DataFrame) -> DataFrame:
        shards = df.withColumn("shard", shard_id).groupBy("shard")
        return shards.applyInArrow(
            lambda table: _search_shard(table, window), _SPANS_SCHEMA
        )

    if (max_load or 0) <= shard_bytes or anchor_bytes == window:
        return search(segments)
    skewed_anchors = materialize(
        anchor_loads.filter(F.col("load") > shard_bytes).select("anchor")
    )
    skewed_segments = segments.join(skewed_anchors, "anchor", "left_semi")
    next_anchor_bytes = min(window, _ANCHOR_GROWTH * anchor_bytes)
    skewed_texts = skewed_segments.selectExpr(
        "anchor AS doc", "digest AS version", "text"
    )
    skewed_spans = _find_repeated_spans(
        skewed_texts, window, next_anchor_bytes, shard_bytes, materialize
    )
    duplicate_spans = skewed_segments.filter("copies > 1").selectExpr(
        *_SEGMENT_KEY, "0 AS start", "length(text) AS end"
    )
    return (
        search(segments.join(skewed_anchors, "anchor", "left_anti"))
        .union(skewed_spans)
        .union(duplicate_spans)
    )


def _search_shard(segments: pa.Table, window: int) -> pa.Table:
    """Build a suffix array for one shard and return the spans of its repeated windows."""
    data, offsets = as_bytes(segments["text"])
    window_counts = np.diff(offsets) - window + 1
    # Separate segments with 0xFF (invalid in UTF-8) so runs of one byte stay short and sort quickly.
    data = np.insert(data, offsets[1:], 0xFF)
    segment_starts = offsets[:-1] + np.arange(len(window_counts))
    positions = concat_ranges(segment_starts, window_counts)
    copies = np.zeros(len(data), np.uint8)
    copies[positions] = np.repeat(
        np.minimum(segments["copies"].to_numpy(), 2), window_counts
    )

    suffixes = build_suffix_array(data)
    group_ids = np.cumsum((compute_permuted_lcp(data, suffixes) < window)[suffixes])
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffixes] = (np.bincount(group_ids, copies[suffixes]) > 1)[group_ids]

    positions = positions[is_repeated[positions]]
    run_starts, run_lengths = find_runs(positions - np.arange(len(positions)))
    segment_indices = (
        np.searchsorted(segment_starts, positions[run_starts], "right") - 1
    )
    starts = positions[run_starts] - segment_starts[segment_indices]
    keys = {name: segments[name].take(segment_indices) for name in _SEGMENT_KEY}
    return pa.table(keys | {"start": starts, "end": starts + run_lengths + window - 1})


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(
            np.diff(as_bytes(batch["text"])[1]), _BATCH_BYTES
        ):
            data, offsets = as_bytes(batch["text"][batch_slice])
            if np.diff(offsets).max() >= window:
                text_indices, columns = _compute_segments(
                    data, offsets, window, anchor_bytes
                )
                keys = {
                    name: batch[name][batch_slice].take(text_indices)
                    for name in DOCUMENT_KEY
                }
                yield pa.record_batch(keys | columns)


def _compute_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each segment's text index and columns. `anchors` counts its anchor's occurrences."""
    change_points, hashes = _find_anchor_changes(data, window, anchor_bytes)
    starts = np.union1d(change_points, offsets[offsets < len(data)])
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_indices + 1] - window + 1
    )
    in_bounds = starts < stops
    starts, stops, text_indices = (
        starts[in_bounds],
        stops[in_bounds],
        text_indices[in_bounds],
    )
    anchors = hashes[np.searchsorted(change_points, starts, "right") - 1]

    # In periodic text the anchor advances to its own next occurrence. Merge those runs, up to one
    # window in length, to produce a few repeating segments instead of one per period.
    run_starts, run_lengths = find_runs(text_indices, anchors)
    buckets = (starts - np.repeat(starts[run_starts], run_lengths)) // window
    run_starts, run_lengths = find_runs(text_indices, anchors, buckets)
    starts, ends, text_indices = (
        starts[run_starts],
        stops[run_starts + run_lengths - 1] + window - 1,
        text_indices[run_starts],
    )

    view = memoryview(data)
    digests = [
        xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return text_indices, {
        "start": starts - offsets[text_indices],
        "size": ends - starts,
        "anchor": anchors[run_starts].view(np.int64),
        "digest": np.array(digests, np.uint64).view(np.int64),
        "anchors": run_lengths,
    }


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new anchors' hashes."""
    unit_bytes = 8 if anchor_bytes > 8 else 1
    num_candidates = window - anchor_bytes + 1
    change_points = []
    anchors = []
    previous_min = None
    for start in range(0, len(data) - window + 1, _WINDOWS_IN_CACHE):
        chunk = data[start : start + _WINDOWS_IN_CACHE + window - 1]
        units = np.ndarray(
            len(chunk) - unit_bytes + 1, f"<u{unit_bytes}", chunk, strides=(1,)
        )
        hashes = window_hashes(units.astype(np.uint64), anchor_bytes, unit_bytes)
        # Pack the position into the low bits so the sliding minimum also gives the argmin.
        minima = hashes & ~_POSITION_MASK | np.arange(
            start, start + len(hashes), dtype=np.uint64
        )
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts = find_runs(minima)[0][int(minima[0] == previous_min) :]
        change_points.append(start + run_starts)
        anchors.append(
            hashes[(minima[run_starts] & _POSITION_MASK).astype(np.int64) - start]
        )
        previous_min = minima[-1]
    return np.concatenate(change_points), np.concatenate(anchors)


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], F.length(data).cast("bigint"))
    # array_join only accepts strings. Casting between binary and string preserves the bytes.
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")
