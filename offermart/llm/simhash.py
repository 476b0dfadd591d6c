"""Group near-duplicate documents using SimHash and multi-index hashing.

If two fingerprints are within a small Hamming distance, at least one of their segments is within a
much smaller one (Norouzi, Punjani and Fleet, 2012). Each segment is therefore indexed, each key
probes its small Hamming ball, and candidates are verified on all 64 bits. No match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from offermart.llm.arrays import iter_batch_slices, concat_ranges
from offermart.llm.cluster import Materializer, ship_library, workspace
from offermart.llm.documents import DOCUMENT_KEY, annotate, keyed, text_or_empty
from offermart.operators.graphs import connected_components
from offermart.operators.staging import stage

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_COMPARISON_BATCH_SIZE = 1 << 20
_BUCKET_KEY = ["segment", "key"]


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, tile_size: int = 512
) -> DataFrame:
    """Fingerprint every text and transitively group those within Hamming distance `max_distance`.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle is one
    shingle. A text without words, including null, has fingerprint 0 and is matched like any other.

    Args:
        tile_size: Approximate number of fingerprints per tile. Those that share a segment key are
            compared in tiles distributed across the cluster. Does not affect the result.

    Returns:
        `docs` with the signed 64-bit `fingerprint`, `component_id` (the group's minimum `doc_id`,
        or null if it has none) and `is_representative`. The flag is true for one document per
        group, with the minimum id, and for all duplicate rows of that document.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance, tile_size)
    output_columns = ("fingerprint", "component_id", "is_representative")
    return annotate(
        docs, groups, lambda result: {name: result[name] for name in output_columns}
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, tile_size: int = 512
) -> DataFrame:
    """Return exactly one row per `simhash_groups` group, with the columns of `docs`.

    If several rows share the representative's id and text, the one with the smallest hash is kept.
    """
    representatives = _group_near_duplicates(
        docs, shingle_words, max_distance, tile_size
    ).filter("is_representative")
    rows = keyed(docs, row=F.struct("*")).join(
        representatives.select(*DOCUMENT_KEY, "copies"), DOCUMENT_KEY
    )
    duplicate_groups = rows.filter("copies > 1").groupBy(*DOCUMENT_KEY)
    deduplicated = duplicate_groups.agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return rows.filter("copies = 1").select("row.*").union(deduplicated.select("row.*"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the text's shingle hashes."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


@dataclass(frozen=True)
class Segment:
    """A subset of a fingerprint's bit positions and the Hamming radius to probe within it."""

    bits: range
    radius: int

    def ball(self) -> list[int]:
        """Return every XOR mask that flips at most `radius` of the segment's bits."""
        bit_subsets = (
            subset
            for n in range(self.radius + 1)
            for subset in combinations(self.bits, n)
        )
        return [_to_signed_int64(bits) for bits in bit_subsets]

    def cost(self, num_fingerprints: int) -> float:
        """Estimate the number of probes plus random collisions per fingerprint."""
        num_probes = sum(comb(len(self.bits), n) for n in range(self.radius + 1))
        return num_probes * (1 + num_fingerprints / 2 ** len(self.bits))


def plan_segments(max_distance: int, num_fingerprints: int) -> list[Segment]:
    """Choose segments so that any pair within `max_distance` is within some segment's radius.

    Three segments need few probes. Beyond a few tens of millions of fingerprints, two are cheaper,
    because their longer keys produce fewer random collisions.
    """

    def build_segments(num_segments: int) -> list[Segment]:
        radius, remainder = divmod(max_distance, num_segments)
        segments = (
            Segment(range(i, _BITS, num_segments), radius - (i > remainder))
            for i in range(num_segments)
        )
        return [segment for segment in segments if segment.radius >= 0]

    return min(
        build_segments(3),
        build_segments(2),
        key=lambda plan: sum(s.cost(num_fingerprints) for s in plan),
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    tile_size: int,
    materialize: Materializer,
) -> DataFrame:
    """Return edges (`one`, `other`) that connect the distinct `fingerprint`s as all matches would.

    Each task reduces its matches to a spanning forest, so a dense group never emits all its pairs.
    """
    segments = plan_segments(max_distance, fingerprints.count())
    keys = (
        F.col("fingerprint").bitwiseAND(_to_signed_int64(segment.bits))
        for segment in segments
    )
    entries = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*keys)).alias(*_BUCKET_KEY)
    )
    tile_counts = entries.groupBy(*_BUCKET_KEY).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    skewed_buckets = materialize(tile_counts.filter("tiles > 1"))
    num_tiles = F.coalesce("tiles", F.lit(1))
    index = materialize(
        entries.join(skewed_buckets, _BUCKET_KEY, "left")
        .groupBy(
            *_BUCKET_KEY, F.pmod(F.xxhash64("fingerprint"), num_tiles).alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("stored"))
    )

    probe_masks = F.array(
        *(F.lit(np.array(segment.ball(), np.int64)) for segment in segments)
    )
    probes = (
        index.select("*", F.explode(probe_masks[F.col("segment")]).alias("flip"))
        # Matching is symmetric, so probe only from the later tile of each pair.
        .filter("key ^ flip <= key")
        .selectExpr("segment", "key ^ flip AS key", "flip", "tile", "stored AS asking")
        .join(skewed_buckets, _BUCKET_KEY, "left")
        .withColumn(
            "last", F.when(F.col("flip") == 0, F.col("tile")).otherwise(num_tiles - 1)
        )
        .selectExpr(*_BUCKET_KEY, "explode(sequence(0L, last)) AS tile", "asking")
    )
    # Most matches are random collisions of single fingerprints, so filter those out in the join.
    is_match = f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}"
    has_match = f"exists(asking, a -> exists(stored, b -> {is_match}))"
    tile_pairs = probes.join(index, [*_BUCKET_KEY, "tile"]).select("asking", "stored")
    candidates = tile_pairs.filter(
        f"size(asking) * size(stored) > {tile_size} OR {has_match}"
    )
    return candidates.mapInArrow(
        partial(_verify_tile_pairs, max_distance=max_distance), "one long, other long"
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each document's fingerprint, group and input row count (`copies`)."""
    if shingle_words < 1 or tile_size < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words and tile_size must be positive, max_distance not negative"
        )
    ship_library(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    text = text_or_empty().cast("binary")
    doc_id = F.col("doc_id").cast("long")
    with workspace(docs.sparkSession) as materialize:
        rows = keyed(docs, doc_id=doc_id, fingerprint=fingerprint_udf(text))
        distinct_docs = materialize(
            rows.groupBy(*DOCUMENT_KEY, "fingerprint").agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )
        first_doc = F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first")
        fingerprints = materialize(distinct_docs.groupBy("fingerprint").agg(first_doc))
        edges = materialize(
            build_fingerprint_edges(
                fingerprints, max_distance, tile_size, materialize
            ).distinct()
        )
        components = connected_components(edges, []).withColumnRenamed(
            "node", "fingerprint"
        )

        connected = materialize(fingerprints.join(components, "fingerprint"))
        representatives = materialize(
            connected.groupBy("top").agg(F.min("first").alias("first"))
        )
        with_representative = (
            connected.drop("first").join(representatives, "top").drop("top")
        )
        assignments = materialize(
            fingerprints.join(connected, "fingerprint", "left_anti").unionByName(
                with_representative
            )
        )
        return stage(
            distinct_docs.join(assignments, "fingerprint").selectExpr(
                *DOCUMENT_KEY,
                "copies",
                "fingerprint",
                "first.doc_id AS component_id",
                "doc = first.doc AND version = first.version AS is_representative",
            )
        )


def _verify_tile_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's two tiles on all 64 bits and yield spanning forests of the matches."""
    for batch in batches:
        probe_tiles = batch["asking"]
        index_tiles = batch["stored"]
        probe_sizes = probe_tiles.value_lengths().to_numpy()
        index_sizes = index_tiles.value_lengths().to_numpy()
        starts = index_tiles.offsets.to_numpy()[:-1]
        values = index_tiles.values.to_numpy()
        forests = []
        for chunk in iter_batch_slices(
            probe_sizes * index_sizes, _COMPARISON_BATCH_SIZE
        ):
            candidate_counts = np.repeat(index_sizes[chunk], probe_sizes[chunk])
            left = np.repeat(probe_tiles[chunk].flatten().to_numpy(), candidate_counts)
            right = values[
                concat_ranges(
                    np.repeat(starts[chunk], probe_sizes[chunk]), candidate_counts
                )
            ]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            forests.append(
                _build_spanning_forest(np.stack((left[is_match], right[is_match])))
            )
        if forests:
            yield pa.record_batch(
                list(_build_spanning_forest(np.hstack(forests))), ["one", "other"]
            )


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to an edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    return np.stack((nodes, nodes[roots]))[:, nodes != nodes[roots]]


def _to_signed_int64(bits: range | tuple[int, ...]) -> int:
    """Return the 64-bit two's complement integer with the given bits set."""
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)
