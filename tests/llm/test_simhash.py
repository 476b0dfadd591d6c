"""Test fingerprints against a bitwise reference, and multi-index edges against all-pairs search."""

from __future__ import annotations

import random
from itertools import product

import pytest

from offermart.llm.cluster import ship_library, workspace
from offermart.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    plan_segments,
    simhash_groups,
)
from tests.llm import brute_force
from tests.llm.corpora import ODD_TEXTS, collect_by_id, documents, replace_words, prose
from tests.support import collect_sorted_rows


def flip_bits(value, bits):
    unsigned = value % 2**64 ^ sum(1 << bit for bit in bits)
    return unsigned - 2**64 * (unsigned >> 63)


@pytest.mark.parametrize(
    "text",
    [
        *ODD_TEXTS[1:],
        "One TWO\tthree",
        "a tie of two shingles",
        "same " * 70_000,
        prose(1, 300),
    ],
    ids=range(len(ODD_TEXTS) + 3),
)
def test_fingerprint_bits_follow_shingle_majority_vote(text):
    assert fingerprint(text.encode(), 4) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize("fingerprints", [10, 10**10])
@pytest.mark.parametrize("distance", range(8))
def test_segment_plan_covers_all_bit_differences_within_distance(
    distance, fingerprints
):
    segments = plan_segments(distance, fingerprints)
    bits = [bit for segment in segments for bit in segment.bits]
    assert len(bits) == len(set(bits))
    for segment_distances in product(range(distance + 1), repeat=len(segments)):
        if sum(segment_distances) <= distance:
            assert any(
                n <= segment.radius for n, segment in zip(segment_distances, segments)
            )


def test_segment_length_grows_with_fingerprint_count():
    assert [len(plan_segments(4, count)) for count in (10**6, 10**10)] == [3, 2]


@pytest.mark.parametrize(
    ("tile_size", "planned_for"), [(512, 10), (3, 10), (512, 10**10)]
)
def test_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, tile_size, planned_for
):
    segments = plan_segments(4, planned_for)
    monkeypatch.setattr("offermart.llm.simhash.plan_segments", lambda *_: segments)
    rng = random.Random(tile_size)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(150)]
    fingerprints = {
        flip_bits(centre, rng.sample(range(64), n))
        for centre in centres
        for n in (0, 4, 5)
    }
    dense_cluster = {flip_bits(-1, rng.sample(range(52, 64), 3)) for _ in range(300)}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints | dense_cluster], "fingerprint long"
    )
    ship_library(spark)
    with workspace(spark) as materialize:
        edges = {
            frozenset(edge)
            for edge in collect_sorted_rows(
                build_fingerprint_edges(fingerprints_df, 4, tile_size, materialize)
            )
        }

    def is_near_duplicate(left, right):
        return ((left ^ right) % 2**64).bit_count() <= 4

    actual = brute_force.find_connected_components(
        fingerprints | dense_cluster, lambda *pair: frozenset(pair) in edges
    )
    assert actual == brute_force.find_connected_components(
        fingerprints | dense_cluster, is_near_duplicate
    )
    assert len(edges) < 4 * len(actual)


def test_groups_duplicates_near_duplicates_and_empty_texts(spark):
    base = prose("base", 600)
    variants = [
        replace_words(base, *range(0, 9 * num_edits, 9)) for num_edits in range(25)
    ]
    texts = dict(
        enumerate(
            [*map(prose, range(9), [80] * 9), *variants, base.upper(), *ODD_TEXTS], -3
        )
    )
    columns = ("fingerprint", "component_id", "is_representative")
    actual = collect_by_id(simhash_groups(documents(spark, texts)), *columns)
    expected = brute_force.find_simhash_components(texts)
    assert {
        doc_id: (fp % 2**64, component_id)
        for doc_id, (fp, component_id, _) in actual.items()
    } == expected
    assert all(
        is_representative == (doc_id == component_id)
        for doc_id, (_, component_id, is_representative) in actual.items()
    )
    assert any(
        (fp ^ expected[component_id][0]).bit_count() > 4
        for fp, component_id in expected.values()
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, null_id_text = (prose(n, 30) for n in range(3))
    rows = [
        (2, text_a),
        (2, text_a),
        (3, text_a),
        (None, text_a),
        (2, text_b),
        (7, ""),
        (6, None),
    ]
    docs = documents(spark, rows + [(None, null_id_text)] * 2).selectExpr(
        "*", "'mine' AS copies"
    )
    expected = [(None, null_id_text), *sorted([(2, text_a), (2, text_b)]), (6, None)]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (*row, "mine") for row in expected
    ]
