"""Test induced suffix sorting against a naive sort, and byte deduplication against brute force."""

from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from offermart.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from offermart.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import ODD_TEXTS, collect_by_id, documents, prose


def fibonacci_word(steps):
    previous, word = b"b", b"a"
    for _ in range(steps):
        previous, word = word, word + previous
    return word


def assert_sorted_with_prefixes(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == expected
    adjacent_pairs = zip([len(text), *expected], expected)
    expected_lcp = [
        len(commonprefix([text[left:], text[right:]])) for left, right in adjacent_pairs
    ]
    assert compute_permuted_lcp(data, suffixes)[suffixes].tolist() == expected_lcp


@settings(max_examples=400, deadline=None, database=None)
@given(
    some.binary(max_size=60)
    | some.lists(some.sampled_from([0, 1, 255]), max_size=90).map(bytes)
)
def test_suffix_array_and_lcp_match_brute_force(text):
    assert_sorted_with_prefixes(text)


@pytest.mark.parametrize(
    "text",
    [
        b"a" * 700,
        b"ab" * 400,
        bytes(range(256)) * 3,
        bytes(range(255, -1, -1)),
        fibonacci_word(14),
    ],
    ids=["one byte", "period two", "rising", "falling", "deep recursion"],
)
def test_suffix_array_handles_repetitive_and_monotonic_input(text):
    assert_sorted_with_prefixes(text)


def test_suffix_array_handles_substring_ranks_exceeding_16_bits():
    random_bytes = random.Random(1).randbytes(150_000)
    text = random_bytes + random_bytes[:40]
    expected = sorted(range(len(text)), key=lambda start: text[start : start + 50])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def check(spark, texts, window, **options):
    deduped_df = remove_repeated_bytes(documents(spark, texts), window, **options)
    actual = collect_by_id(deduped_df, "removed_spans", "kept_bytes")
    assert actual == brute_force.find_repeated_bytes(texts, window)
    return actual


def test_removes_all_occurrences_only_for_duplicates_of_at_least_200_bytes(spark):
    min_length_text, too_short, split_text = (
        random.Random(n).randbytes(100).hex() for n in range(3)
    )
    passage = prose("passage", 80)
    long_text = prose("long", 160_000)
    texts = [
        f"<{min_length_text}>",
        f"[{min_length_text}]",
        f"<{too_short[1:]}>",
        f"[{too_short[1:]}]",
        split_text,
        f"{prose(1, 40)}{split_text[:100]}",
        f"{split_text[100:]}{prose(2, 40)}",
        # The duplicate span starts and ends inside a multi-byte character.
        f"é{passage}é",
        f"ĩ{passage}è and {passage}",
        "z" * 200,
        "y" * 201,
        "ab " * 3000,
        long_text,
        long_text[-700:-100],
        *ODD_TEXTS,
    ]
    actual = check(spark, dict(enumerate(texts)), 200)
    assert [actual[n][0] for n in (0, 2, 4, 9, 10)] == [
        [(1, 201)],
        [],
        [],
        [],
        [(0, 201)],
    ]


@pytest.mark.parametrize("window", [1, 12])
def test_matches_brute_force_with_small_shards_and_frequent_anchors(spark, window):
    rng = random.Random(window)
    texts = {n: "".join(rng.choices("abé", k=rng.randint(0, 90))) for n in range(60)}
    check(spark, texts | {60: "q", 61: texts[1], 62: texts[1]}, window, shard_bytes=150)


def test_handles_line_below_min_length_shared_by_all_documents(spark):
    line = prose("everywhere", 30)[:150]
    texts = {n: f"{prose(n, 20)} {line} {prose(-n % 50, 20)}" for n in range(60)}
    actual = check(spark, texts, 200, shard_bytes=3000)
    assert sum(bool(spans) for spans, _ in actual.values()) == 20


def test_deduplicates_identical_rows_but_keeps_distinct_texts_with_same_id(spark):
    duplicate_text, same_id_text, null_id_text = (prose(n, 10) for n in range(3))
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, same_id_text),
        (None, null_id_text),
        (None, None),
    ]
    deduped_rows = remove_repeated_bytes(documents(spark, rows), 30).collect()
    assert sorted(bytes(row.kept_bytes).decode() for row in deduped_rows) == sorted(
        [""] * 3 + [same_id_text, null_id_text]
    )
