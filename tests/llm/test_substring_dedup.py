"""Test substring deduplication by window doubling against a brute-force set of all windows."""

from __future__ import annotations

import random

import pytest

from offermart.llm.substring_dedup import level_lengths, remove_repeated_words
from tests.llm import brute_force
from tests.llm.corpora import ODD_TEXTS, collect_by_id, documents, prose
from tests.support import collect_sorted_rows


def check(spark, texts, window, **options):
    deduped_df = remove_repeated_words(documents(spark, texts), window, **options)
    results = collect_by_id(deduped_df, "removed_spans", "text", "n_words")
    actual = {
        doc_id: (spans, brute_force.words(text))
        for doc_id, (spans, text, _) in results.items()
    }
    assert actual == brute_force.repeated_words(texts, window)
    for doc_id, (spans, text, num_words) in results.items():
        assert num_words == len(brute_force.words(texts[doc_id]))
        assert spans or text == texts[doc_id]
    return results


def test_window_length_doubles_at_each_level():
    assert level_lengths(20) == [5, 10, 20]
    assert level_lengths(50) == [4, 7, 13, 25, 50]
    assert level_lengths(1) == [1]


def test_removes_only_later_duplicates_of_at_least_twenty_words(spark):
    twenty_words = prose(1, 20)
    nineteen_words = prose(2, 19)
    long_text = prose("long", 200_000)
    words = prose(3, 20).split()
    texts = [
        f"first {twenty_words}",
        "keep\tthis\n" + twenty_words.replace(" ", " \r\n") + "\n\nand  this",
        twenty_words.upper(),
        f"a {nineteen_words} b",
        f"c {nineteen_words} d",
        # All shorter windows of the third text below repeat, so it reaches the last level but is kept.
        " ".join(["e", *words[:19]]),
        " ".join([*words[1:], "f"]),
        " ".join(words),
        "echo " * 21,
        "once " * 20,
        long_text,
        long_text[-900:],
        *ODD_TEXTS,
    ]
    actual = check(spark, dict(enumerate(texts, -1)), 20)
    assert actual[0][:2] == ([(2, 22)], "keep\tthis\nand  this")
    assert [actual[n][0] for n in (-1, 1, 3, 6, 7, 8)] == [
        [],
        [],
        [],
        [],
        [(1, 21)],
        [],
    ]


@pytest.mark.parametrize(
    ("window", "direct_blocks"), [(1, 100), (9, 100), (15, 100), (9, 2)]
)
def test_matches_brute_force_with_many_blocks_relays_and_frequent_windows(
    spark, monkeypatch, window, direct_blocks
):
    monkeypatch.setattr("offermart.llm.parcels._MOST_DIRECT_BLOCKS", direct_blocks)
    rng = random.Random(window)
    texts = {
        n * 7 % 81: " ".join(rng.choices("ab", k=rng.randint(0, 60))) for n in range(80)
    }
    check(spark, texts, window, block_bytes=300)


def test_corpus_without_duplicates_stops_after_first_level(spark):
    check(spark, {n: prose(n, 50) for n in range(5)}, 20)


def test_identical_rows_tie_for_first_occurrence_and_null_ids_sort_last(spark):
    text = prose(1, 8)
    rows = [(5, text), (5, text), (5, f"later {text}"), (None, text), (None, None)]
    deduped_df = remove_repeated_words(documents(spark, rows), 8)
    expected = [
        (None, None),
        (None, ""),
        *sorted([(5, text), (5, text), (5, "later ")]),
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == expected
