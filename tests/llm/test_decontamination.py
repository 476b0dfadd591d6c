"""Test the containment search against a brute-force comparison of all document-item pairs."""

from __future__ import annotations

import random

import pytest

from offermart.llm.decontamination import find_test_items, flag_contamination
from tests.llm import brute_force
from tests.llm.corpora import ODD_TEXTS, documents, replace_words, prose
from tests.support import collect_sorted_rows


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def check(spark, texts, items):
    texts = dict(enumerate(texts))
    items = dict(enumerate(items))
    actual = collect_sorted_rows(
        find_test_items(documents(spark, texts), benchmark(spark, items))
    )
    expected = brute_force.find_containments(texts, items)
    assert actual == sorted(
        (*pair, containment) for pair, containment in expected.items()
    )
    return expected


def test_finds_items_regardless_of_formatting_and_at_end_of_long_text(spark):
    item = prose("item", 40)
    words = prose("limit", 14).split()
    texts = [
        f"{prose('long', 100_000)} {item}",
        item.upper().replace(" ", ",\n  "),
        replace_words(item, 20),
        replace_words(item, 10, 30),
        " ".join(words[:12]),
        " ".join(words[:11]),
        "So: two words!",
        "words two",
        *ODD_TEXTS,
    ]
    matches = check(spark, texts, [item, " ".join(words), "Two words", None, "", "?!"])
    assert matches == {(0, 0): 1, (1, 0): 1, (2, 0): 31 / 36, (4, 1): 0.8, (6, 2): 1}


@pytest.mark.usefixtures("as_if_large")
def test_finds_items_regardless_of_which_shingles_are_missing(spark):
    rng = random.Random(1)
    template = prose("template", 12)
    sizes = [5, 6, 9, 12, 13, 20, 21, 36, 37, 68, 69, 300]
    items = [prose(size, size) for size in sizes] + [
        f"{template} {prose(-n, 25)}" for n in range(20)
    ]
    texts = [template]
    for item in items * 5:
        shingles = brute_force.sliding_windows(item.split(), 5)
        sampled_shingles = rng.sample(
            shingles, -(-4 * len(shingles) // 5) - rng.randint(0, 1)
        )
        texts.append(" gap ".join(map(" ".join, sampled_shingles)))
    assert 50 < len(check(spark, texts, items)) < 110


def test_flags_each_row_with_best_matching_item(spark):
    item_a, item_b = prose(1, 40), prose(2, 40)
    combined_text = f"{replace_words(item_a, 0)} {item_b}"
    docs_df = documents(
        spark,
        [
            (1, combined_text),
            (1, combined_text),
            (1, "clean"),
            (None, item_a),
            (2, None),
        ],
    )
    items_df = benchmark(
        spark, [(3, item_a), (3, item_a), (9, item_b), (8, item_b), (None, item_b)]
    )
    flagged_df = flag_contamination(docs_df, items_df)
    assert collect_sorted_rows(
        flagged_df, "doc_id", "contaminated", "n_items", "item_id", "containment"
    ) == [
        (None, True, 1, 3, 1.0),
        (1, False, 0, None, None),
        *[(1, True, 4, 8, 1.0)] * 2,
        (2, False, 0, None, None),
    ]
