"""Test fuzzy line deduplication against exact all-pairs Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations
from pathlib import Path

import pytest

import corpus_pipeline
from offermart.llm import similar_lines
from offermart.llm.cluster import workspace
from offermart.llm.line_dedup import remove_duplicate_lines
from offermart.llm.similar_lines import (
    LineSimilarity,
    line_components,
    compute_line_signatures,
)
from offermart.operators import staging
from tests.llm import brute_force
from tests.llm.corpora import ODD_TEXTS, collect_by_id, documents, replace_words, prose
from tests.support import collect_sorted_rows


def make_random_letters(seed, count):
    return "".join(
        random.Random(str(seed)).choices("abcdefghijklmnopqrstuvwxyzé漢", k=count)
    )


def test_keeps_first_line_of_each_component(spark):
    line = prose(1, 80)
    long_line = prose("long", 30_000)
    letters = make_random_letters("chain", 700)
    chain = [letters[offset : offset + 500] for offset in range(0, 200, 10)]
    texts = [
        f"{prose(2, 30)}\n{line}\n\nshort\n \n",
        f"{replace_words(line, 40)}\n\n{prose(3, 30)}\nshort\nShort\n \n{prose(3, 30)}",
        replace_words(line, *range(0, 80, 4)),
        line,
        "\n".join(reversed(chain)),
        long_line,
        f"before\n{replace_words(long_line, -1)}\nafter",
        *ODD_TEXTS,
    ]
    texts = dict(enumerate(texts))
    actual = collect_by_id(
        remove_duplicate_lines(documents(spark, texts)), "removed_lines", "text"
    )
    assert {
        doc_id: removed for doc_id, (removed, _) in actual.items()
    } == brute_force.duplicate_lines(texts)
    assert actual[1] == ([0, 3, 6], f"\n{prose(3, 30)}\nShort\n ")
    assert [actual[doc_id][1] for doc_id in (3, 4, 6)] == [
        "",
        chain[-1],
        "before\nafter",
    ]
    assert all(
        removed or text == texts[doc_id] for doc_id, (removed, text) in actual.items()
    )


def test_short_lines_differing_by_one_character_or_word_are_near_duplicates(spark):
    short_lines = [make_random_letters(size, size) for size in (55, 70, 90)]
    sentence = prose("sentence", 18)
    near_duplicates = [f"{line[:25]}#{line[26:]}" for line in short_lines] + [
        replace_words(sentence, 9)
    ]
    texts = {0: "\n".join([*short_lines, sentence]), 1: "\n".join(near_duplicates)}
    actual = collect_by_id(
        remove_duplicate_lines(documents(spark, texts)), "removed_lines"
    )
    assert actual == {0: ([],), 1: ([0, 1, 2, 3],)}


def test_lines_at_threshold_share_bucket_with_high_probability(spark):
    base_texts = [make_random_letters(n, 104) for n in range(1500)]
    assert brute_force.line_similarity(base_texts[0][:94], base_texts[0][10:]) * 5 == 4
    lines = list(
        enumerate(
            text[offset : offset + 94] for text in base_texts for offset in (0, 10)
        )
    )
    signatures_df = compute_line_signatures(
        spark.createDataFrame(lines, ["line_id", "line"]), LineSimilarity()
    )
    buckets = [set(row[2]) for row in collect_sorted_rows(signatures_df)]
    num_collisions = sum(
        bool(left & right) for left, right in zip(buckets[::2], buckets[1::2])
    )
    assert num_collisions > 0.975 * len(base_texts)
    assert not any(left & right for left, right in zip(buckets[1::2], buckets[2::2]))


@pytest.mark.usefixtures("as_if_large")
def test_single_hot_bucket_matches_brute_force_components(spark):
    template = make_random_letters("template", 150)
    rng = random.Random(1)
    lines = {
        make_random_letters((n % 25, 0), rng.randint(0, 60))
        + template
        + make_random_letters(n, n % 40)
        for n in range(120)
    }
    letters = make_random_letters("limit", 105)
    # Add a pair exactly at the threshold, a pair just below it, and a bucket center with no match.
    lines |= {
        letters[:94],
        letters[10:104],
        make_random_letters("under", 105)[:94],
        make_random_letters("under", 105)[11:],
        "tiny",
    }
    lines = sorted(lines)
    lines_df = spark.createDataFrame(
        list(enumerate(lines)), "line_id long, line string"
    )
    members_df = lines_df.selectExpr(
        "line_id",
        "IF(line = 'tiny', 2, 1) AS copies",
        "1 AS bucket",
        f"{len(lines)} AS lines",
    )
    with workspace(spark) as stage:
        actual = dict(
            collect_sorted_rows(
                line_components(stage(members_df), lines_df, LineSimilarity(), stage)
            )
        )
    expected = brute_force.find_connected_components(
        range(len(lines)),
        lambda a, b: brute_force.line_similarity(lines[a], lines[b]) * 5 >= 4,
    )
    assert {n: actual.get(n, n) for n in expected} == expected
    assert 10 < len(set(expected.values())) < len(lines) - 10


def get_components_and_staged_row_counts(spark, lines, buckets):
    lines_df = spark.createDataFrame(
        list(enumerate(lines)), "line_id long, line string"
    )
    members = [
        (n, 1, bucket, buckets.count(bucket)) for n, bucket in enumerate(buckets)
    ]
    members = spark.createDataFrame(members, ["line_id", "copies", "bucket", "lines"])
    row_counts = []
    with workspace(spark) as stage:

        def stage_and_count(df):
            df = stage(df)
            row_counts.append(df.count())
            return df

        components_df = line_components(
            stage(members), stage(lines_df), LineSimilarity(), stage_and_count
        )
        return dict(collect_sorted_rows(components_df)), max(row_counts)


def test_lines_sharing_only_common_words_stage_few_rows(spark):
    words = [make_random_letters(n, 6) for n in range(150)]
    rng = random.Random(2)
    lines = [" ".join(rng.choices(words, k=60)) for _ in range(300)]
    actual, max_staged_rows = get_components_and_staged_row_counts(
        spark, lines, [n % 3 for n in range(300)]
    )
    assert not actual
    assert max_staged_rows <= 2 * len(lines)


def make_near_duplicates(count):
    words = prose("page", 60).split()
    replacements = prose("edits", 30).split()
    rng = random.Random(3)
    return [
        " ".join(
            rng.choice(replacements) if rng.random() < 0.09 else word for word in words
        )
        for _ in range(count)
    ]


def test_heavily_edited_duplicates_stage_few_rows_and_match_brute_force(spark):
    lines = make_near_duplicates(150)
    actual, max_staged_rows = get_components_and_staged_row_counts(
        spark, lines, [0] * len(lines)
    )
    edges = {
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if brute_force.line_similarity(lines[a], lines[b]) * 5 >= 4
    }
    expected = brute_force.find_connected_components(
        range(len(lines)), lambda *pair: tuple(sorted(pair)) in edges
    )
    assert {n: actual.get(n, n) for n in expected} == expected
    assert 10 < len(set(expected.values())) < len(lines) - 10
    assert max_staged_rows <= 2 * max(len(lines), len(edges))


@pytest.mark.parametrize("most_comparisons", [2, 16])
def test_bitmap_filter_has_no_false_negatives_at_any_width(
    spark, monkeypatch, most_comparisons
):
    # Depending on the limit, the 17-line bucket is too large to prefilter or is prefiltered in two slices.
    monkeypatch.setattr(similar_lines, "_MOST_COMPARISONS", most_comparisons)
    lines = []
    for num_shingles in (5, 35, 135, 280, 1100, 1500, 4200, 9000):
        chars = "".join(
            chr(0x4E00 + n)
            for n in random.Random(num_shingles).sample(range(20_000), 9004)
        )
        lines += [chars[: num_shingles + 4], chars[: num_shingles * 4 // 5 + 4]]
        assert brute_force.line_similarity(*lines[-2:]) * 5 == 4
    actual, _ = get_components_and_staged_row_counts(spark, [*lines, "tiny"], [0] * 17)
    assert actual == {n: n - n % 2 for n in range(16)}


def test_line_comparison_uses_codegen_without_per_word_overflow_checks(spark, capsys):
    letters = make_random_letters("limit", 105)
    similarity = LineSimilarity()
    # Cases: exactly at the threshold, just below it, and different lengths with equal shingle sets.
    lines = [letters[:94], letters[10:104], letters[11:], "abcdef" * 2, "abcdef" * 200]
    lines_df = spark.createDataFrame(
        list(enumerate(lines)), "line_id long, line string"
    )
    pairs_df = spark.createDataFrame(
        [(0, 1), (0, 2), (0, 3), (3, 4)], "one long, other long"
    )

    verified_df = similar_lines._verify_pairs(pairs_df, lines_df, similarity)
    assert sorted(verified_df.collect()) == [(0, 1), (3, 4)]
    verified_df.explain()
    plan_nodes = capsys.readouterr().out.splitlines()
    assert "*(" in next(node for node in plan_nodes if "array_distinct" in node)

    bitmaps_df = similar_lines._build_shingle_bitmaps(lines_df, similarity)
    pairs_df = similar_lines._join_pair_attributes(
        pairs_df, bitmaps_df, *similar_lines._BITMAP_COLUMNS
    )
    candidates_df = pairs_df.filter(
        similar_lines._passes_bitmap_filter(similarity)
    ).select("one", "other")
    assert sorted(candidates_df.collect()) == [(0, 1), (0, 2), (3, 4)]
    candidates_df.explain("codegen")
    assert 0 < capsys.readouterr().out.count("Exact(") < similar_lines._COMPILED_WORDS


def test_frees_signatures_and_duplicate_texts_before_comparing_lines(
    spark, monkeypatch
):
    columns_by_path = {}
    columns_on_disk = []
    original_write = staging._write_and_read

    def write_spy(df, path):
        columns_by_path[Path(path)] = df.columns
        return original_write(df, path)

    def line_components_spy(*args):
        columns_on_disk.extend(
            name
            for path in columns_by_path
            if path.exists()
            for name in columns_by_path[path]
        )
        return line_components(*args)

    monkeypatch.setattr(staging, "_write_and_read", write_spy)
    monkeypatch.setattr("offermart.llm.line_dedup.line_components", line_components_spy)
    deduped_df = remove_duplicate_lines(
        documents(spark, {0: "one\ntwo", 1: "two\nthree"})
    )
    assert collect_sorted_rows(deduped_df, "text") == [("one\ntwo",), ("three",)]
    assert "buckets" not in columns_on_disk
    assert columns_on_disk.count("line") == 1


def test_frees_signatures_before_staging_any_text(spark, monkeypatch):
    columns_by_path = {}
    columns_on_disk = set()
    original_write = staging._write_and_read

    def write_spy(df, path):
        if "line" in df.columns:
            columns_on_disk.update(
                name
                for path in columns_by_path
                if path.exists()
                for name in columns_by_path[path]
            )
        columns_by_path[Path(path)] = df.columns
        return original_write(df, path)

    monkeypatch.setattr(staging, "_write_and_read", write_spy)
    line = prose("repeated", 40)
    deduped_df = remove_duplicate_lines(
        documents(spark, {0: replace_words(line, 9), 1: f"{line}\n{line}"})
    )
    assert collect_by_id(deduped_df, "removed_lines") == {0: ([],), 1: ([0, 1],)}
    assert "bucket" in columns_on_disk
    assert "buckets" not in columns_on_disk


def test_keeps_one_line_from_large_near_duplicate_cluster(spark):
    line = prose("group", 200)
    texts = {
        n: f"{prose(n, 12)}\n{replace_words(line, n % 200, seed=n)}" for n in range(600)
    }
    actual = collect_by_id(
        remove_duplicate_lines(documents(spark, texts)), "removed_lines"
    )
    assert actual == {n: ([1] if n else [],) for n in texts}


def test_duplicate_rows_keep_same_lines_and_null_ids_sort_last(spark):
    rows = [
        (4, "one\none\ntwo"),
        (4, "one\none\ntwo"),
        (None, "two\nthree"),
        (None, None),
    ]
    deduped_df = remove_duplicate_lines(documents(spark, rows))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, None),
        (None, "three"),
        *[(4, "one\ntwo")] * 2,
    ]


def test_pipeline_drops_near_duplicates_without_staging_their_pairs(spark, monkeypatch):
    row_counts = []
    original_write = staging._write_and_read

    def write_and_count(df, path):
        df = original_write(df, path)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(staging, "_write_and_read", write_and_count)
    texts = dict(enumerate(make_near_duplicates(200)))
    deduped_df = corpus_pipeline.drop_duplicate_lines(
        spark, documents(spark, texts), ""
    )
    lines_df = spark.createDataFrame(list(texts.items()), ["line_id", "line"])
    buckets = [
        set(row[2])
        for row in collect_sorted_rows(
            compute_line_signatures(lines_df, LineSimilarity())
        )
    ]

    def has_edge(a, b):
        return (
            buckets[a] & buckets[b]
            and brute_force.line_similarity(texts[a], texts[b]) * 5 >= 4
        )

    expected_ids = brute_force.find_connected_components(
        range(len(texts)), has_edge
    ).values()
    assert collect_by_id(deduped_df, "text") == {
        doc_id: (texts[doc_id],) for doc_id in expected_ids
    }
    assert max(row_counts) <= LineSimilarity().bands * len(texts)
