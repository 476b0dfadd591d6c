"""Test the quality metrics against their definitions, and the false rejection rate guarantee."""

from __future__ import annotations

import random
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from offermart.llm.quality_rules import (
    MEASURES,
    QualityPolicy,
    apply_quality_rules,
    binomial_tail,
    certified_cutoffs,
)
from tests.llm import brute_force
from tests.llm.corpora import ODD_TEXTS, collect_by_id, documents, labels, prose
from tests.support import collect_sorted_rows


def exact_binomial_tail(successes, trials):
    numerator = sum(comb(trials, n) * 19 ** (trials - n) for n in range(successes + 1))
    return float(Fraction(numerator, 20**trials))


def make_text_with_symbols(seed, num_symbols):
    return f"{prose(seed, 55)} {'#' * num_symbols}"


def test_binomial_tail_is_exact_when_leading_terms_underflow(spark):
    cases = [(0, 0), (0, 59), (3, 10), (10, 10), (40, 1000), (950, 20_000)]
    cases_df = spark.createDataFrame(cases, "k long, n long")
    actual = collect_sorted_rows(
        cases_df.withColumn("tail", binomial_tail(F.col("k"), F.col("n"), 0.05))
    )
    assert [row[2] for row in actual] == pytest.approx(
        [exact_binomial_tail(*case) for case in cases], rel=1e-9
    )


def test_metrics_and_base_rules_match_definitions(spark):
    repeated_passage = prose("twice", 15)
    texts = [
        prose(1, 49),
        prose(2, 50),
        f"{repeated_passage} {prose(3, 30)} {repeated_passage}",
        f"{repeated_passage} {prose(3, 29)} {repeated_passage}",
        "a a a a",
        "a b c d a b c",
        "one\none\r\none\n \n \n\n\none\n",
        "#*$%&|<> @^ !",
        "spam " * 100_000 + prose("long", 50_000),
        *ODD_TEXTS,
    ]
    docs = documents(spark, dict(enumerate(texts))).withColumn("lang", F.lit(None))
    result_df = apply_quality_rules(docs, labels(spark, [], "quality"))
    actual = collect_by_id(result_df, *MEASURES, "base_failed", "kept")
    assert [actual[n][:5] for n in range(len(texts))] == list(
        map(brute_force.measures, texts)
    )
    assert [n for n in sorted(actual) if actual[n][5:] != (True, False)] == [1, 2]
    assert actual[1][5:] == actual[2][5:] == (False, True)


def test_cutoffs_are_fitted_per_stratum_and_skipped_for_small_strata(spark):
    # Stratum -> (symbols per good text, symbols per bad text, number of texts).
    strata = {"plain": (0, 40, 400), None: (40, 400, 400), "scarce": (0, 40, 60)}
    rows, label_rows = [], []
    for stratum, (good_symbol_count, bad_symbol_count, num_texts) in strata.items():
        for n in range(num_texts):
            is_good = n % 5 > 0
            rows.append(
                (
                    len(rows),
                    make_text_with_symbols(
                        len(rows), good_symbol_count if is_good else bad_symbol_count
                    ),
                    stratum,
                )
            )
            label_rows.append((len(label_rows), int(is_good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    input_labels = [row for row in label_rows if row[0] % 7] + [
        (None, 1),
        (0, None),
        (7, 0),
        (7, 1),
    ]
    result_df = apply_quality_rules(docs, labels(spark, input_labels * 2, "quality"))
    for doc_id, (is_kept, failed_rules) in collect_by_id(
        result_df, "kept", "failed_rules"
    ).items():
        assert is_kept == (label_rows[doc_id][1] == 1 or rows[doc_id][2] == "scarce")
        assert is_kept or "symbols" in failed_rules


def test_strict_cutoff_is_relaxed_until_certified_on_holdout(spark):
    rng = random.Random(1)
    label_rows = [(n, n % 2) for n in range(8000)]
    rows = [
        (
            n,
            make_text_with_symbols(
                n, round(rng.lognormvariate(3 if is_good else 3.6, 0.5))
            ),
            str(n // 2 % 2),
        )
        for n, is_good in label_rows
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels_df = labels(spark, label_rows[:4000], "quality")
    # With equal misclassification costs, the proposed cutoff rejects a quarter of the good texts.
    policy = QualityPolicy(rejection_cost=1)

    holdout_results = collect_sorted_rows(
        certified_cutoffs(docs, labels_df, policy=policy), "rejected", "good", "p_value"
    )
    assert len(holdout_results) == 2
    for num_rejected, num_good, p_value in holdout_results:
        assert p_value == pytest.approx(exact_binomial_tail(num_rejected, num_good))
        assert p_value <= policy.risk / 2

    verdicts = collect_by_id(
        apply_quality_rules(docs, labels_df, policy=policy), "kept"
    )
    for stratum in (0, 1):
        bad_doc_verdicts, good_doc_verdicts = (
            [verdicts[n][0] for n in range(4000 + 2 * stratum + k, 8000, 4)]
            for k in (0, 1)
        )
        assert (
            0
            < good_doc_verdicts.count(False)
            <= policy.false_rejection * len(good_doc_verdicts)
        )
        assert bad_doc_verdicts.count(False) > 0.15 * len(bad_doc_verdicts)
