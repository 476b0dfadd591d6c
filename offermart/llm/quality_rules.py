"""Quality rules whose cutoffs provably reject few good documents, in built-in functions only.

The cutoffs are learnt and then tested (Angelopoulos and others, 2021). In each stratum, a third of
the labelled texts proposes a cutoff per rule. The other two thirds are a holdout on which the rules
are tested together, and loosened step by step until an exact binomial test shows that they reject
few enough good texts. The steps are nested, so as a fixed sequence of tests they need no
correction; the strata share the allowed risk by Bonferroni's.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermart.llm.cluster import Materializer, workspace
from offermart.llm.documents import DOCUMENT_KEY, annotate, keyed, text_or_empty
from offermart.llm.examples import get_valid_labels
from offermart.llm.expressions import NOT_SPACE, index_range, let
from offermart.operators.staging import stage

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule limits the ratio of two measures from above.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

# Ratios are compared on a fixed ladder of levels, which keeps every histogram small.
_LEVELS_PER_DOUBLING = 8
_MAX_LEVEL = 10 * _LEVELS_PER_DOUBLING
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityPolicy:
    """The fixed base rules, and the guarantee that the learnt ones have to give.

    Attributes:
        min_words: A text with fewer words fails the base rules.
        max_repeat_percent: So does one with more of its words in repeated windows.
        false_rejection: The most that the learnt rules may reject of a stratum's distinct good
            texts that pass the base rules.
        risk: The chance that the holdout misleads so that any stratum exceeds that share.
        rejection_cost: In proposing cutoffs, how many bad texts a lost good one is worth.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_rejection: float = 0.05
    risk: float = 0.05
    rejection_cost: float = 20.0

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.risk < 0.5):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and risk between 0 and 0.5"
            )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    label_column: str = "quality",
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Measure every text, certify cutoffs on those that `labels` marks 1 or 0, and judge all.

    A null or empty text measures 0 throughout and fails the base rules. Null is a stratum like any
    other. A stratum with too few good labels to certify anything is judged by the base rules
    alone. Labels that are null, contradictory or for no document are ignored.

    Returns:
        `docs` with the `MEASURES`, `base_failed`, the names of the learnt `failed_rules`, and
        `kept`, which is true if nothing failed.
    """
    with workspace(docs.sparkSession) as hold:
        measured = hold(_compute_text_metrics(docs, stratum, policy))
        cutoffs = hold(_certify_cutoffs(measured, labels, label_column, policy, hold))
        judged = _join_cutoffs(measured, cutoffs)
        failed = F.filter(
            F.lit(list(RULES)), lambda _, n: _levels_above_cutoffs()[n] > 0
        )
        verdicts = stage(
            judged.select(
                *DOCUMENT_KEY,
                "stratum",
                *MEASURES,
                "base_failed",
                failed.alias("failed_rules"),
            ).withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
        )
    names = (*MEASURES, "base_failed", "failed_rules", "kept")
    return annotate(
        docs,
        verdicts,
        lambda found: {n: found[n] for n in names},
        stratum=_stratum(stratum),
    )


def certified_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    label_column: str = "quality",
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """The cutoffs that `apply_quality_rules` uses, for review: a row per certified `stratum`.

    Each rule's column has the highest ratio that passes, or null if the rule is off. Of the
    holdout's `good` texts the rules `rejected` some, which has the chance `p_value` at most if they
    broke the guarantee.
    """
    with workspace(docs.sparkSession) as hold:
        measured = hold(_compute_text_metrics(docs, stratum, policy))
        cutoffs = stage(_certify_cutoffs(measured, labels, label_column, policy, hold))
    ratios = (
        F.pow(2, F.col("cutoffs")[rule] / _LEVELS_PER_DOUBLING).alias(rule)
        for rule in RULES
    )
    return cutoffs.select("stratum", *ratios, "good", "rejected", "p_value")


def binomial_tail(successes: Column, trials: Column, chance: float) -> Column:
    """The exact chance of `successes` or fewer, summed in logarithms so that no term underflows."""

    def add_term(state: Column, n: Column) -> Column:
        term = (
            state["term"]
            + F.log((trials - n) / (n + 1))
            + math.log(chance / (1 - chance))
        )
        total = F.greatest(state["total"], term) + F.log1p(
            F.exp(-F.abs(state["total"] - term))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    none = trials * math.log1p(-chance)
    start = F.struct(none.alias("term"), none.alias("total"))
    return F.aggregate(
        index_range(successes), start, add_term, lambda state: F.exp(state["total"])
    )


def _compute_text_metrics(
    docs: DataFrame, stratum: str, policy: QualityPolicy
) -> DataFrame:
    """The counts behind all rules, once per document and stratum."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    texts = keyed(docs, stratum=_stratum(stratum), text=text_or_empty())
    parts = texts.withColumns(
        {
            "words": F.array_remove(
                F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
            ),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
    }
    columns = (count.cast("long").alias(name) for name, count in counts.items())
    repetitive = 100 * F.col("n_repeat_words") > policy.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        parts.select(*DOCUMENT_KEY, "stratum", *columns)
        .distinct()
        .withColumn("base_failed", (F.col("n_words") < policy.min_words) | repetitive)
    )


def _count_repeated_words(words: Column) -> Column:
    """The words in windows that occur twice. Sorting brings those together, in n log n steps.

    Numbers sort much faster than text, so only windows that share a hash are sorted by their text.
    """

    def window(first: Column) -> list[Column]:
        return [words[first + n] for n in range(_REPEAT_NGRAM_SIZE)]

    def by_hash(first: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(first)), 32).bitwiseOR(first)

    def by_text(first: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *window(first)).alias("content"), first.alias("first")
        )

    hashed = F.transform(index_range(F.size(words) - _REPEAT_NGRAM_SIZE + 1), by_hash)
    suspects = _filter_to_duplicates(hashed, lambda packed: F.shiftright(packed, 32))
    firsts = F.array_distinct(
        F.transform(suspects, lambda packed: packed.bitwiseAND(2**32 - 1))
    )
    repeated = _filter_to_duplicates(
        F.transform(firsts, by_text), lambda entry: entry["content"]
    )["first"]
    covered = F.transform(
        repeated, lambda first: F.sequence(first, first + _REPEAT_NGRAM_SIZE - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_to_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The `entries` that share their leading `key` with another, each once or twice."""

    def neighbours(ordered: Column) -> Column:
        places = index_range(F.size(ordered) - 1)
        equal = F.filter(places, lambda n: key(ordered[n]) == key(ordered[n + 1]))
        return F.flatten(
            F.transform(equal, lambda n: F.array(ordered[n], ordered[n + 1]))
        )

    return let(F.sort_array(entries), neighbours)


def _certify_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    label_column: str,
    policy: QualityPolicy,
    hold: Materializer,
) -> DataFrame:
    """Per stratum, the strictest loosening of the proposed `cutoffs` that passes the test."""
    marks = hold(
        get_valid_labels(labels, label_column).withColumnRenamed("doc_id", "doc")
    )
    # Copies are no independent evidence, so a text counts once and falls into one fold.
    labelled = hold(
        measured.filter("NOT base_failed").join(marks, "doc").drop("doc").distinct()
    )
    proposing = F.pmod("version", F.lit(3)) == 0
    proposals = hold(
        _propose_cutoffs(labelled.filter(proposing), policy.rejection_cost)
    )

    holdout = _join_cutoffs(labelled.filter(~proposing).filter("label = 1"), proposals)
    needed = F.greatest(F.array_max(_levels_above_cutoffs()), F.lit(0)).alias("slack")
    unloosened = proposals.selectExpr("stratum", "0 AS slack", "0 AS texts")
    counts = holdout.select("stratum", needed, F.lit(1).alias("texts")).union(
        unloosened
    )
    in_stratum = Window.partitionBy("stratum")
    good, rejected = F.col("good"), F.col("rejected")
    # From the expected number of rejections on, the tail is over a half and needn't be summed.
    hopeful = rejected < policy.false_rejection * good
    p_value = F.when(hopeful, binomial_tail(rejected, good, policy.false_rejection))
    passed = (
        counts.groupBy("stratum", "slack")
        .agg(F.sum("texts").alias("texts"))
        .withColumn("good", F.sum("texts").over(in_stratum))
        .withColumn("rejected", good - F.sum("texts").over(in_stratum.orderBy("slack")))
        .withColumn("p_value", p_value)
        .filter(F.col("p_value") <= policy.risk / max(proposals.count(), 1))
        .groupBy("stratum")
        .agg(F.min(F.struct("slack", "good", "rejected", "p_value")).alias("strictest"))
        .select("stratum", "strictest.*")
    )
    loosened = F.transform_values("cutoffs", lambda _, level: level + F.col("slack"))
    return (
        _join_cutoffs(passed, proposals)
        .dropna(subset="cutoffs")
        .withColumn("cutoffs", loosened)
    )


def _propose_cutoffs(labelled: DataFrame, rejection_cost: float) -> DataFrame:
    """Per stratum, a map from each rule that gains anything to the level at which it gains most.

    The cutoff lies halfway between the last level that passes and the first that doesn't. It has to
    pass most good texts, since loosening one useless rule would loosen all others with it.
    """
    levels = F.map_from_arrays(F.lit(list(RULES)), F.array(*map(_level, RULES)))
    worth = F.when(F.col("label") == 0, 1.0).otherwise(-rejection_cost)
    downwards = Window.partitionBy("stratum", "rule").orderBy(F.desc("level"))
    return (
        labelled.select("stratum", "label", F.explode(levels).alias("rule", "level"))
        .groupBy("stratum", "rule", "level")
        .agg(F.sum(worth).alias("worth"), F.sum("label").alias("good"))
        .withColumn("lost", F.sum("good").over(downwards))
        .withColumn("good", F.sum("good").over(Window.partitionBy("stratum", "rule")))
        .withColumn("gain", F.sum("worth").over(downwards))
        .withColumn(
            "cutoff", F.floor((F.col("level") + F.lead("level").over(downwards)) / 2)
        )
        .filter("gain > 0 AND 2 * lost < good AND cutoff IS NOT NULL")
        .groupBy("stratum", "rule")
        .agg(F.max(F.struct("gain", "cutoff"))["cutoff"].alias("cutoff"))
        .groupBy("stratum")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
                "cutoffs"
            )
        )
    )


def _join_cutoffs(rows: DataFrame, strata: DataFrame) -> DataFrame:
    cutoffs = strata.selectExpr("stratum AS of_stratum", "cutoffs")
    return rows.join(cutoffs, F.expr("stratum <=> of_stratum"), "left").drop(
        "of_stratum"
    )


def _levels_above_cutoffs() -> Column:
    """For each rule, by how many levels a row exceeds its cutoff; null where there is none."""
    return F.array(*(_level(rule) - F.col("cutoffs")[rule] for rule in RULES))


def _level(rule: str) -> Column:
    level = F.ceil(_LEVELS_PER_DOUBLING * F.log2(F.try_divide(*RULES[rule])))
    return F.least(F.greatest(level, F.lit(-_MAX_LEVEL)), F.lit(_MAX_LEVEL))


def _stratum(column: str) -> Column:
    return F.col(column).cast("string")
