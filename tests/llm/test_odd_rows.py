"""Operator and stage contracts for nulls, duplicates, conflicting columns and empty tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from offermart.llm.decontamination import flag_contamination
from offermart.llm.line_dedup import remove_duplicate_lines
from offermart.llm.quality_classifier import fit_quality_network, score_quality
from offermart.llm.quality_rules import apply_quality_rules
from offermart.llm.simhash import simhash_groups
from offermart.llm.substring_dedup import remove_repeated_words
from offermart.llm.suffix_dedup import remove_repeated_bytes
from offermart.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    documents,
    labels,
    prose,
    with_conflicting_columns,
    write_corpus,
)

VALID_TEXT = prose("good", 60)
ROWS = [
    (1, VALID_TEXT),
    (1, VALID_TEXT),
    (1, "same id"),
    (2, None),
    (3, ""),
    (None, None),
    (None, "no id"),
]


def make_null_labels(docs, column):
    return labels(docs.sparkSession, [(None, 1), (1, None)], column)


# Operator name -> (operator, output column to check, expected value for null text).
OPERATORS = {
    "toxicity": (
        lambda docs: score_toxicity(
            docs, fit_toxicity(docs, make_null_labels(docs, "toxic"))
        ),
        "score",
        0.5,
    ),
    "quality classifier": (
        lambda docs: score_quality(
            docs, fit_quality_network(docs, make_null_labels(docs, "quality"))
        ),
        "score",
        0.5,
    ),
    "quality rules": (
        lambda docs: apply_quality_rules(docs, make_null_labels(docs, "quality")),
        "kept",
        False,
    ),
    "decontamination": (
        lambda docs: flag_contamination(docs, docs.withColumn("item_id", F.lit(1))),
        "n_items",
        0,
    ),
    "suffix arrays": (remove_repeated_bytes, "kept_bytes", b""),
    "substrings": (remove_repeated_words, "n_words", 0),
    "lines": (remove_duplicate_lines, "removed_lines", []),
    "simhash": (simhash_groups, "component_id", 2),
}


def make_edge_case_documents(spark, *output_columns):
    docs = documents(spark, ROWS).selectExpr(
        "*", "string(NULL) AS lang", "bigint(NULL) AS n_chars"
    )
    return with_conflicting_columns(docs, *output_columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(spark, name):
    operator, output_column, expected_for_null = OPERATORS[name]
    docs, passthrough_columns = make_edge_case_documents(spark, output_column.upper())
    table = operator(docs).toArrow()
    rows = table.to_pylist()
    assert [column.lower() for column in table.column_names].count(output_column) == 1
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert {row[column] for row in rows for column in passthrough_columns} == {"mine"}
    assert [row[output_column] for row in rows if not row["text"]] == [
        expected_for_null
    ] * 3
    first, duplicate = (row for row in rows if row["text"] == VALID_TEXT)
    assert first == duplicate


@pytest.mark.parametrize(("number", "rows"), list(enumerate([2, 7, 4, 6, 7])))
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, tmp_path, number, rows
):
    conflicting_columns = (
        "kept",
        "removed_lines",
        "contaminated",
        "component_id",
        "others",
        "length",
    )
    docs, passthrough_columns = make_edge_case_documents(spark, *conflicting_columns)
    stage_name, run_stage = corpus_pipeline.STAGES[number]
    result_df = run_stage(spark, docs, write_corpus(tmp_path, items=[(1, "No ID")]))
    actual = result_df.toArrow().to_pylist()
    assert len(actual) == rows
    if stage_name != "best_fit_packing":
        assert result_df.dtypes == docs.dtypes
        assert {
            row[column]
            for row in actual
            for column in (*passthrough_columns, *conflicting_columns)
        } == {"mine"}
