"""Test the reports and pipeline on the sample corpus against brute force and held-out labels."""

from __future__ import annotations

import hashlib
import struct
import zlib
from base64 import b32encode

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from offermart.llm import queries, sql
from offermart.llm.quality_rules import MEASURES
from offermart.operators import staging
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    read_column_by_id,
    replace_words,
    prose,
    write_corpus,
)
from tests.support import get_physical_plan, collect_sorted_rows

NATIVE_QUERIES = [
    queries.quality_verdicts,
    queries.benchmark_contamination,
    queries.deduplicated_lines,
]
ALL_QUERIES = [
    *NATIVE_QUERIES,
    queries.toxicity_scores,
    queries.repeated_bytes,
    queries.packed_sequences,
    queries.quality_scores,
    queries.archived_pages,
    queries.repeated_words,
    queries.simhash_components,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


def assert_packed(packed_df, texts):
    """Assert that the pieces match `texts` and are contiguous; return sequence and token counts."""
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        ends = range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(
                struct.pack(f"<{end - start}I", *token_ids[start:end])
            )
            expected.append((doc_id, piece, start, end - start, checksum))
    rows = collect_sorted_rows(
        packed_df,
        "sequence_id",
        "offset",
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
    )
    assert sorted(row[2:] for row in rows) == expected
    sequence_lengths = {}
    for sequence_id, offset, *_, length, _ in rows:
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    assert max(sequence_lengths.values()) <= 1024
    return len(sequence_lengths), sum(sequence_lengths.values())


@pytest.mark.parametrize("report", ALL_QUERIES, ids=lambda report: report.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.repeated_words, sql.REPEATED_WORDS),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["repeated words", "contamination"],
)
def test_report_matches_reference_sql(spark, sample_dir, report, statement):
    result_df = report(spark, sample_dir)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(statement)
        assert result_df.columns == expected.columns
        assert collect_sorted_rows(result_df) == sorted(expected.fetchall())


def test_repeated_bytes_match_brute_force(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in sorted(
            brute_force.find_repeated_bytes(texts, 200).items()
        )
        for size in [len(texts[doc_id].encode())]
    ]
    assert collect_sorted_rows(queries.repeated_bytes(spark, sample_dir)) == expected


def test_simhash_components_match_brute_force(spark, sample_dir, texts):
    components = sorted(brute_force.find_simhash_components(texts).items())
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, (fp, component_id) in components
    ]
    assert (
        collect_sorted_rows(queries.simhash_components(spark, sample_dir)) == expected
    )


def test_packing_is_within_one_percent_of_optimal(spark, sample_dir, texts):
    num_sequences, num_tokens = assert_packed(
        queries.packed_sequences(spark, sample_dir), texts
    )
    assert num_sequences < 1.01 * num_tokens / 1024


def test_archived_pages_round_trip(spark, sample_dir):
    pages = sorted(read_column_by_id(sample_dir, "pages", "html").items())
    digests = [
        b32encode(hashlib.sha1(html.encode()).digest()).decode() for _, html in pages
    ]
    expected = [
        (page_id, len(html.encode()), digest)
        for (page_id, html), digest in zip(pages, digests)
    ]
    assert [
        row[:3]
        for row in collect_sorted_rows(queries.archived_pages(spark, sample_dir))
    ] == expected


def test_quality_rules_keep_good_documents_and_reject_bad_ones(spark, large_sample_dir):
    actual = collect_by_id(
        queries.quality_verdicts(spark, large_sample_dir),
        *MEASURES,
        "base_failed",
        "kept",
    )
    texts = read_column_by_id(large_sample_dir, "documents", "text")
    assert all(
        actual[doc_id][:5] == brute_force.measures(text)
        for doc_id, text in texts.items()
    )
    labels_by_id = read_column_by_id(large_sample_dir, "labels", "quality")
    bad_doc_verdicts = [
        actual[doc_id][6] for doc_id, label in labels_by_id.items() if label == 0
    ]
    good_doc_verdicts = [
        actual[doc_id][6]
        for doc_id, label in labels_by_id.items()
        if label == 1 and not actual[doc_id][5]
    ]
    assert sum(good_doc_verdicts) > 0.99 * len(good_doc_verdicts)
    assert sum(bad_doc_verdicts) < 0.1 * len(bad_doc_verdicts)


@pytest.mark.parametrize(
    ("report", "label", "fold", "folds", "cutoff"),
    [
        (queries.toxicity_scores, "toxic", 2, 4, 0.3),
        (queries.quality_scores, "quality", 1, 3, 0.5),
    ],
    ids=["toxicity", "quality"],
)
def test_classifier_predicts_both_classes_on_held_out_rows(
    spark, large_sample_dir, report, label, fold, folds, cutoff
):
    actual = collect_by_id(
        report(spark, large_sample_dir), "held_out", "score", "predicted"
    )
    for doc_id, (held_out, score, predicted) in actual.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1
        assert predicted == (score >= cutoff)
    labels_by_id = read_column_by_id(large_sample_dir, "labels", label)
    holdout_rows = [
        (target, *actual[doc_id][1:])
        for doc_id, target in labels_by_id.items()
        if actual[doc_id][0]
    ]
    for class_label in (0, 1):
        predictions = [
            predicted for target, _, predicted in holdout_rows if target == class_label
        ]
        assert predictions.count(class_label) > 0.9 * len(predictions)
    assert sum(score - target for target, score, _ in holdout_rows) / len(
        holdout_rows
    ) == pytest.approx(0, abs=0.01)


@pytest.mark.parametrize("report", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, report):
    holdout_ids = [n for n in range(400) if zlib.crc32(str(n).encode()) % 12 == 10]
    docs = [(n, "one kind" if n % 2 else "another", "en") for n in holdout_ids]
    corpus_dir = write_corpus(tmp_path, docs, [(n, n % 2, n % 2) for n in holdout_ids])
    assert set(collect_sorted_rows(report(spark, corpus_dir), "held_out", "score")) == {
        (True, 0.5)
    }


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = prose("footer", 60)
    benchmark_text = prose("item", 30)
    clean_texts = {n: prose(n, 60 + 90 * n) for n in range(6)}
    texts = clean_texts | {
        0: f"{clean_texts[0]}\n{footer}",
        1: f"{replace_words(footer, 59)}\n{clean_texts[1]}",
        6: "too short",
        7: clean_texts[2],
        # Differs only in whitespace, so line deduplication misses it but SimHash detects it.
        8: clean_texts[3].replace(" ", "\t"),
        9: f"{prose(9, 60)} {benchmark_text}",
        10: None,
    }
    corpus_dir = write_corpus(
        tmp_path, [(*row, "en") for row in texts.items()], items=[(1, benchmark_text)]
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert_packed(packed_df, clean_texts | {0: texts[0]})
    assert packed_df.where("size(ids) != length").isEmpty()

    docs = queries.read_table(spark, corpus_dir, "documents")
    lengths = collect_by_id(
        corpus_pipeline.drop_duplicate_lines(spark, docs, corpus_dir), "n_chars"
    )
    assert lengths[1] == (len(clean_texts[1]),)
    assert texts.keys() - lengths.keys() == {7}


@pytest.mark.parametrize("report", NATIVE_QUERIES, ids=lambda report: report.__name__)
def test_native_queries_avoid_python_execution_and_cross_joins(
    spark, sample_dir, monkeypatch, report
):
    plans = []
    original_write = staging._write_and_read
    monkeypatch.setattr(
        staging,
        "_write_and_read",
        lambda df, path: plans.append(get_physical_plan(df))
        or original_write(df, path),
    )
    plans.append(get_physical_plan(report(spark, sample_dir)))
    forbidden_nodes = (
        "Python",
        "Arrow",
        "Pandas",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    )
    assert len(plans) > 3
    assert not [node for node in forbidden_nodes for plan in plans if node in plan]
