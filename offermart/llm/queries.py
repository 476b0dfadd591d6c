"""Queries that run each corpus operator on a full table with production settings and summarize it.

The source directory holds `documents`, `labels`, `benchmark` and `pages`, each as `<name>.parquet`.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart import files
from offermart.llm.decontamination import flag_contamination
from offermart.llm.documents import text_or_empty
from offermart.llm.expressions import SPACE
from offermart.llm.line_dedup import remove_duplicate_lines
from offermart.llm.packing import pack
from offermart.llm.quality_classifier import fit_quality_network, score_quality
from offermart.llm.quality_rules import MEASURES, apply_quality_rules
from offermart.llm.simhash import simhash_groups
from offermart.llm.substring_dedup import remove_repeated_words
from offermart.llm.suffix_dedup import remove_repeated_bytes
from offermart.llm.tokens import tokenize_documents
from offermart.llm.toxicity import fit_toxicity, score_toxicity
from offermart.llm.warc import read_warc, write_warc
from offermart.session import create_scratch_dir

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SIMHASH_SHINGLE_WORDS = 4
SIMHASH_MAX_DISTANCE = 4

# The pages table has no fetch timestamp.
_NULL_TIMESTAMP_SENTINEL = datetime(1970, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.escape_glob(f"{source_dir}/{name}.parquet"))


def default_tokenizer() -> str:
    """Return the production tokenizer's path, based on the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out a quarter of the labels."""
    docs = read_table(spark, source_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = fit_toxicity(
        docs, read_table(spark, source_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns(is_held_out, 0.3), "evidence"
    )


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove duplicated 200-byte windows; return counts and a digest of the rest per document."""
    cleaned = remove_repeated_bytes(
        read_table(spark, source_dir, "documents"), window=200
    )
    size = F.octet_length(text_or_empty()).cast("long")
    return cleaned.select(
        "doc_id",
        size.alias("n_bytes"),
        _total_removed_length().alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    docs = read_table(spark, source_dir, "documents")
    chunks = tokenize_documents(
        docs, default_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack(chunks.drop("ids"), SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's metrics and rule results, with cutoffs certified per language."""
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    results = apply_quality_rules(docs, labels, stratum="lang")
    return results.select("doc_id", *MEASURES, "base_failed", "kept", "failed_rules")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs, items = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, items)
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "containment")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document with near duplicates of earlier lines removed."""
    cleaned = remove_duplicate_lines(read_table(spark, source_dir, "documents"))
    num_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", "text", num_removed, "removed_lines")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's probability of being good, holding out a third of the labels."""
    docs = read_table(spark, source_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    network = fit_quality_network(
        docs, read_table(spark, source_dir, "labels").filter(~is_held_out)
    )
    return score_quality(docs, network).select(*_prediction_columns(is_held_out, 0.5))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the pages to WARC files in the shared scratch directory and read the records back."""
    archive_dir = f"{create_scratch_dir(spark)}/archives"
    write_warc(
        read_table(spark, source_dir, "pages"), archive_dir, _NULL_TIMESTAMP_SENTINEL
    )
    records = read_warc(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 20-word windows seen earlier; return counts and a digest of the rest per document."""
    cleaned = remove_repeated_words(
        read_table(spark, source_dir, "documents"), window=20
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), rf"{SPACE}{{2,}}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id", "n_words", _total_removed_length().alias("n_removed"), digest
    )


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate component id."""
    docs = read_table(spark, source_dir, "documents")
    groups = simhash_groups(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE)
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _prediction_columns(is_held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", is_held_out.alias("held_out"), "score", predicted]


def _total_removed_length() -> Column:
    return F.expr(
        "aggregate(removed_spans, 0L, (sum, span) -> sum + span.end - span.start)"
    )
