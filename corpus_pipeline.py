"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the source directory, which
contains the `documents`, `labels` and `benchmark` tables. All stages except the last preserve
their input columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.llm.decontamination import flag_contamination
from offermart.llm.expressions import NOT_SPACE
from offermart.llm.line_dedup import remove_duplicate_lines
from offermart.llm.packing import pack
from offermart.llm.quality_rules import apply_quality_rules
from offermart.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    SIMHASH_MAX_DISTANCE,
    SIMHASH_SHINGLE_WORDS,
    default_tokenizer,
    read_table,
)
from offermart.llm.simhash import drop_near_duplicates
from offermart.llm.tokens import tokenize_documents
from offermart.operators.staging import stage, staged
from offermart.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the quality rules reject, which include null, empty and short texts."""
    flagged = apply_quality_rules(
        _pack_passthrough_columns(docs, "lang"), read_table(spark, sf_dir, "labels")
    )
    return flagged.filter("kept").select(*_unpacked_column_refs(docs))


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result.

    `n_chars` is recomputed for modified texts. Null or already blank texts pass through unchanged.
    """
    cleaned = remove_duplicate_lines(_pack_passthrough_columns(docs))
    is_modified = F.size("removed_lines") > 0
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_modified, text_length).otherwise(F.col("others.n_chars"))
        cleaned = cleaned.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return cleaned.filter(~is_modified | F.col("text").rlike(NOT_SPACE)).select(
        *_unpacked_column_refs(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster.

    All texts with no words, including nulls, form a single cluster.
    """
    return drop_near_duplicates(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    flagged = flag_contamination(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select(*_unpacked_column_refs(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token `ids` and assign each chunk a position in a sequence.

    Null text is treated as empty. Duplicate rows are packed once per occurrence.
    """
    chunks = tokenize_documents(
        docs, default_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack(chunks, SEQUENCE_TOKENS)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_duplicate_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`.

    Each stage's output is written to the shared directory as Parquet and deleted once the next
    stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    cleanup_stack = ExitStack()
    *filter_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    for stage_fn in filter_stages:
        with cleanup_stack.pop_all():
            docs = cleanup_stack.enter_context(staged(stage_fn(spark, docs, sf_dir)))
    with cleanup_stack:
        return stage(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sources", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.sources).write.parquet(args.output)


def _pack_passthrough_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select operator inputs and nest passthrough columns in a struct to avoid name collisions."""
    passthrough = F.struct(
        *(F.col(_quote_identifier(name)) for name in docs.columns if name != "text")
    )
    return docs.select("doc_id", "text", *extra_cols, passthrough.alias("others"))


def _unpacked_column_refs(docs: DataFrame) -> list[str]:
    return [
        name if name == "text" else f"others.{_quote_identifier(name)}"
        for name in docs.columns
    ]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


if __name__ == "__main__":
    main()
