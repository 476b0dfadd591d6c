"""Label validation and bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermart.llm.documents import text_or_empty


def get_valid_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping nulls, other values and ids with conflicts."""
    raw_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(label_column).alias("label")
    )
    return (
        raw_labels.filter("doc_id IS NOT NULL AND double(label) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("least"), F.max("label").alias("most"))
        .filter("least = most")
        .selectExpr("doc_id", "int(most) AS label")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by hash, returning `doc_id`, full `text` and `label`.

    Rows are deduplicated by text and label so that large duplicate groups don't bias the model.
    If an id has several texts, the lexicographically smallest is used.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    matched_labels = get_valid_labels(labels, label_column).join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    # Pre-filter by hash so that each partition doesn't send `max_rows` rows to the final top-k task.
    fraction = (2 * max_rows + 100) / max(matched_labels.count(), 1)
    prefiltered = matched_labels.filter(
        F.xxhash64("doc_id") <= (fraction - 0.5) * 2.0**64
    )
    sampled_labels = prefiltered.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
