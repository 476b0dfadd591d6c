"""Score document quality with a byte-level convolutional network trained on a labelled sample."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermart.llm.arrays import iter_text_batches
from offermart.llm.byte_network import ByteNetwork, train
from offermart.llm.cluster import ship_library
from offermart.llm.documents import text_or_empty
from offermart.llm.examples import sample_labelled_documents
from offermart.operators.staging import staged

_BATCH_BYTES = 1 << 20


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 8192,
    max_bytes: int = 48 << 20,
    **train_kwargs: float,
) -> ByteNetwork:
    """Train a network on the full text of a sample of the documents labelled 0 or 1 in `labels`.

    Text is the only input feature. Labels that are null, conflicting or match no document are
    ignored. With no valid labels, the network scores every text 0.5.

    Args:
        max_examples: Maximum number of documents in the sample.
        max_bytes: Maximum total text size of the sample, which is held in one process for training.
        train_kwargs: Hyperparameters passed to `byte_network.train`.
    """
    with staged(
        sample_labelled_documents(docs, labels, label_column, max_examples)
    ) as sample:
        sizes = sample.select(
            F.xxhash64("doc_id"), "doc_id", F.octet_length("text")
        ).collect()
        excluded_ids, remaining_bytes = [], max_bytes
        for _, doc_id, size in sorted(sizes):
            if size <= remaining_bytes:
                remaining_bytes -= size
            else:
                excluded_ids.append(doc_id)
        examples = (
            sample.filter(~F.col("doc_id").isin(excluded_ids))
            .toArrow()
            .sort_by("doc_id")
        )
    texts = examples["text"].cast(pa.large_binary()).to_pylist()
    return train(texts, examples["label"].to_numpy(), **train_kwargs)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return `docs` with `score`, the probability of label 1 given the full text.

    Scoring requires no shuffle. A null or empty text is scored as a single chunk of padding.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        scores = [
            network.probabilities(batch.to_pylist())
            for batch in iter_text_batches(texts, _BATCH_BYTES)
        ]
        return pa.array(np.concatenate([[], *scores]))

    return docs.withColumn("score", score_udf(text_or_empty().cast("binary")))
