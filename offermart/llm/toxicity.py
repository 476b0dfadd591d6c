"""Toxicity scoring by k-nearest labelled neighbours, using exact TF-IDF cosine similarity.

Every term in the examples is indexed. However, a few words can make a text toxic, and with plain
TF-IDF its topic would determine its neighbours. Terms associated with the label are therefore
boosted by the strength of that association (supervised term weighting; Debole and Sebastiani,
2003). Boosted terms get a fixed share of each vector, so a long text doesn't dilute a single insult.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from offermart.llm.arrays import (
    sizes_to_offsets,
    iter_batch_slices,
    find_runs,
    iter_text_batches,
)
from offermart.llm.block_max import BlockMaxIndex, DominantTerms
from offermart.llm.cluster import CompressedPickle, share, ship_library, workspace
from offermart.llm.documents import text_or_empty
from offermart.llm.examples import sample_labelled_documents
from offermart.llm.terms import (
    BATCH_BYTES,
    Vocabulary,
    document_frequencies,
    inverse_document_frequencies,
)
from offermart.operators.staging import staged

_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, label: int, similarity: double>>"
)
# Added to every distance so that an identical example doesn't get infinite weight.
_MIN_DISTANCE = 0.25
# To be boosted, a term's rate in toxic examples must exceed this multiple of its rate in the rest.
# In a large sample, even stop words have a statistically significant association.
_MIN_LIFT = 2
# When both texts have boosted and regular terms, these get 90% and 10% of the cosine's weight.
_TERM_BOOST = 3
_BLOCK_EXAMPLES = 2048
# Search tasks also hold the index, which leaves less memory for query texts.
_QUERY_BYTES = BATCH_BYTES // 2


class PackedIndex:
    """An index stored as compressed `parts`, unpacked lazily by the processes that search it."""

    def __init__(self, parts: list[bytes], vocabulary_size: int):
        empty = np.empty(0, np.int64)
        self._parts = parts
        self._index = BlockMaxIndex(empty, empty, np.empty(0), vocabulary_size)

    def unpacked(self) -> BlockMaxIndex:
        """Return the full index, freeing each compressed part once loaded to avoid holding both."""
        while self._parts:
            self._index.extend(pickle.loads(self._parts[0]))
            del self._parts[0]
        return self._index


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples and a monotonic calibration curve from k-NN vote to toxicity probability."""

    vocabulary: Vocabulary
    packed_index: PackedIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    curve: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.full(1, 0.5))

    @property
    def index(self) -> BlockMaxIndex:
        return self.packed_index.unpacked()

    def vote(self, example_indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the distance-weighted fraction of the given examples that are toxic.

        Weights decay to 0 as cosine distance approaches 1. Adding 1 to the denominator keeps a few
        distant examples from deciding the vote.
        """
        weights = (similarities / (1 - similarities + _MIN_DISTANCE)) ** 2
        return weights @ self.labels[example_indices] / (weights.sum() + 1)

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score and nearest-neighbour evidence for each text."""
        results = list(self._search(texts, self.neighbours))
        scores = np.interp([self.vote(*result) for result in results], *self.curve)
        example_indices, similarities = map(np.concatenate, zip(*results))
        evidence = pa.StructArray.from_arrays(
            [self.doc_ids[example_indices], self.labels[example_indices], similarities],
            ["doc_id", "label", "similarity"],
        )
        offsets = sizes_to_offsets([len(indices) for indices, _ in results]).astype(
            np.int32
        )
        columns = [pa.array(scores), pa.ListArray.from_arrays(offsets, evidence)]
        return pa.StructArray.from_arrays(columns, ["score", "evidence"])

    def votes_of_others(self, doc_ids: np.ndarray, texts: pa.Array) -> Iterator[float]:
        """Yield the leave-one-out vote for each of the given examples."""
        k = self.neighbours
        batches = iter_text_batches(texts, _QUERY_BYTES)
        results = (result for batch in batches for result in self._search(batch, k + 1))
        for doc_id, (example_indices, similarities) in zip(
            doc_ids, results, strict=True
        ):
            top_k = np.flatnonzero(self.doc_ids[example_indices] != doc_id)[:k]
            yield self.vote(example_indices[top_k], similarities[top_k])

    def _search(
        self, texts: pa.Array, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        queries = self.vocabulary.queries(texts)
        pa.default_memory_pool().release_unused()
        dominant_terms = DominantTerms(
            self.vocabulary.stressed, self.vocabulary.ceiling
        )
        return self.index.search(*queries, len(texts), k, dominant_terms)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    neighbours: int = 15,
    max_examples: int = 20_000,
    min_association: float = 20.0,
) -> ToxicityModel:
    """Index a sample of the documents labelled 0 or 1 in `labels`, and calibrate their votes.

    Document frequencies are computed over all of `docs`. Votes are mapped to probabilities by
    isotonic regression on leave-one-out votes. Null, conflicting and unmatched labels are ignored.
    With no usable labels, the model scores every text 0.5.

    Args:
        max_examples: Maximum sample size. Every executor holds the model, which grows with the
            number of distinct words in each example.
        min_association: Minimum likelihood ratio statistic (G) between a term and label 1 for the
            term's weight to be multiplied by G. About 1 in 100,000 terms reaches the default by
            chance. All other terms keep their TF-IDF weight.
    """
    if min(neighbours, max_examples) < 1:
        raise ValueError("neighbours and max_examples must be positive")
    ship_library(docs.sparkSession)
    sample = sample_labelled_documents(
        docs, labels, label_column, max_examples
    ).withColumn("text", _text())
    with workspace(docs.sparkSession) as materialize:
        sample = materialize(sample)
        num_examples, num_toxic = sample.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        terms, boosts = _compute_term_weights(
            sample, num_examples, num_toxic, min_association
        )
        idf = inverse_document_frequencies(docs.select(_text().alias("text")), terms)
        vocabulary = Vocabulary(terms, idf * boosts, boosts > 1, _TERM_BOOST)
        examples = _summarize_examples(sample, vocabulary).toArrow().sort_by("doc_id")
        doc_ids = examples["doc_id"].to_numpy()
        example_labels = examples["label"].to_numpy()
        blocks = _group_into_blocks(sample, examples)
        pa.default_memory_pool().release_unused()
        model = ToxicityModel(
            vocabulary, _index(blocks, vocabulary), doc_ids, example_labels, neighbours
        )
        return _calibrate_model(model, blocks) if len(example_labels) else model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text as a whole is toxic, and `evidence` to `docs`.

    `evidence` lists the nearest examples' `doc_id`, `label` and `similarity`, ordered by descending
    similarity, then by id. It is empty only if the text shares no term with any example, as with
    null or empty texts. Those get the same score as examples with no toxic neighbours. Scoring
    does not require a shuffle.
    """
    ship_library(docs.sparkSession)
    get_model = _broadcast_model(docs.sparkSession, model)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                get_model().judge(batch)
                for batch in iter_text_batches(texts, _QUERY_BYTES)
            ]
        )

    prediction = predict(_text())
    return docs.withColumns(
        {"score": prediction["score"], "evidence": prediction["evidence"]}
    )


def fit_isotonic_curve(
    votes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve from votes to the positive rate by pooling adjacent violators."""
    unique_votes, group_ids, sizes = np.unique(
        votes, return_inverse=True, return_counts=True
    )
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        (sizes, np.bincount(group_ids, labels), unique_votes * sizes)
    ):
        while pools and pools[-1][1] / pools[-1][0] >= pool[1] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, positives, vote_sums = np.array(pools).T
    # Add a pseudocount of 0.5 per label so a finite sample never gives a probability of 0 or 1.
    return vote_sums / sizes, np.maximum.accumulate((positives + 0.5) / (sizes + 1))


def _text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _compute_term_weights(
    sample: DataFrame, num_examples: int, toxic: int, min_association: float
) -> tuple[pa.Array, np.ndarray]:
    """Return all sample terms and their boosts: G if strongly associated with toxicity, else 1."""

    def log_likelihood(successes: Column, trials: Column) -> Column:
        parts = (
            F.when(n > 0, n * F.log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )
        return sum(parts)

    doc_count = F.col("documents")
    positives = F.col("positives")
    alternative_ll = log_likelihood(positives, doc_count) + log_likelihood(
        toxic - positives, num_examples - doc_count
    )
    g_statistic = 2 * (
        alternative_ll - log_likelihood(F.lit(toxic), F.lit(num_examples))
    )
    exceeds_min_lift = (
        positives * (num_examples - toxic) > _MIN_LIFT * (doc_count - positives) * toxic
    )
    significant_g = F.when(
        exceeds_min_lift & (g_statistic >= min_association), g_statistic
    )
    boost = F.greatest(significant_g, F.lit(1.0)).alias("emphasis")
    term_boosts = (
        document_frequencies(sample).select("term", boost).toArrow().sort_by("term")
    )
    return (
        term_boosts["term"].combine_chunks().cast(pa.string()),
        term_boosts["emphasis"].to_numpy(),
    )


def _summarize_examples(sample: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each example's `doc_id`, `label`, `size` in bytes, most frequent `word` and `lead`.

    `lead` is the id of its dominant (highest-weighted boosted) term, or -1 if it has none.
    """
    vocabulary_bc = share(sample.sparkSession, vocabulary)

    def find_dominant_terms(texts: pa.Array) -> np.ndarray:
        vocab = vocabulary_bc.value
        text_indices, term_ids, frequencies = vocab.frequencies(texts)
        entries = np.flatnonzero(vocab.stressed[term_ids])
        weights = frequencies[entries] * vocab.weights[term_ids[entries]]
        entries = entries[np.lexsort((-weights, text_indices[entries]))]
        top_entries = entries[find_runs(text_indices[entries])[0]]
        dominant_ids = np.full(len(texts), -1)
        dominant_ids[text_indices[top_entries]] = term_ids[top_entries]
        return dominant_ids

    @F.arrow_udf("long")
    def dominant_term_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    find_dominant_terms(batch)
                    for batch in iter_text_batches(texts, _QUERY_BYTES)
                ]
            )
        )

    @F.arrow_udf("string")
    def most_frequent_word_udf(texts: pa.Array) -> pa.Array:
        word_counts = (Counter(text.as_py().split()) for text in texts)
        return pa.array(
            [max(counts, key=counts.get, default="") for counts in word_counts],
            pa.string(),
        )

    size = F.octet_length("text").alias("size")
    word = most_frequent_word_udf("text").alias("word")
    return sample.select(
        "doc_id", "label", size, word, dominant_term_udf("text").alias("lead")
    )


def _group_into_blocks(sample: DataFrame, examples: pa.Table) -> GroupedData:
    """Group the sample into batch-sized blocks, adding each row's index in `examples` as `number`.

    Texts with the same most frequent word tend to share a language, so grouping them gives blocks
    with fewer distinct terms that are faster to search. Texts with the same dominant term tend to
    be neighbours, so a search can skip the blocks of other dominant terms.
    """
    word_ids = examples["word"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.lexsort(
        (examples["lead"].to_numpy(), word_ids, -np.bincount(word_ids)[word_ids])
    )
    sizes = np.maximum(
        examples["size"].to_numpy()[order], BATCH_BYTES // _BLOCK_EXAMPLES
    )
    block_ids = np.zeros(len(order), np.int32)
    for block_id, block_slice in enumerate(iter_batch_slices(sizes, BATCH_BYTES)):
        block_ids[block_slice] = block_id
    assignments = {
        "doc_id": examples["doc_id"].take(order),
        "number": order,
        "block": block_ids,
    }
    assignments = sample.sparkSession.createDataFrame(pa.table(assignments))
    joined = sample.join(F.broadcast(assignments), "doc_id")
    return joined.repartitionById(int(block_ids.max(initial=0)) + 1, "block").groupBy(
        "block"
    )


def _index(blocks: GroupedData, vocabulary: Vocabulary) -> PackedIndex:
    """Index all examples. Executors build and compress the blocks, which stream to the driver."""
    vocabulary_bc = share(blocks.session, vocabulary)
    vocabulary_size = len(vocabulary.terms)

    def build_block(table: pa.Table) -> pa.Table:
        text_indices, *entries = vocabulary_bc.value.frequencies(
            table["text"].combine_chunks()
        )
        part = BlockMaxIndex(
            table["number"].to_numpy()[text_indices],
            *entries,
            vocabulary_size,
            _BLOCK_EXAMPLES,
        )
        return pa.table({"part": [pickle.dumps(CompressedPickle(part))]})

    with staged(blocks.applyInArrow(build_block, "part binary")) as parts:
        return PackedIndex(
            [part for (part,) in parts.toLocalIterator()], vocabulary_size
        )


def _broadcast_model(
    spark: SparkSession, model: ToxicityModel
) -> Callable[[], ToxicityModel]:
    """Return a lightweight model getter for tasks. Calibration and scoring share the broadcast index."""
    vocabulary_bc = share(spark, model.vocabulary)
    index_bc = share(spark, model.packed_index, compress=False)
    other_fields = model.doc_ids, model.labels, model.neighbours, model.curve
    return lambda: ToxicityModel(vocabulary_bc.value, index_bc.value, *other_fields)


def _calibrate_model(model: ToxicityModel, blocks: GroupedData) -> ToxicityModel:
    get_model = _broadcast_model(blocks.session, model)

    def compute_votes(table: pa.Table) -> pa.Table:
        doc_ids = table["doc_id"].to_numpy()
        texts = table["text"].combine_chunks()
        votes = np.fromiter(get_model().votes_of_others(doc_ids, texts), float)
        return pa.table({"vote": votes, "label": table["label"]})

    votes = blocks.applyInArrow(compute_votes, "vote double, label int").toArrow()
    return replace(
        model,
        curve=fit_isotonic_curve(*(column.to_numpy() for column in votes.columns)),
    )
