"""Term extraction, document frequencies and TF-IDF vectors.

A word is a lowercased run of letters, marks and digits. Its terms are the word itself and its
stems, which are prefixes of several lengths. Stems let unseen word forms match in any language.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermart.llm.arrays import (
    as_bytes,
    sizes_to_offsets,
    iter_batch_slices,
    concat_ranges,
    find_runs,
    iter_text_batches,
    stretches,
)
from offermart.llm.cluster import CompressedPickle

BATCH_BYTES = 4 << 20
STEM_CHARS = range(3, 9)

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
# A term's hash is the sum of its bytes, each multiplied by the factor for its position.
_HASH_FACTORS = np.random.default_rng(0).integers(2**64, size=256, dtype=np.uint64)


class Lexicon:
    """An index over distinct `terms` for looking up a word's terms without a full scan.

    Each term points to its longest stem, so one match resolves all terms of a word. The lookup
    tables are built lazily in each process.
    """

    def __init__(self, terms: pa.Array):
        self.terms = terms

    def __reduce__(self) -> tuple:
        return Lexicon, (self.terms,)

    def terms_of(self, words: pa.Array) -> np.ndarray:
        """Return one row per word with the ids of its known terms, padded with -1."""
        term_ids = self._numbers(words)
        term_ids[term_ids < 0] = self._longest_stems(words.filter(term_ids < 0))
        columns = [term_ids]
        for _ in STEM_CHARS:
            columns.append(self._stems.take(columns[-1]))
        return np.column_stack(columns)

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.concatenate(
            [np.empty(0, np.uint64), *map(_hash_terms, self._in_parts())]
        )
        order = np.argsort(hashes)
        return hashes[order], order.astype(np.int32)

    @cached_property
    def _stems(self) -> np.ndarray:
        """The id of each term's longest stem other than itself, plus a -1 sentinel for no term."""
        stem_id_batches = []
        for terms in self._in_parts():
            truncated = pc.utf8_slice_codeunits(terms, 0, -2)
            stem_id_batches.append(
                self._longest_stems(
                    pc.if_else(pc.ends_with(terms, "*"), truncated, terms)
                )
            )
        return np.concatenate([*stem_id_batches, [-1]], dtype=np.int32)

    def _in_parts(self) -> Iterator[pa.Array]:
        return iter_text_batches(self.terms, BATCH_BYTES // 4)

    def _longest_stems(self, words: pa.Array) -> np.ndarray:
        stem_ids = np.full(len(words), -1, np.int32)
        lengths = pc.utf8_length(words).to_numpy()
        for num_chars in reversed(STEM_CHARS):
            needs_lookup = (stem_ids < 0) & (lengths >= num_chars)
            stem_ids[needs_lookup] = self._numbers(
                _stem_words(words.filter(needs_lookup), num_chars)
            )
        return stem_ids

    def _numbers(self, terms: pa.Array) -> np.ndarray:
        """Return each term's id, or -1 if unknown. String comparison resolves hash collisions."""
        (known_hashes, known_ids), hashes = self._by_hash, _hash_terms(terms)
        term_ids = np.full(len(terms), -1, np.int32)
        pending = np.argsort(hashes)
        slots = np.searchsorted(known_hashes, hashes[pending])
        while len(pending) and len(known_hashes):
            same_hash = (slots < len(known_hashes)) & (
                known_hashes.take(slots, mode="clip") == hashes[pending]
            )
            pending = pending[same_hash]
            slots = slots[same_hash]
            same_term = np.asarray(
                pc.equal(self.terms.take(known_ids[slots]), terms.take(pending))
            )
            term_ids[pending[same_term]] = known_ids[slots[same_term]]
            pending = pending[~same_term]
            slots = slots[~same_term] + 1
        return term_ids


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The terms of a vector space and the weights applied to their frequencies.

    Attributes:
        stressed: Mask of boosted terms, which must not be diluted in long texts. If a text has both
            boosted and regular terms, the boosted part of its vector has `stress` times the norm
            of the regular part.
    """

    terms: pa.Array
    weights: np.ndarray
    stressed: np.ndarray
    stress: float

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self.terms)

    def frequencies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text indices, term ids and normalized log term frequencies.

        Multiplying the frequencies by `weights` gives unit vectors. A text has few distinct
        frequencies, so they take less space than its weighted vector.
        """
        text_indices, term_ids, counts, _ = count_terms(texts, self.lexicon)
        log_tf = 1 + np.log(counts)
        is_boosted = self.stressed[term_ids]
        group_ids = 2 * text_indices + is_boosted
        squared_norms = np.bincount(
            group_ids, (log_tf * self.weights[term_ids]) ** 2, 2 * len(texts)
        )
        shares = (squared_norms > 0).reshape(-1, 2) * [1, self.stress**2]
        shares = shares / np.maximum(
            shares.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )
        return (
            text_indices,
            term_ids,
            log_tf * np.sqrt(shares.ravel()[group_ids] / squared_norms[group_ids]),
        )

    def queries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query vectors whose dot product with `frequencies` is the cosine similarity."""
        text_indices, term_ids, frequencies = self.frequencies(texts)
        return text_indices, term_ids, frequencies * self.weights[term_ids] ** 2

    def ceiling(self, boosted_similarity: np.ndarray) -> np.ndarray:
        """Return an upper bound on cosine similarity for a text that has boosted terms.

        `boosted_similarity` is the contribution of those terms. If it is nonzero, the other text
        also has boosted terms, so its regular terms are equally down-weighted.
        """
        regular_share = 1 / (1 + self.stress**2)
        return np.maximum(boosted_similarity + regular_share, regular_share**0.5)


def count_terms(
    texts: pa.Array, lexicon: Lexicon | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Count term occurrences per text, restricted to the terms in `lexicon` if given.

    Returns text indices, term ids and counts, sorted in that order, and the terms indexed by id.
    """
    # Dictionary-encode so the expensive steps run once per distinct token or word.
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten().dictionary_encode()
    word_token_ids, words = _extract_words(tokens.dictionary)
    words = words.dictionary_encode()
    if lexicon is None:
        term_ids, terms = _build_word_term_matrix(words.dictionary)
    else:
        term_ids = lexicon.terms_of(words.dictionary)
        terms = lexicon.terms
    order = np.argsort(word_token_ids, kind="stable")
    term_ids = term_ids.take(words.indices.to_numpy()[order], axis=0)
    terms_per_token = np.bincount(
        word_token_ids[order], (term_ids >= 0).sum(axis=1), len(tokens.dictionary)
    )
    terms_per_token = terms_per_token.astype(np.int64)
    token_ids = tokens.indices.to_numpy()

    # Pack the text index above the term id. Use 32 bits when both fit, since that sorts faster.
    term_bits = len(terms).bit_length()
    dtype = np.uint32 if len(texts) << term_bits <= 2**32 else np.int64
    tokens_per_text = pc.list_value_length(token_lists).fill_null(0).to_numpy()
    text_offsets = sizes_to_offsets(terms_per_token.take(token_ids))[
        sizes_to_offsets(tokens_per_text)
    ]
    pairs = (np.arange(len(texts), dtype=dtype) << term_bits).repeat(
        np.diff(text_offsets)
    )
    pairs |= stretches(
        term_ids[term_ids >= 0].astype(dtype), sizes_to_offsets(terms_per_token)
    )(token_ids)
    pairs.sort()
    run_starts, counts = find_runs(pairs)
    pairs = pairs.take(run_starts).astype(np.int64)
    return pairs >> term_bits, pairs & (1 << term_bits) - 1, counts, terms


def document_frequencies(docs: DataFrame) -> DataFrame:
    """Count the rows containing each `term` (`documents`) and those with label 1 (`positives`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                np.diff(as_bytes(batch["text"])[1]), BATCH_BYTES
            ):
                text_indices, term_ids, _, terms = count_terms(
                    batch["text"][batch_slice]
                )
                is_positive = batch["label"][batch_slice].to_numpy()[text_indices] == 1
                doc_counts = np.bincount(term_ids, minlength=len(terms))
                positive_counts = np.bincount(
                    term_ids[is_positive], minlength=len(terms)
                )
                counts = {
                    "term": terms,
                    "documents": doc_counts,
                    "positives": positive_counts,
                }
                yield pa.record_batch(counts).filter(doc_counts > 0)

    partial_counts = docs.select("text", "label").mapInArrow(
        count_partition, "term string, documents long, positives long"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("positives").alias("positives")
    )


def inverse_document_frequencies(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each of `terms` over the `text` column of `docs`."""
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(
        CompressedPickle(Lexicon(terms))
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(len(lexicon_bc.value.terms), np.int64)
        for batch in batches:
            for text_batch in iter_text_batches(batch["text"], BATCH_BYTES):
                np.add.at(doc_counts, count_terms(text_batch, lexicon_bc.value)[1], 1)
        term_ids = np.flatnonzero(doc_counts)
        yield pa.record_batch({"number": term_ids, "documents": doc_counts[term_ids]})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "number long, documents long"
    )
    counts = (
        partial_counts.groupBy("number")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_counts = np.zeros(len(terms))
    doc_counts[counts["number"].to_numpy()] = counts["documents"].to_numpy()
    return 1 + np.log((1 + docs.count()) / (1 + doc_counts))


def _extract_words(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split tokens into words. Return each word's source token index, and the words."""
    tokens = pc.ascii_trim(pc.utf8_lower(tokens), string.punctuation)
    # After trimming, most tokens are a single word and can skip the regex.
    is_alnum = np.asarray(pc.ascii_is_alnum(tokens))
    word_lists = pc.split_pattern_regex(tokens.filter(~is_alnum), _NON_WORD_PATTERN)
    parent_indices = np.flatnonzero(~is_alnum)[
        pc.list_parent_indices(word_lists).to_numpy()
    ]
    words = pa.concat_arrays([tokens.filter(is_alnum), word_lists.flatten()])
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return np.append(np.flatnonzero(is_alnum), parent_indices)[
        is_nonempty
    ], words.filter(is_nonempty)


def _build_word_term_matrix(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return one row of term ids per word, padded with -1, and the terms indexed by id."""
    has_term = pc.utf8_length(words).to_numpy() >= np.array([0, *STEM_CHARS])[:, None]
    stems = (
        _stem_words(words.filter(mask), num_chars)
        for mask, num_chars in zip(has_term[1:], STEM_CHARS)
    )
    terms = pa.concat_arrays([words, *stems]).dictionary_encode()
    term_ids = np.full(has_term.shape, -1)
    term_ids[has_term] = terms.indices.to_numpy()
    return term_ids.T.astype(np.int32, order="C"), terms.dictionary


def _stem_words(words: pa.Array, num_chars: int) -> pa.Array:
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, num_chars), "*", ""
    )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    data, offsets = as_bytes(terms)
    positions = concat_ranges(np.zeros(len(terms), np.int64), np.diff(offsets))
    return np.add.reduceat(_HASH_FACTORS.take(positions & 0xFF) * data, offsets[:-1])
