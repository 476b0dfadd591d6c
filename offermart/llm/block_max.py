"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Vectors have integer ids and are partitioned into blocks. The postings of one term in one block
form a *cell*, which stores its maximum weight. These maxima give an upper bound on the score of
any vector in a block, so a search visits blocks in order of that bound and prunes those that
cannot enter the top k (Ding and Suel, 2011). Queries are batched to share work on common terms.

For long queries, the sum of the maxima is a loose bound. When a few terms dominate the score,
their exact contribution gives a tighter one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from offermart.llm.arrays import (
    sizes_to_offsets,
    iter_batch_slices,
    concat_ranges,
    find_runs,
    stretches,
)

# Round similarities so that ties don't depend on floating-point summation order.
_SIMILARITY_DECIMALS = 12
_QUERY_BATCH_SIZE = 1024
# Approximate number of multiplications a matrix product does in the time to process one posting.
_MATRIX_SPEEDUP = 50
# A block's most frequent terms form stripes (small dense matrices). The rest are read as postings.
_STRIPE_TERMS = 256
_STRIPES = 8
# Batches of this size fit in the CPU cache.
_POSTINGS_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class DominantTerms:
    """A mask of the few `terms` that dominate the similarity score wherever they occur.

    Attributes:
        ceiling: An increasing function that maps a query's score on the dominant terms alone to an
            upper bound on its full score. Applies only to queries that contain such terms.
    """

    terms: np.ndarray
    ceiling: Callable[[np.ndarray], np.ndarray]


class BlockMaxIndex:
    """An inverted index built from parallel arrays of `vector_ids`, `terms` and positive `weights`.

    Similarity is the dot product, which equals cosine similarity for unit vectors.
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        vocabulary_size: int,
        block_size: int = 64,
    ):
        # Cluster vectors by their highest-weighted term to keep other blocks' upper bounds low.
        by_weight = np.lexsort((terms, -weights, vector_ids))
        starts, sizes = find_runs(vector_ids[by_weight])
        vector_order = np.argsort(terms[by_weight[starts]], kind="stable")
        self._blocks = []
        for block_start in range(0, len(vector_order), block_size):
            members = vector_order[block_start : block_start + block_size]
            entries = by_weight[concat_ranges(starts[members], sizes[members])]
            self._blocks.append(
                _PostingsBlock(vector_ids[entries], terms[entries], weights[entries])
            )
        self._vocabulary_size = vocabulary_size
        self.blocks_read = 0

    def extend(self, other: BlockMaxIndex) -> None:
        """Add the vectors of `other`, which must have the same vocabulary and disjoint ids."""
        self._blocks += other._blocks

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and similarities of up to `k` vectors that share a term with the query.

        Results are sorted by descending similarity, with ties broken by ascending id.
        """
        return next(self.search(np.zeros(len(terms), np.int64), terms, weights, 1, k))

    def search(
        self,
        query_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        num_queries: int,
        k: int,
        dominant: DominantTerms | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the result of `nearest` for each query. Entries must be sorted by query id."""
        for start in range(0, num_queries, _QUERY_BATCH_SIZE):
            batch_size = min(_QUERY_BATCH_SIZE, num_queries - start)
            batch = slice(*np.searchsorted(query_ids, [start, start + batch_size]))
            entries = query_ids[batch] - start, terms[batch], weights[batch]
            yield from self._search(*entries, batch_size, k, dominant)

    def _limits(
        self,
        lengths: np.ndarray,
        cells: np.ndarray,
        weights: np.ndarray,
        k: int,
        dominant: DominantTerms,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's lower bound on its k-th best score, and its upper bound per block.

        `lengths` is the number of dominant-term entries per query, and `cells` maps those entries
        to their cell in every block.
        """
        top_scores = np.zeros((len(lengths), k))
        upper_bounds = np.empty((len(self._blocks), len(lengths)))
        for n, block in enumerate(self._blocks):
            scores = block.scores_by_postings(lengths, cells[n], weights)
            upper_bounds[n] = dominant.ceiling(max_scores := scores.max(axis=1))
            improved = max_scores > top_scores[:, 0]
            top_scores[improved] = np.sort(
                np.hstack((top_scores[improved], scores[improved]))
            )[:, -k:]
        return top_scores[:, 0].round(_SIMILARITY_DECIMALS), upper_bounds

    def _search(
        self,
        query_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        num_queries: int,
        k: int,
        dominant: DominantTerms | None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        dominant_indices = np.flatnonzero(dominant.terms[terms] if dominant else [])
        is_queried = np.zeros(self._vocabulary_size, bool)
        is_queried[terms] = True
        # Local id 0 is reserved for block terms that appear in no query.
        local_term_ids = np.cumsum(is_queried, dtype=np.int32) * is_queried
        terms = local_term_ids[terms].astype(np.intp)
        lengths = np.bincount(query_ids, minlength=num_queries)
        cells = np.zeros((len(self._blocks), is_queried.sum() + 1), np.int32)
        for n, block in enumerate(self._blocks):
            cells[n, local_term_ids.take(block.terms)] = np.arange(
                1, len(block.terms) + 1
            )

        thresholds = np.zeros(num_queries)
        upper_bounds = np.full((len(self._blocks), num_queries), np.inf)
        if len(dominant_indices):
            bounded_queries, sizes = np.unique(
                query_ids[dominant_indices], return_counts=True
            )
            entries = (
                sizes,
                cells[:, terms[dominant_indices]],
                weights[dominant_indices],
            )
            thresholds[bounded_queries], upper_bounds[:, bounded_queries] = (
                self._limits(*entries, k, dominant)
            )
        offsets = sizes_to_offsets(lengths)
        term_weights = np.bincount(terms, weights, cells.shape[1])
        priorities = [
            block.maxima.take(block_cells) @ term_weights
            for block, block_cells in zip(self._blocks, cells)
        ]

        top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for n in np.argsort(priorities)[::-1]:
            block, active_queries = self._blocks[n], np.flatnonzero(
                upper_bounds[n] > _subtract_tolerance(thresholds)
            )
            query_cells = cells[n].take(stretches(terms, offsets)(active_queries))
            selected = np.flatnonzero(query_cells > 0)
            active_offsets = sizes_to_offsets(lengths[active_queries])
            hits = np.diff(np.searchsorted(selected, active_offsets))
            query_cells = query_cells.take(selected).astype(np.intp)
            query_weights = weights.take(
                selected + (offsets[active_queries] - active_offsets[:-1]).repeat(hits)
            )
            active_queries = active_queries[hits > 0]
            hits = hits[hits > 0]
            max_scores = np.add.reduceat(
                block.maxima.take(query_cells) * query_weights,
                sizes_to_offsets(hits)[:-1],
            )
            if not (
                is_competitive := max_scores
                > _subtract_tolerance(thresholds[active_queries])
            ).any():
                continue
            selected = is_competitive.repeat(hits)
            active_queries = active_queries[is_competitive]
            self.blocks_read += len(active_queries)
            scores = block.scores(
                hits[is_competitive], query_cells[selected], query_weights[selected]
            )
            cutoffs = thresholds[active_queries]
            if scores.shape[1] > k:
                exceeds_k = np.count_nonzero(scores > cutoffs[:, None], axis=1) > k
                cutoffs[exceeds_k] = np.partition(scores[exceeds_k], -k)[:, -k]
            candidate_indices = np.flatnonzero(
                scores > _subtract_tolerance(cutoffs)[:, None]
            )
            rows, cols = np.divmod(candidate_indices, scores.shape[1])
            candidates = (
                active_queries[rows],
                block.owners[cols],
                scores[rows, cols].round(_SIMILARITY_DECIMALS),
            )

            result_queries, vector_ids, similarities = map(
                np.concatenate, zip(top_k, candidates)
            )
            order = np.lexsort((vector_ids, -similarities, result_queries))
            starts, sizes = find_runs(result_queries[order])
            kth = order[starts[sizes >= k] + k - 1]
            thresholds[result_queries[kth]] = np.maximum(
                thresholds[result_queries[kth]], similarities[kth]
            )
            top_indices = order[concat_ranges(starts, np.minimum(sizes, k))]
            top_k = (
                result_queries[top_indices],
                vector_ids[top_indices],
                similarities[top_indices],
            )
        split_points = np.searchsorted(top_k[0], np.arange(1, num_queries))
        return zip(np.split(top_k[1], split_points), np.split(top_k[2], split_points))


class _PostingsBlock:
    """Postings for a block of vectors, grouped by term and stored as (vector, weight) pair codes.

    Cell 0 is an empty sentinel for all terms missing from the block. The other cells, and the
    codes, are numbered in order of descending frequency.
    """

    def __init__(self, vector_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        order = np.argsort(terms, kind="stable")
        starts, sizes = find_runs(terms[order])
        by_size = np.argsort(-sizes, kind="stable")
        self.maxima = np.append(0, np.maximum.reduceat(weights[order], starts)[by_size])
        starts, sizes = starts[by_size], sizes[by_size]
        self.terms = _downcast(terms[order[starts]])
        self._offsets = _downcast(sizes_to_offsets(np.append(0, sizes)))

        (self.owners, vector_indices), (unique_weights, weight_indices) = (
            _dictionary_encode(vector_ids),
            _dictionary_encode(weights),
        )
        pairs, pair_codes = _dictionary_encode(
            vector_indices.astype(np.int64) * len(unique_weights) + weight_indices
        )
        by_frequency = np.argsort(-np.bincount(pair_codes), kind="stable")
        self._places, weight_indices = np.divmod(
            pairs[by_frequency], len(unique_weights)
        )
        self._weights = unique_weights[weight_indices]
        self._codes = _downcast(np.argsort(by_frequency))[
            pair_codes[order[concat_ranges(starts, sizes)]]
        ]

    def scores(
        self, lengths: np.ndarray, cells: np.ndarray, query_weights: np.ndarray
    ) -> np.ndarray:
        """Return the query-by-vector similarity matrix. `lengths` counts each query's entries."""
        num_queries = len(lengths)
        stripe_size = _STRIPE_TERMS * len(self.owners)
        slots = np.minimum(cells // _STRIPE_TERMS, _STRIPES) * num_queries
        slots += np.arange(num_queries).repeat(lengths)
        posting_counts = np.bincount(
            slots, np.diff(self._offsets).take(cells), (_STRIPES + 1) * num_queries
        )

        # A dense row isn't worth it for queries with few terms in a stripe (short or foreign ones).
        savings = (
            posting_counts.reshape(-1, num_queries) - stripe_size / _MATRIX_SPEEDUP
        )
        use_dense = savings > 0
        use_dense[savings.sum(axis=1, where=use_dense) < stripe_size] = False
        use_dense[_STRIPES] = False
        in_matrix = use_dense.take(slots)
        sparse_entries = np.flatnonzero(~in_matrix)
        sparse_lengths = np.diff(
            np.searchsorted(sparse_entries, sizes_to_offsets(lengths))
        )
        scores = self.scores_by_postings(
            sparse_lengths,
            cells.take(sparse_entries),
            query_weights.take(sparse_entries),
        )

        dense_entries = np.flatnonzero(in_matrix)
        query_matrix = np.zeros((use_dense.sum(), _STRIPE_TERMS))
        rows = (np.cumsum(use_dense) - 1).take(slots.take(dense_entries))
        query_matrix.put(
            rows * _STRIPE_TERMS + cells.take(dense_entries) % _STRIPE_TERMS,
            query_weights.take(dense_entries),
        )
        for stripe, stripe_queries in enumerate(
            np.split(query_matrix, np.cumsum(use_dense.sum(axis=1)))
        ):
            if len(stripe_queries):
                scores[use_dense[stripe]] += stripe_queries @ self._matrix(stripe)
        return scores

    def scores_by_postings(
        self, lengths: np.ndarray, cells: np.ndarray, query_weights: np.ndarray
    ) -> np.ndarray:
        """Compute `scores` without dense matrices, reading only the postings of the given cells."""
        num_vectors = len(self.owners)
        offsets = sizes_to_offsets(lengths)
        sizes = np.diff(self._offsets).take(cells).astype(np.intp)
        posting_counts = np.diff(sizes_to_offsets(sizes)[offsets])
        read_codes = stretches(self._codes, self._offsets)
        large_queries = np.flatnonzero(posting_counts > 4 * num_vectors)
        small_queries = np.flatnonzero(posting_counts <= 4 * num_vectors)
        scores = np.empty((len(lengths), num_vectors))

        # With several postings per vector, it is cheaper to aggregate by code before decoding.
        for rows in (
            large_queries[batch]
            for batch in iter_batch_slices(
                posting_counts[large_queries], 8 * _POSTINGS_BATCH_SIZE
            )
        ):
            codes = read_codes(cells.take(concat_ranges(offsets[rows], lengths[rows])))
            for row, end in zip(
                rows.tolist(), np.cumsum(posting_counts[rows]).tolist()
            ):
                entries = slice(offsets[row], offsets[row + 1])
                repeated_weights = query_weights[entries].repeat(sizes[entries])
                sums = np.bincount(
                    codes[end - len(repeated_weights) : end], repeated_weights
                )
                sums *= self._weights[: len(sums)]
                scores[row] = np.bincount(self._places[: len(sums)], sums, num_vectors)
        for rows in (
            small_queries[batch]
            for batch in iter_batch_slices(
                posting_counts[small_queries] + num_vectors, _POSTINGS_BATCH_SIZE
            )
        ):
            entries = concat_ranges(offsets[rows], lengths[rows])
            score_indices, products = self._decoded(read_codes(cells.take(entries)))
            score_indices += (np.arange(len(rows)) * num_vectors).repeat(
                posting_counts[rows]
            )
            products *= query_weights.take(entries).repeat(sizes.take(entries))
            scores[rows] = np.bincount(
                score_indices, products, len(rows) * num_vectors
            ).reshape(-1, num_vectors)
        return scores

    def _matrix(self, stripe: int) -> np.ndarray:
        """Build a stripe's dense weight matrix, with one row per cell and one column per vector."""
        offsets = self._offsets[stripe * _STRIPE_TERMS :][: _STRIPE_TERMS + 1].astype(
            np.intp
        )
        indices, weights = self._decoded(self._codes[offsets[0] : offsets[-1]])
        indices += (np.arange(len(offsets) - 1) * len(self.owners)).repeat(
            np.diff(offsets)
        )
        matrix = np.zeros((_STRIPE_TERMS, len(self.owners)))
        matrix.ravel()[indices] = weights
        return matrix

    def _decoded(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = codes.astype(np.intp)
        return self._places.take(codes), self._weights.take(codes)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `values` and each value's index into them, without sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _subtract_tolerance(similarities: np.ndarray) -> np.ndarray:
    return np.maximum(similarities - 10.0**-_SIMILARITY_DECIMALS, 0)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))
