"""Suffix array and permuted longest common prefix (PLCP) construction for one shard of text.

Implements SA-IS (Nong, Zhang and Chan, 2009) and the irreducible LCP algorithm (Kärkkäinen, Manzini
and Puglisi, 2009), vectorized so that each step processes a batch of suffixes.
"""

from __future__ import annotations

import numpy as np

from offermart.llm.arrays import sizes_to_offsets, concat_ranges, find_runs

_PENDING = -1
_SMALLEST_WAVE, _LARGEST_WAVE = 1 << 11, 1 << 16


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of `text`, an array of small non-negative integers."""
    if len(text) < 2:
        return np.arange(len(text))
    # NumPy uses a linear-time radix sort for 16-bit keys.
    text = text.astype(np.int16 if text.max() < np.iinfo(np.int16).max else np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate(([False], is_s_type[1:] & ~is_s_type[:-1]))
    lms_positions = np.flatnonzero(is_lms)
    sorter = _InducedSorter(text, is_s_type, lms_positions)
    if len(lms_positions) > 1:
        approx_suffixes = sorter.induce(
            lms_positions[np.argsort(text[lms_positions], kind="stable")]
        )
        order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
            approx_suffixes.compress(is_lms[approx_suffixes])
        ]
        ranks = _rank_lms_substrings(text, lms_positions, order)
        lms_positions = lms_positions[
            (
                order
                if ranks.max() == len(lms_positions) - 1
                else build_suffix_array(ranks)
            )
        ]
    return sorter.induce(lms_positions)


def compute_permuted_lcp(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its sorted predecessor, by byte position in `text`.

    If the same byte precedes both suffixes, the value is one less than at the previous position.
    Only the remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size = len(text)
    if size == 0:
        return np.zeros(0, np.int64)
    predecessors = np.empty(size, np.int64)
    predecessors[suffixes] = np.concatenate(([size], suffixes[:-1]))
    prev_bytes = np.concatenate(([-1], text[:-1], [-2]), dtype=np.int16)
    positions = np.flatnonzero(prev_bytes[:-1] != prev_bytes[predecessors])
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(size + 1, "<u8", padded, strides=(1,))

    match_ends = np.zeros(size, np.int64)
    left, right = positions, predecessors[positions]
    while len(positions):
        difference = uint64_view[left] ^ uint64_view[right]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(left, right))
        match_ends[positions] = left + step
        active = np.flatnonzero(step == 8)
        positions = positions[active]
        left = left[active] + 8
        right = right[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, those smaller than the next. The last suffix is always L-type."""
    is_s_type = np.append(text[:-1] < text[1:], False)
    ties = np.flatnonzero(text[:-1] == text[1:])
    starts, sizes = find_runs(ties - np.arange(len(ties)))
    is_s_type[ties] = np.repeat(is_s_type[ties[starts] + sizes], sizes)
    return is_s_type


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive LMS positions, given their sorted `order`."""
    # The last substring extends to the end of the text, so it is always unique.
    starts = lms_positions[order]
    sizes = np.append(np.diff(lms_positions) + 1, 0)[order]
    same_size = np.flatnonzero(sizes[1:] == sizes[:-1])
    left = concat_ranges(starts[same_size], sizes[same_size])
    right = left + np.repeat(
        starts[same_size + 1] - starts[same_size], sizes[same_size]
    )
    is_new = np.ones(len(lms_positions), bool)
    is_new[same_size + 1] = np.diff(
        sizes_to_offsets(text[left] != text[right])[sizes_to_offsets(sizes[same_size])]
    )
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


class _InducedSorter:
    """Induces the order of all suffixes from the sorted leftmost S-type (LMS) suffixes."""

    def __init__(
        self, text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
    ):
        self._text = text
        max_symbol = text.max()
        type_counts = np.bincount(
            2 * text.astype(np.int64) + is_s_type, minlength=2 * int(max_symbol) + 2
        )
        self._larger = type_counts[0::2]
        self._smaller = type_counts[1::2]
        self._seeds = np.bincount(text[lms_positions], minlength=int(max_symbol) + 1)
        # For each suffix, the bucket of the preceding suffix if the pass induces it, otherwise -1.
        self._upwards = np.insert((text[:-1] + 1) * ~is_s_type[:-1] - 1, 0, -1)
        self._downwards = np.insert(
            (max_symbol - text[:-1] + 1) * is_s_type[:-1] - 1, 0, -1
        )

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        # Forward pass: each bucket holds its L-type suffixes followed by its LMS suffixes.
        bounds = sizes_to_offsets(self._larger + self._seeds)
        slots = np.full(bounds[-1], _PENDING)
        heads = bounds[:-1].copy()
        slots[concat_ranges(heads + self._larger, self._seeds)] = sorted_lms
        slots[heads[self._text[-1]]] = len(self._text) - 1
        heads[self._text[-1]] += 1
        _induce_pass(slots, heads, self._upwards)
        l_suffixes = slots[concat_ranges(bounds[:-1], self._larger)]

        # Backward pass: run the same scan on the reversed array to induce all S-type suffixes.
        heads = sizes_to_offsets((self._larger + self._smaller)[::-1])[:-1]
        slots = np.full(len(self._text), _PENDING)
        slots[concat_ranges(heads + self._smaller[::-1], self._larger[::-1])] = (
            l_suffixes[::-1]
        )
        _induce_pass(slots, heads, self._downwards)
        return slots[::-1].copy()


def _induce_pass(
    slots: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Scan `slots` in order, inserting each entry's preceding suffix at the head of its bucket.

    All slots before the first pending one are final, so they are processed as one batch.
    """
    cursor, lookahead = 0, _SMALLEST_WAVE
    while cursor < len(slots):
        batch = slots[cursor : cursor + lookahead]
        batch = batch[: (batch == _PENDING).argmax() or len(batch)]
        cursor += len(batch)
        lookahead = min(max(4 * len(batch), _SMALLEST_WAVE), _LARGEST_WAVE)

        buckets = prev_buckets.take(batch)
        order = buckets.argsort(kind="stable")[np.count_nonzero(buckets < 0) :]
        buckets = buckets.take(order)
        starts, sizes = find_runs(buckets)
        target_buckets = buckets.take(starts)
        positions = (heads.take(target_buckets) - starts).repeat(sizes) + np.arange(
            len(order)
        )
        slots[positions] = batch.take(order) - 1
        heads[target_buckets] += sizes
