"""Numpy views of Arrow batches, and the vector idioms that tasks use on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Two odd multipliers with well-mixed bits, those of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of never-null `texts` end to end, and the offsets of their starts and the end."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `as_bytes`, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the texts start and end. ASCII white space and text ends part them."""
    in_word = np.concatenate(([False], ~is_space(data), [False]))
    parted = in_word[1:] != in_word[:-1]
    parted[offsets] = True
    return np.flatnonzero(parted & in_word[1:]), np.flatnonzero(parted & in_word[:-1])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of the given sizes start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes of several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def stretches(
    values: np.ndarray, offsets: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """A function that picks stretches of `values`, which `offsets` part, and lays them end to end.

    Each is copied whole, which spares an index for each of its values.
    """
    parts = from_bytes(values, np.multiply(offsets, values.itemsize, dtype=np.int64))
    return lambda numbers: as_bytes(parts.take(numbers))[0].view(values.dtype)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the stretches in which none of the `columns` changes."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[0] = changes[-1] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    bounds = changes.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slices of all items, each of total size `limit` at most or else of a single item."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_batches(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """`texts` in slices of about `limit` bytes, which bounds the arrays that a task derives."""
    return (
        texts[part] for part in iter_batch_slices(np.diff(as_bytes(texts)[1]), limit)
    )


def window_hashes(values: np.ndarray, length: int, covered: int = 1) -> np.ndarray:
    """A 64-bit hash of every window of `length` items, along the last axis.

    Each of `values` stands for `covered` items from its place on. Hashes of two halves are mixed
    into that of a window twice as long, so the cost is logarithmic in the length.
    """
    while covered < length:
        step = min(covered, length - covered)
        mixed = values[..., :-step] * _HASH_MULTIPLIERS[0]
        mixed ^= mixed >> np.uint64(32)
        mixed += values[..., step:]
        mixed *= _HASH_MULTIPLIERS[1]
        mixed ^= mixed >> np.uint64(29)
        values, covered = mixed, covered + step
    return values
