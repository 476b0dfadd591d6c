"""Brute-force reference implementations of the operators, using dictionaries of ID to text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

import regex
import xxhash

Texts = Mapping[int, str | None]


def words(text: str | None) -> list[str]:
    return regex.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, size: int) -> list[Sequence]:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return list(zip(starts, ends))


def find_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_repeated_bytes(texts: Texts, window: int) -> dict[int, tuple[list, bytes]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        ngram for data in encoded.values() for ngram in sliding_windows(data, window)
    )
    results = {}
    for doc_id, data in encoded.items():
        covered = set()
        for start, ngram in enumerate(sliding_windows(data, window)):
            if counts[ngram] > 1:
                covered.update(range(start, start + window))
        remaining_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in covered
        )
        results[doc_id] = spans(covered), remaining_bytes
    return results


def repeated_words(texts: Texts, window: int) -> dict[int, tuple[list, list[str]]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        tokens, covered = tuple(words(texts[doc_id])), set()
        for start, ngram in enumerate(sliding_windows(tokens, window)):
            if ngram in seen:
                covered.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = spans(covered), [
            w for pos, w in enumerate(tokens) if pos not in covered
        ]
    return results


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words(regex.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = sliding_windows(tokens, shingle_size) or [tokens] * bool(tokens)
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def find_simhash_components(
    texts: Texts, max_distance: int = 4
) -> dict[int, tuple[int, int]]:
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    components = find_connected_components(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    return {doc_id: (fingerprints[doc_id], components[doc_id]) for doc_id in texts}


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 3))
    repeat_starts = [
        start
        for start, ngram in enumerate(sliding_windows(tokens, 3))
        if counts[ngram] > 1
    ]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len({start + n for start in repeat_starts for n in range(3)}),
    )


def find_containments(
    texts: Texts, items: Texts, threshold: str = "0.8"
) -> dict[tuple, float]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))

    shingle_sizes = {
        item_id: min(5, len(tokenize(text)))
        for item_id, text in items.items()
        if tokenize(text)
    }
    item_shingles = {
        item_id: set(sliding_windows(tokenize(items[item_id]), size))
        for item_id, size in shingle_sizes.items()
    }
    matches = {}
    for doc_id, text in texts.items():
        doc_shingles = {
            shingle
            for size in set(shingle_sizes.values())
            for shingle in sliding_windows(tokenize(text), size)
        }
        for item_id, shingles in item_shingles.items():
            containment = Fraction(len(shingles & doc_shingles), len(shingles))
            if containment >= Fraction(threshold):
                matches[doc_id, item_id] = float(containment)
    return matches


def line_similarity(left: str, right: str, shingle_size: int = 5) -> Fraction:
    left_shingles, right_shingles = (
        set(sliding_windows(line, shingle_size) or [line]) for line in (left, right)
    )
    return Fraction(
        len(left_shingles & right_shingles), len(left_shingles | right_shingles)
    )


def duplicate_lines(texts: Texts, shingle_size: int = 5) -> dict[int, list[int]]:
    lines_by_doc = {
        doc_id: (texts[doc_id] or "").split("\n") for doc_id in sorted(texts)
    }
    shingles = {
        line: set(sliding_windows(line, shingle_size) or [line])
        for lines in lines_by_doc.values()
        for line in lines
        if words(line)
    }

    def is_similar(left: str, right: str) -> bool:
        overlap = len(shingles[left] & shingles[right])
        return 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap)

    components = find_connected_components(shingles, is_similar)
    seen = set()
    removed = {doc_id: [] for doc_id in texts}
    for doc_id, lines in lines_by_doc.items():
        for line_number, line in enumerate(lines):
            if line in components:
                if components[line] in seen:
                    removed[doc_id].append(line_number)
                seen.add(components[line])
    return removed
