"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than ASCII white space. Hashing works on the
flat byte buffer of an Arrow column, a few megabytes at a time, so memory
stays bounded by the longest word, not by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 21
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLAIN = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _PLAIN.copy()
_LOWER[65:91] = _PLAIN[97:123]


class Words(NamedTuple):
    hashes: np.ndarray  # uint64, one for each word
    begins: np.ndarray  # byte offsets into data
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words
    data: np.ndarray  # the texts' bytes, one after the other
    offsets: np.ndarray  # where each text begins in data, and the end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole word (a bijection on 64 bits)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two adjacent items; the order matters."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` adjacent words."""
    out = hashes[: max(0, len(hashes) - size + 1)]
    for k in range(1, size):
        out = chain(out, hashes[k : k + len(out)])
    return out


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets; null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end byte of every word; a text's edge also ends a word."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= edge[1:-1] | ~inside[:-1]
    ends = inside
    ends[:-1] &= edge[1:-1] | SPACE[data[1:]]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """Hash the given ascending, disjoint byte spans."""
    values, out, at = _LOWER if lower else _PLAIN, np.empty(len(begins), np.uint64), 0
    while at < len(begins):
        low = begins[at]
        to = max(at + 1, int(np.searchsorted(ends, low + SEGMENT_BYTES, side="right")))
        size = int(ends[to - 1] - low)
        powers = _powers(_BASE, size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[low : low + size]] * powers[:size], out=sums[1:])
        b, e = begins[at:to] - low, ends[at:to] - low
        out[at:to] = mix((sums[e] - sums[b]) * _powers(_BASE_INVERSE, size)[b])
        at = to
    return out


_cache: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64; those for one segment are kept."""
    kept = _cache.get(int(base))
    if kept is None or len(kept) < size:
        kept = np.full(max(size, SEGMENT_BYTES) + 1, base, np.uint64)
        kept[0] = 1
        np.cumprod(kept, out=kept)
        if len(kept) <= 2 * SEGMENT_BYTES:
            _cache[int(base)] = kept
    return kept


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """All words of a string column, ASCII letters lower-cased for hashing."""
    data, offsets = flat_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64), data, offsets)
    begins, ends = word_bounds(data, offsets)
    return Words(hash_spans(data, begins, ends, lower), begins, ends, np.searchsorted(begins, offsets), data, offsets)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``most`` text bytes
    (one longer text makes a piece of its own)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum word values over each text; a text without words has 0."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def owners(first: np.ndarray) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
