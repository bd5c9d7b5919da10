"""Hashing the words of many texts at once, straight from Arrow's buffers.

A word is a run of bytes of a given class. Its 64-bit hash is a polynomial over
its bytes, taken from running sums over the whole block, so no Python string is
made and the cost is a few passes over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Bytes of words that end at white space: everything but space and \t to \r.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def _byte_values() -> np.ndarray:
    """A random value for each byte, the same for A-Z as for a-z."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        factor = np.full(n, _ODD if which == "up" else _INVERSE, np.uint64)
        factor[0] = 1
        _powers[which] = np.multiply.accumulate(factor)
    return _powers[which][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row begins; null rows are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about a megabyte: first row, row after, bytes, row starts."""
    data, offsets = utf8(column)
    first = 0
    while first < len(column):
        after = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield first, after, data[offsets[first]:offsets[after]], offsets[first:after + 1] - offsets[first]
        first = after


def spans(data: np.ndarray, starts: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each word, and the index of each row's first word."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edge = starts[(starts > 0) & (starts < len(data))]
    begins[edge] = inside[edge]  # words don't run on into the next row
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return begin, end, np.searchsorted(begin, starts)


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word that ignores the case of A-Z."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power("up", len(data)), out=sums[1:])
    return mix((sums[end] - sums[begin]) * _power("down", len(data))[begin])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words of one text, sorted; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * _ODD + words[k:k + n]
    return np.unique(mix(out))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingle set of each row of a string column."""
    for first, after, data, starts in blocks(column):
        begin, end, row = spans(data, starts, NOT_SPACE)
        hashes = word_hashes(data, begin, end)
        for k in range(after - first):
            yield shingles(hashes[row[k]:row[k + 1]], size)
