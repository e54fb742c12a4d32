"""Word and shingle hashes of whole texts, computed on byte buffers.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; A-Z count as a-z. A document's
set holds the 64-bit hashes of its distinct word shingles. A text with fewer
words than a shingle gives one shingle of all its words; a text without words
gives the empty set.

Every word hash is a polynomial over the word's bytes, read off running sums,
so a buffer of many texts costs a fixed number of vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(fold: bool) -> np.ndarray:
    """A random-looking value per byte; 0 for separators, equal for A-Z and a-z with ``fold``."""
    codes = np.arange(256, dtype=np.uint64)
    if fold:
        codes[65:91] += np.uint64(32)
    values = mix64(codes + np.uint64(0xA5A5A5A5))
    values[list(SEPARATORS)] = 0
    return values


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse, modulo 2**64."""
    def run(base: int) -> np.ndarray:
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return run(_BASE), run(_INVERSE)


def word_hashes(data: np.ndarray, starts: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a byte buffer of texts, and each text's first word.

    ``starts`` holds the texts' offsets in ``data`` and its end. The second
    result has one entry more than there are texts. Without ``fold``, A-Z and
    a-z are different letters.
    """
    size = len(data)
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    values = _byte_values(fold)[data]
    in_word = np.zeros(size + 1, dtype=bool)
    in_word[:size] = values != 0
    text_start = np.zeros(size + 1, dtype=bool)
    text_start[starts] = True
    before = np.concatenate(([False], in_word[:-1]))
    first = np.flatnonzero(in_word & (~before | text_start))
    last = np.flatnonzero(before & (~in_word | text_start))
    powers, inverses = _powers(max(CHUNK_BYTES, 1 << (size - 1).bit_length()))
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values * powers[:size], out=sums[1:])
    return mix64((sums[last] - sums[first]) * inverses[first]), np.searchsorted(first, starts)


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the stretches of a byte buffer from ``first`` up to ``last``, every byte counting."""
    powers, inverses = _powers(max(CHUNK_BYTES, 1 << len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(mix64(np.arange(1, 257, dtype=np.uint64))[data] * powers[:len(data)], out=sums[1:])
    return mix64((sums[last] - sums[first]) * inverses[first])


def _chunk_sets(words: np.ndarray, at: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, given all texts' word hashes."""
    padded = np.concatenate([words, np.zeros(width - 1, np.uint64)])
    hashes = np.full(len(words), width, dtype=np.uint64)
    for i in range(width):
        hashes = mix64(hashes * np.uint64(_BASE) + padded[i:len(words) + i])
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - begin >= width:
            found = np.sort(hashes[begin:end - width + 1])
            distinct = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=distinct[1:])
            yield found[distinct]
        elif end > begin:
            short = np.full(1, end - begin, dtype=np.uint64)
            for i in range(begin, end):
                short = mix64(short * np.uint64(_BASE) + words[i])
            yield short
        else:
            yield words[:0]


def byte_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a string array into runs of texts of about ``limit`` bytes: the bytes
    and the texts' offsets in them. NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        end = min(end, len(texts))
        yield data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``width``-word shingle hashes of each text (uint64)."""
    for data, starts in byte_chunks(texts):
        yield from _chunk_sets(*word_hashes(data, starts), width)
