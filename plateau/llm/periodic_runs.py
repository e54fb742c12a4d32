"""Stretches of a text that repeat themselves word by word, such as looped output.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that holds at least two periods and a minimum of words, and that no
neighbouring word extends. Runs of all periods are found scale by scale:

1. The text is cut into blocks. Blocks of size B serve the periods from 2B - 1 to
   4B - 2: a run of such a period is long enough to hold a whole block whose words
   come again one period later. The next scale doubles B.
2. A block is compared with every place of the window after it at once. The sum of
   squared differences between word codes is zero where the block occurs again; it
   is a convolution, computed exactly with a number-theoretic transform. Blocks
   with a few words in a row that do not come again within the window cannot occur
   in it and are left out beforehand.
3. Each distance found is a seed: its stretch is extended to both sides, word by
   word, and kept as a run if it is long enough and no shorter period explains it.

A text is handled by itself, so nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateau.llm.shingles import byte_chunks, mix64, word_hashes

MIN_WORDS = 12

# A prime with roots of unity for every transform length up to 2**30; the product
# of two residues fits into 64 bits.
PRIME = 3 * (1 << 30) + 1
GENERATOR = 5
_P = np.uint64(PRIME)
TRANSFORM_CELLS = 1 << 20
NEVER = 1 << 60

Run = tuple[int, int, int]


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a primitive root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    powers = np.ones(1, np.uint64)
    step = pow(root, PRIME - 2, PRIME) if inverse else root
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), PRIME)) % _P])
    return powers


def _reduced(values: np.ndarray) -> np.ndarray:
    """Values below twice the prime, modulo the prime: a difference below 0 wraps to a large number."""
    return np.minimum(values, values - _P)


def _transform(rows: np.ndarray) -> np.ndarray:
    """Transform of each row, its entries in bit-reversed order."""
    count, length = rows.shape
    half = length // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.empty_like(pairs)
        rows[:, :, 0] = _reduced(pairs[:, :, 0] + pairs[:, :, 1])
        rows[:, :, 1] = _reduced(pairs[:, :, 0] + _P - pairs[:, :, 1]) * _roots(half, False) % _P
        half //= 2
    return rows.reshape(count, length)


def _inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows whose :func:`_transform` is given."""
    count, length = rows.shape
    half = 1
    while half < length:
        pairs = rows.reshape(count, -1, 2, half)
        turned = pairs[:, :, 1] * _roots(half, True) % _P
        rows = np.empty_like(pairs)
        rows[:, :, 0] = _reduced(pairs[:, :, 0] + turned)
        rows[:, :, 1] = _reduced(pairs[:, :, 0] + _P - turned)
        half *= 2
    return rows.reshape(count, length) * np.uint64(pow(length, PRIME - 2, PRIME)) % _P


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo the prime, of each row's block and every
    stretch of the same length in the row's window."""
    size, places = blocks.shape[1], windows.shape[1] - blocks.shape[1] + 1
    length = 1 << (windows.shape[1] - 1).bit_length()
    padded = np.zeros((2, len(blocks), length), np.uint64)
    padded[0, :, :size] = blocks[:, ::-1]
    padded[1, :, :windows.shape[1]] = windows
    products = _inverse_transform(_transform(padded[0]) * _transform(padded[1]) % _P)[:, size - 1:size - 1 + places]
    squares = np.zeros((len(windows), windows.shape[1] + 1), np.uint64)
    np.cumsum(windows * windows % _P, axis=1, out=squares[:, 1:])
    own = (blocks * blocks % _P).sum(axis=1, keepdims=True)
    total = (own + squares[:, size:size + places] - squares[:, :places]) % _P
    return (total + 2 * (_P - products)) % _P


def _occurrences(codes: np.ndarray, starts: np.ndarray, size: int, low: int, high: int) -> dict[int, np.ndarray]:
    """By distance from ``low`` to ``high`` words, the sorted starts of the blocks that occur again there."""
    padded = np.concatenate([codes, np.zeros(high + size, np.uint64)])
    reach = low + np.arange(high - low + size)
    rows = max(1, TRANSFORM_CELLS // (2 * len(reach)))
    found = []
    for at in range(0, len(starts), rows):
        begin = starts[at:at + rows, None]
        matches = squared_differences(padded[begin + np.arange(size)], padded[begin + reach]) == 0
        distance, block = np.nonzero(matches.T)
        found.append((distance + low, begin[block, 0]))
    distances, places = (np.concatenate(column) for column in zip(*found)) if found else (starts, starts)
    order = np.argsort(distances, kind="stable")
    distances, first = np.unique(distances[order], return_index=True)
    return dict(zip(distances.tolist(), np.split(places[order], first[1:])))


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """Number of leading entries in which two arrays of one length agree."""
    at, step = 0, 32
    while at < len(left):
        differing = np.flatnonzero(left[at:at + step] != right[at:at + step])
        if len(differing):
            return at + int(differing[0])
        at, step = at + step, 2 * step
    return len(left)


def _next_occurrence(codes: np.ndarray, width: int) -> np.ndarray:
    """Distance from each stretch of ``width`` words to the next equal one, or ``NEVER``.

    Stretches are compared by hash, so a distance may be too short, never too long.
    """
    hashes = codes[:len(codes) - width + 1]
    for i in range(1, width):
        hashes = mix64(hashes) + codes[i:len(codes) - width + 1 + i]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    same = np.flatnonzero(hashes[1:] == hashes[:-1])
    gaps = np.full(len(codes), NEVER)
    gaps[order[same]] = order[same + 1] - order[same]
    return gaps


def find_runs(codes: np.ndarray, min_words: int = MIN_WORDS) -> list[Run]:
    """``(start, length, period)`` of all runs in a sequence of word codes from 1 on."""
    count = len(codes)
    runs: dict[int, list[tuple[int, int]]] = {}

    def explained(start: int, end: int, period: int) -> int:
        """The end of a run that holds the stretch and whose period divides ``period``, or 0."""
        for shorter, found in runs.items():
            if period % shorter == 0:
                at = bisect_right(found, (start, NEVER)) - 1
                if at >= 0 and found[at][1] >= end:
                    return found[at][1]
        return 0

    if count < min_words:
        return []
    codes = codes.astype(np.uint64)
    size, low = ((min_words + 1) // 2 + 1) // 2, 1
    width = size
    gaps = _next_occurrence(codes, width)
    if gaps.min() == NEVER:
        return []
    while 2 * low <= count:
        high = 4 * size - 2
        blocks = (count - low) // size
        alive = gaps[:blocks * size].reshape(blocks, size)[:, :size - width + 1].max(axis=1) <= high
        # Inside a run of a period up to the block's size, only multiples of the period match.
        for period, found in runs.items():
            if period <= size:
                for start, end in found:
                    last = blocks if end == count else max(0, (end - high - size) // size + 1)
                    alive[-(-start // size):last] = False
        if alive.any():
            for distance, seeds in _occurrences(codes, np.flatnonzero(alive) * size, size, low, high).items():
                at = 0
                while at < len(seeds):
                    start = int(seeds[at])
                    end = explained(start, start + size + distance, distance)
                    if not end:
                        after = _agreement(codes[start:count - distance], codes[start + distance:])
                        before = _agreement(codes[:start][::-1], codes[distance:start + distance][::-1])
                        begin, end = start - before, start + after + distance
                        if end - begin >= max(min_words, 2 * distance) and not explained(begin, end, distance):
                            insort(runs.setdefault(distance, []), (begin, end))
                    # Further seeds inside the stretch lead to the same one.
                    at = max(at + 1, int(np.searchsorted(seeds, end - size - distance, side="right")))
        size, low = 2 * size, high + 1
    return sorted((start, end - start, period) for period, found in runs.items() for start, end in found)


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def _repetitive(hashes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Whether each text has a stretch of ``width`` words twice.

    ``hashes`` holds the word hashes of all texts, ``at`` each text's first word
    and the end. Where a run's first words come again, the text has such a stretch.
    """
    texts = np.repeat(np.arange(len(at) - 1), np.diff(at))
    found = np.zeros(len(at) - 1, dtype=bool)
    stretches = mix64(texts.astype(np.uint64))[:max(0, len(hashes) - width + 1)]
    for i in range(width):
        stretches = mix64(stretches + hashes[i:len(stretches) + i])
    order = np.argsort(stretches)
    found[texts[order[1:][stretches[order[1:]] == stretches[order[:-1]]]]] = True
    return found


def _search(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            sizes, found, texts = [], [], []
            for data, starts in byte_chunks(batch["text"]):
                repetitive = _repetitive(*word_hashes(data, starts), (min_words + 1) // 2)
                for begin, end, repeats in zip(starts[:-1].tolist(), starts[1:].tolist(), repetitive.tolist()):
                    words, runs = data[begin:end].tobytes().split(), []
                    if repeats:
                        codes = pa.array(words, pa.large_binary()).dictionary_encode().indices
                        runs = find_runs(codes.to_numpy().astype(np.int64) + 1, min_words)
                    sizes.append(len(words))
                    found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                    texts.append(b" ".join(collapsed(words, runs)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(found, kind),
                 pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed_text"])
    return run


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, ``runs`` and ``collapsed_text``.

    ``runs`` is an array of ``start`` (counted from word 0), ``length`` and
    ``period``, sorted by them. ``collapsed_text`` joins the words left by one
    space when every run is cut to its first period. Words are compared as they
    are written.

    Only the columns ``doc_id`` and ``text`` are read; other columns do not
    matter. A NULL text counts as empty and has no runs. Every row is treated by
    itself, so repeated rows and NULL ids come back as they went in. An empty
    table gives no rows.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_search(min_words), "doc_id long, n_words long, "
                           "runs array<struct<start:long,length:long,period:long>>, collapsed_text string")


def run_report(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document the number of runs, the longest one (the earliest of equals)
    and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return periodic_runs(documents, min_words).withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.before")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.shorter")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.shorter")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"), "n_words")
