"""Removing passages that later documents repeat from earlier ones.

A line of running text is taken sentence by sentence, so that a passage set into
a longer paragraph, or broken into lines differently, is found as well; "line"
below means such a piece.

1. Every line with words starts a run: the line and those after it up to
   ``min_words`` words. A run's hash is rare where a single line, such as a
   licence notice, may be in every other document, and two documents that share
   a passage of that length share a run. Each document is paired with the
   earliest document that has the same run.
2. The lines of a pair are aligned by patience diff: lines unique to either
   side anchor the alignment in their longest common order, and matches grow
   from the anchors. Aligned blocks of at least ``min_words`` words go from the
   later document. What is left is aligned again, which also finds passages that
   changed places. Short shared lines in another order can lead the alignment
   past a passage, so it ends only when the two share no run any more.

Runs pair a document with one other, not with all that share the passage, and
only line hashes are shuffled for the alignment. Both sides of every join grow
with the corpus, so they are sorted, never broadcast.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.llm.shingles import SEPARATORS, byte_chunks, mix64, span_hashes
from plateau.llm.text import has_word, let
from plateau.session import stage_table

MIN_WORDS = 50

# A line ends after a line break, and after a sentence's last mark and a space.
LINE_END = r"(?<=\n)|(?<=[.!?…][ \t])|(?<=[。！？])"


def _anchors(left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of places of lines unique to both sides, in their longest common order."""
    seen_left, seen_right = Counter(left), Counter(right)
    place = {line: i for i, line in enumerate(right) if seen_right[line] == 1}
    pairs = [(i, place[line]) for i, line in enumerate(left) if seen_left[line] == 1 and line in place]
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for n, (_, j) in enumerate(pairs):
        at = bisect_left(tails, j)
        before.append(ends[at - 1] if at else -1)
        tails[at:at + 1], ends[at:at + 1] = [j], [n]
    chain, n = [], ends[-1] if ends else -1
    while n >= 0:
        chain.append(pairs[n])
        n = before[n]
    return chain[::-1]


def aligned_blocks(left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int, int]]:
    """Common blocks ``(start in left, start in right, lines)`` by patience diff."""
    blocks: list[tuple[int, int, int]] = []
    spans = [(0, len(left), 0, len(right))]
    while spans:
        a, b, c, d = spans.pop()
        anchors = _anchors(left[a:b], right[c:d])
        if not anchors:
            # Without unique lines, the first common line serves as the anchor.
            place = {line: j for j, line in reversed(list(enumerate(right[c:d])))}
            anchors = next(([(i, place[line])] for i, line in enumerate(left[a:b]) if line in place), [])
        low_a, low_c = a, c
        for i, j in anchors:
            i, j = i + a, j + c
            if i < low_a or j < low_c:
                continue
            start, end = 0, 1
            while i + start > low_a and j + start > low_c and left[i + start - 1] == right[j + start - 1]:
                start -= 1
            while i + end < b and j + end < d and left[i + end] == right[j + end]:
                end += 1
            blocks.append((i + start, j + start, end - start))
            if low_a < i + start and low_c < j + start:
                spans.append((low_a, i + start, low_c, j + start))
            low_a, low_c = i + end, j + end
        if anchors and low_a < b and low_c < d:
            spans.append((low_a, b, low_c, d))
    return sorted(blocks)


def _run_spans(lengths: Sequence[int], min_words: int) -> Iterator[tuple[int, int]]:
    """The shortest stretch of ``min_words`` words from each line on, as start and end."""
    end, total = 0, 0
    for start in range(len(lengths)):
        while end < len(lengths) and total < min_words:
            total += lengths[end]
            end += 1
        if total < min_words:
            return
        yield start, end
        total -= lengths[start]


def _shared_runs(left: Sequence[int], lengths: Sequence[int], right: Sequence[int], min_words: int) -> set[int]:
    """Places in ``left`` of all common blocks of at least ``min_words`` words."""
    words = dict(zip(left, lengths))
    # A line that only the right side has ends a run, which then matches nothing.
    right_lengths = [words.get(line, min_words) for line in right]
    found: set[int] = set()
    # Runs that start at a line miss the end of a block; runs that end at a line have it.
    for step in (1, -1):
        lines, others, places = left[::step], right[::step], range(len(left))[::step]
        runs = {tuple(others[a:b]) for a, b in _run_spans(right_lengths[::step], min_words)}
        for a, b in _run_spans(lengths[::step], min_words):
            if tuple(lines[a:b]) in runs:
                found.update(places[a:b])
    return found


def repeated_lines(later: Sequence[int], lengths: Sequence[int], earlier: Sequence[int],
                   min_words: int) -> list[int]:
    """Places of lines of ``later`` in common blocks of at least ``min_words`` words."""
    dropped: set[int] = set()
    known = set(earlier)
    while True:
        kept = [i for i in range(len(later)) if i not in dropped]
        if sum(lengths[i] for i in kept if later[i] in known) < min_words:
            return sorted(dropped)
        left, found = [later[i] for i in kept], set()
        for start, _, count in aligned_blocks(left, earlier):
            places = kept[start:start + count]
            if sum(lengths[i] for i in places) >= min_words:
                found.update(places)
        if not found:
            found = {kept[i] for i in _shared_runs(left, [lengths[i] for i in kept], earlier, min_words)}
        if not found:
            return sorted(dropped)
        dropped |= found


def _align(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("lines", "lengths", "earlier_lines"))
            found = [[places[i] for i in repeated_lines(*row, min_words)]
                     for places, *row in zip(batch["places"].to_pylist(), *columns)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int32()))],
                                             ["doc_id", "repeated"])
    return run


def _ends_with(data: np.ndarray, mark: str) -> np.ndarray:
    """Whether each byte is the last one of ``mark``."""
    found = np.ones(len(data), dtype=bool)
    for back, byte in enumerate(reversed(mark.encode())):
        found[:back] = False
        found[back:] &= data[:len(data) - back] == byte
    return found


def line_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the lines of a byte buffer of texts begin, as ``LINE_END`` cuts them.

    ``starts`` holds the texts' offsets and the end. The empty line after a last
    line end is left out.
    """
    opens = np.zeros(len(data) + 1, dtype=bool)
    stops = np.logical_or.reduce([_ends_with(data, mark) for mark in ".!?…"])
    opens[2:] = ((data[1:] == 32) | (data[1:] == 9)) & stops[:-1]
    # A blank that begins a text does not belong to the mark before it.
    opens[np.minimum(starts + 1, len(data))] = False
    opens[1:] |= np.logical_or.reduce([_ends_with(data, mark) for mark in "\n。！？"])
    opens[starts] = True
    return np.flatnonzero(opens[:-1])


def _spans(data: np.ndarray, outside: bytes, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches without the bytes of ``outside`` at either end; empty where nothing is left."""
    inner = np.ones(256, dtype=bool)
    inner[list(outside)] = False
    places = np.append(np.flatnonzero(inner[data]), len(data))
    first, last = np.searchsorted(places, begin), np.searchsorted(places, end)
    return np.where(last > first, places[first], begin), np.where(last > first, places[last - 1] + 1, begin)


def _word_counts(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    inner = np.ones(256, dtype=bool)
    inner[list(SEPARATORS)] = False
    in_word = inner[data]
    first = in_word.copy()
    first[1:] &= ~in_word[:-1]
    first[begin] = in_word[begin]
    return np.add.reduceat(first.astype(np.int64), begin)


def _run_hashes(lines: np.ndarray, lengths: np.ndarray, at: np.ndarray, min_words: int) -> Iterator[np.ndarray]:
    """Per text the distinct hashes of its shortest runs of lines of ``min_words`` words.

    ``at`` holds each text's first line and the end.
    """
    words = np.concatenate([[0], np.cumsum(lengths)])
    ends = np.searchsorted(words, words[:-1] + min_words)
    # A run's hash is a polynomial over its lines, built line by line for all runs at once.
    hashes, open_runs, step = np.zeros(len(lines), np.uint64), np.arange(len(lines)), 0
    open_runs = open_runs[ends <= np.repeat(at[1:], np.diff(at))]
    complete = np.zeros(len(lines), dtype=bool)
    complete[open_runs] = True
    while len(open_runs):
        hashes[open_runs] = mix64(hashes[open_runs] * np.uint64(31) + lines[open_runs + step])
        step += 1
        open_runs = open_runs[open_runs + step < ends[open_runs]]
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
        yield np.unique(hashes[begin:end][complete[begin:end]])


def _read_lines(min_words: int):
    """Per document the hashes, word counts and places of its lines with words, and its runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {"lines": [], "lengths": [], "places": [], "runs": []}
            for data, starts in byte_chunks(batch["text"]):
                if not len(data):
                    for lists in found.values():
                        lists += [np.empty(0, np.int64)] * (len(starts) - 1)
                    continue
                begin = line_starts(data, starts)
                lengths = _word_counts(data, begin)
                text_lines = np.searchsorted(begin, starts)
                places = np.arange(len(begin)) - text_lines[np.searchsorted(starts, begin, side="right") - 1]
                lines = span_hashes(data, *_spans(data, b" \t\r\n", begin, np.append(begin[1:], len(data))))
                kept = np.flatnonzero(lengths)
                at = np.searchsorted(kept, text_lines)
                for name, values in (("lines", lines.view(np.int64)), ("lengths", lengths), ("places", places)):
                    found[name] += np.split(values[kept], at[1:-1])
                found["runs"] += [r.view(np.int64) for r in _run_hashes(lines[kept], lengths[kept], at, min_words)]
            kinds = {"lines": pa.int64(), "lengths": pa.int32(), "places": pa.int32(), "runs": pa.int64()}
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(found[name], pa.list_(kind)) for name, kind in kinds.items())],
                ["doc_id", *kinds])
    return run


def _line_table(documents: DataFrame, min_words: int) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _read_lines(min_words), "doc_id long, lines array<long>, lengths array<int>, places array<int>, runs array<long>")


def line_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``repeated``: the lines that repeat a passage of an earlier document.

    Lines are counted from 0; only documents with such lines are returned.
    Earlier means a smaller ``doc_id``. Lines are equal when their characters
    are, outer white space aside. NULL texts and rows without an id have no
    repeats; rows that share an id count as one document. An empty table gives
    no rows.
    """
    lines = stage_table(_line_table(documents, min_words), "lines")
    runs = lines.where("doc_id IS NOT NULL").select("doc_id", F.explode("runs").alias("run"))
    firsts = stage_table(runs.groupBy("run").agg(F.min("doc_id").alias("earlier_id"), F.max("doc_id").alias("last"))
                         .where("earlier_id < last").drop("last"), "first-runs")
    pairs = stage_table(runs.join(firsts.hint("merge"), "run").where("earlier_id < doc_id")
                        .select("doc_id", "earlier_id").distinct(), "pairs")
    earlier = lines.select(F.col("doc_id").alias("earlier_id"), F.col("lines").alias("earlier_lines"))
    aligned = (pairs.hint("merge").join(lines.drop("runs"), "doc_id").join(earlier.hint("merge"), "earlier_id")
               .select("doc_id", "lines", "lengths", "places", "earlier_lines")
               .mapInArrow(_align(min_words), "doc_id long, repeated array<int>"))
    return (aligned.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("repeated"))).alias("repeated"))
            .where(F.size("repeated") > 0))


def without_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with repeated passages cut from ``text`` and the column
    ``lines_removed``; other columns stay. A shortened text loses the white space
    at its end. Names that start with an underscore are reserved."""
    repeats = stage_table(line_repeats(documents, min_words), "repeats").select(
        F.col("doc_id").alias("_id"), F.col("repeated").alias("_repeated"))
    left = let(F.split("text", LINE_END), lambda lines: F.rtrim(F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_repeated"), lambda i: F.get(lines, i)), ""),
        F.lit(" \t\r\n")))
    return documents.join(repeats.hint("merge"), F.col("doc_id") == F.col("_id"), "left").withColumns({
        "text": F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(left),
        "lines_removed": F.coalesce(F.size("_repeated"), F.lit(0))}).drop("_id", "_repeated")


def deduplicated_documents(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without repeated passages and without the documents that
    consisted of nothing else; ``n_chars`` is the new length."""
    cut = without_repeats(documents, min_words).where((F.col("lines_removed") == 0) | has_word(F.col("text")))
    return cut.withColumn("n_chars", F.when(F.col("lines_removed") == 0, F.col("n_chars")).otherwise(
        F.length("text"))).select(*documents.columns)


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return without_repeats(documents.select("doc_id", "text"))
