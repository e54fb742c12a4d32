"""Removing word sequences that earlier documents hold, wherever they start.

A window is a number of consecutive words. Every window that also starts in a
document with a smaller id goes, word by word, so copied passages are cut exactly,
whatever lines or sentences they lie in. Windows are compared length by length,
each about twice the last, and only those found in several documents are extended:

1. Of the half-length stretches in a window, the one with the smallest hash stands
   for it. Equal windows have equal representatives, so only a fraction of all
   stretches is compared, and a window whose representative no other document has
   is out.
2. The windows left are compared at full length; those that start in an earlier
   document mark the words to remove.
3. Windows that still repeat are extended to twice their length, and so on until
   none is left. This tells a common phrase from a copied page.

A text that equals an earlier one as a whole goes at once and takes no part in the
comparison of windows. Texts are shuffled twice, to meet the windows found in them;
everything else are hashes. Both sides of every join grow with the corpus, so they
are sorted, never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.llm.shingles import byte_chunks, mix64, word_hashes
from plateau.session import drop_staged, stage_table

WINDOW_WORDS = 13
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of stretches made of two others."""
    return mix64(left * _STEP + right)


def window_hashes(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``width`` words, and the hash that stands for it half as long."""
    count, half = max(0, len(words) - width + 1), (width + 1) // 2
    short = np.full(max(0, len(words) - half + 1), half, np.uint64)
    for i in range(half):
        short = _joined(short, words[i:len(short) + i])
    nearest = short[:count]
    for i in range(1, width - half + 1):
        nearest = np.minimum(nearest, short[i:count + i])
    return _joined(short[:count], short[width - half:width - half + count]), nearest


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate([*values, np.empty(0, np.uint64)]) if kind == pa.int64() else np.concatenate([*values, []])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.uint64).view(np.int64), pa.int64()).cast(kind))


def _texts(batch: pa.RecordBatch, width: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Each text with the hashes of its windows and of what stands for them."""
    for data, starts in byte_chunks(batch["text"]):
        words, at = word_hashes(data, starts, fold=False)
        windows, nearest = window_hashes(words, width)
        for i in range(len(starts) - 1):
            own = slice(at[i], max(at[i], at[i + 1] - width + 1))
            yield data[starts[i]:starts[i + 1]], windows[own], nearest[own]


def _member(values: np.ndarray, found: pa.ListScalar) -> np.ndarray:
    """Which of ``values`` are in a list of hashes; a NULL list is empty."""
    known = found.values
    return np.isin(values, known.to_numpy().view(np.uint64)) if known is not None and len(known) else np.zeros(
        len(values), bool)


def _represent(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(nearest) for _, _, nearest in _texts(batch, width)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["digest"], _lists(found, pa.int64())],
                                             ["doc_id", "digest", "hashes"])
    return run


def _extend(width: int):
    """Full-length windows of every text whose representatives are shared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, hashes = [], []
            for (_, windows, nearest), shared, copied in zip(_texts(batch, width), batch["shared"], batch["copied"]):
                places = np.flatnonzero(_member(nearest, shared)) if not copied.as_py() else np.empty(0, np.int64)
                starts.append(places)
                hashes.append(windows[places])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(starts, pa.int32()), _lists(hashes, pa.int64())],
                                             ["doc_id", "starts", "hashes"])
    return run


def _double(length: int):
    """Windows of twice ``length`` whose two halves are shared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, hashes = [], []
            for places, windows, shared in zip(batch["starts"], batch["hashes"], batch["shared"]):
                windows = windows.values.to_numpy().view(np.uint64)
                kept = _member(windows, shared)
                places, windows = places.values.to_numpy()[kept], windows[kept]
                after = np.searchsorted(places, places + length)
                both = np.flatnonzero(np.append(places, -1)[after] == places + length)
                starts.append(places[both])
                hashes.append(_joined(windows[both], windows[after[both]]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(starts, pa.int32()), _lists(hashes, pa.int64())],
                                             ["doc_id", "starts", "hashes"])
    return run


def _cut(width: int):
    """Texts without the words of repeated windows, joined by single spaces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for (text, windows, _), repeated, copied in zip(_texts(batch, width), batch["repeated"], batch["copied"]):
                words = text.tobytes().split()
                covered = np.zeros(len(words) + 1, np.int64)
                starts = np.arange(len(windows)) if copied.as_py() else np.flatnonzero(_member(windows, repeated))
                covered[starts] += 1
                covered[starts + width] -= 1
                kept = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
                sizes.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(words if len(kept) == len(words) else [words[i] for i in kept.tolist()]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), batch["longest"],
                 pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "longest_repeat", "kept_text"])
    return run


def _in_several(rows: DataFrame) -> DataFrame:
    """By document, its hashes that other documents have (``shared``) and earlier ones (``repeated``)."""
    hashes = rows.select("doc_id", F.explode(F.array_distinct("hashes")).alias("hash"))
    ends = hashes.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return hashes.join(ends.hint("merge"), "hash").groupBy("doc_id").agg(
        F.collect_set("hash").alias("shared"), F.collect_set(F.when(F.col("first") < F.col("doc_id"), F.col("hash"))).alias("repeated"))


def _levels(windows: DataFrame, width: int) -> tuple[DataFrame, DataFrame | None]:
    """``doc_id``, ``repeated`` for windows of ``width``, and the ``longest`` length that repeats."""
    first = level = stage_table(_in_several(windows), "shared-windows")
    longest, length = None, width
    while not level.isEmpty():
        reached = level.where(F.size("repeated") > 0).select("doc_id", F.lit(length).cast("long").alias("longest"))
        longer = stage_table(windows.join(level.select("doc_id", "shared").hint("merge"), "doc_id").mapInArrow(
            _double(length), "doc_id long, starts array<int>, hashes array<long>").where(F.size("hashes") > 0), "windows")
        longest = stage_table(reached if longest is None else longest.unionAll(reached).groupBy("doc_id").agg(
            F.max("longest").alias("longest")), "longest-repeats")
        drop_staged(windows)
        windows, length = longer, 2 * length
        level = stage_table(_in_several(windows), "shared-windows")
    return first, longest


def without_repeated_windows(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, ``n_removed``, ``longest_repeat`` and ``kept_text``.

    A word is removed if a window of ``width`` words that covers it starts in a
    document with a smaller ``doc_id`` as well; windows are judged on the texts as
    given. ``kept_text`` joins the other words by one space. ``longest_repeat`` is
    the greatest of ``width``, twice ``width``, four times ``width`` and so on for
    which a window repeats an earlier document (0: none; NULL: the whole text
    does). Words are compared as they are written, by 64-bit hashes.

    Only ``doc_id`` and ``text`` are read. A NULL text counts as empty; texts
    shorter than a window stay whole. Rows without an id are compared with
    nothing; rows that share an id are compared with other ids only. An empty
    table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                            F.unhex(F.md5(text.cast("binary"))).alias("digest"))
    short = stage_table(rows.where("doc_id IS NOT NULL").mapInArrow(
        _represent(width), "doc_id long, digest binary, hashes array<long>"), "representatives")
    digests = short.select("doc_id", "digest")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("_first"))
    copies = stage_table(digests.join(first.hint("merge"), "digest").where("_first < doc_id").groupBy("doc_id").agg(
        F.collect_set("digest").alias("copies")), "copies")
    shared = stage_table(_in_several(short).select("doc_id", "shared"), "shared-representatives")
    drop_staged(short)
    copied = F.coalesce(F.array_contains("copies", F.col("digest")), F.lit(False)).alias("copied")
    windows = stage_table(rows.join(shared.join(copies.hint("merge"), "doc_id", "left").hint("merge"), "doc_id").select(
        "doc_id", "text", "shared", copied).mapInArrow(
        _extend(width), "doc_id long, starts array<int>, hashes array<long>").where(F.size("hashes") > 0), "windows")
    drop_staged(shared)
    repeats, longest = _levels(windows, width)
    found = repeats.select("doc_id", "repeated")
    found = (found.join(longest.hint("merge"), "doc_id", "left") if longest is not None
             else found.withColumn("longest", F.lit(None).cast("long"))).join(copies.hint("merge"), "doc_id", "full")
    return rows.join(found.hint("merge"), "doc_id", "left").select(
        "doc_id", "text", "repeated", copied,
        F.when(copied, None).otherwise(F.coalesce("longest", F.lit(0))).cast("long").alias("longest")).mapInArrow(
        _cut(width), "doc_id long, n_words long, n_removed long, longest_repeat long, kept_text string")


def documents_without_repeated_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words left after removal, as a count and a digest."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return without_repeated_windows(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"),
        "longest_repeat")
