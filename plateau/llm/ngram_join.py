"""Joining documents whose word n-gram sets have a high Jaccard similarity.

The join is exact and works on token-combination prefixes (a token is the hash
of one n-gram):

1. Tokens that occur in many documents are found first. Documents order their
   tokens rare before frequent, by hash within either class.
2. With similarity t, two sets of n and m tokens share at least t*n tokens, so
   the first n - t*n + 1 tokens of one hold a token of the other. Rare tokens
   are indexed singly. Frequent tokens fall into small classes, and a document
   is indexed under the pairs of tokens within a class; its prefix grows by one
   token per class, which by the pigeonhole principle leaves two documents that
   are similar enough a common pair or a common rare token.
3. Documents under a common index entry are compared by parity sketches, whose
   distance never exceeds that of the sets. What passes is joined into
   families, and the members of a family are compared by their whole sets.

Equal sets are joined beforehand and stand for one document in all of this.
An entry or a family of any size is compared in blocks inside tasks, which
report links that connect its members rather than all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.llm.components import components
from plateau.llm.runs import in_blocks, spanning_links, whole_groups
from plateau.llm.shingles import mix64, shingle_sets
from plateau.session import drop_staged, stage_table

SKETCH_WORDS = 8            # 64-bit words of a parity sketch, at least
COUNTED_TOKENS = 1 << 22    # tokens whose document counts a task keeps at a time
LOCAL_COUNT = 3             # occurrences among those from which a count is passed on
FREQUENT_COUNT = 32         # counted occurrences that make a token frequent, at least
MAX_FREQUENT = 1 << 21      # frequent tokens at most; the count above grows to keep it
PAIRED_FROM = 20            # sets from this size on use pairs of frequent tokens
BAND = 1.5                  # ratio of the largest to the smallest set in a size band
INDEX_BLOCK, FAMILY_BLOCK = 2048, 512

Similarity = tuple[int, int]


def _partial_counts(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(tokens: list[np.ndarray]) -> pa.RecordBatch:
        values, times = np.unique(np.concatenate(tokens), return_counts=True)
        often = times >= LOCAL_COUNT
        return pa.RecordBatch.from_arrays(
            [pa.array(values[often].view(np.int64)), pa.array(times[often])], ["token", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for tokens in shingle_sets(batch["text"], width):
                held.append(tokens)
                size += len(tokens)
                if size >= COUNTED_TOKENS:
                    yield count(held)
                    held, size = [], 0
        if held:
            yield count(held)
    return run


def frequent_tokens(documents: DataFrame, width: int) -> np.ndarray:
    """Sorted hashes of the shingles that many documents contain.

    Counts come from all documents; each task passes on the tokens it met at
    least ``LOCAL_COUNT`` times among a few million. At most ``MAX_FREQUENT``
    are returned: the required count is the total over that number, or more.
    Which tokens are listed affects the work of the join, never its result.
    """
    counted = stage_table(
        documents.select("text").mapInArrow(_partial_counts(width), "token long, times long")
        .groupBy("token").agg(F.sum("times").alias("times")), "token-counts")
    total = counted.agg(F.sum("times")).first()[0] or 0
    least = max(FREQUENT_COUNT, total // MAX_FREQUENT + 1)
    found = counted.where(F.col("times") >= least).select("token").toPandas()["token"]
    drop_staged(counted)
    return np.sort(found.to_numpy(dtype=np.int64).view(np.uint64))


@cache
def _band_bounds() -> np.ndarray:
    return np.unique(np.floor(BAND ** np.arange(1, 60)).astype(np.int64))


def _is_in(tokens: np.ndarray, listed: np.ndarray) -> np.ndarray:
    if not len(listed):
        return np.zeros(len(tokens), dtype=bool)
    return listed[np.minimum(np.searchsorted(listed, tokens), len(listed) - 1)] == tokens


def _pairs_in_classes(tokens: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """One hash per pair of tokens of the same class."""
    order = np.argsort(classes, kind="stable")
    tokens, classes = tokens[order], classes[order]
    found, lag = [tokens[:0]], 1
    while lag < len(tokens):
        same = classes[lag:] == classes[:-lag]
        if not same.any():
            break
        found.append(mix64(tokens[:-lag][same]) * np.uint64(3) + tokens[lag:][same])
        lag += 1
    return np.concatenate(found)


def signatures(tokens: np.ndarray, frequent: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Index entries of one set: two sets at least as similar share one."""
    size, (num, den) = len(tokens), similarity
    if not size:
        return tokens
    prefix = size - -(-size * num // den) + 1
    listed = _is_in(head := tokens[:prefix + prefix // 4 + 8], frequent)
    if len(head) - np.count_nonzero(listed) < prefix and len(head) < size:
        listed = _is_in(head := tokens, frequent)
    rare, common = head[~listed][:prefix], head[listed]
    missing = prefix - len(rare)
    bounds, entries = _band_bounds(), []
    # A partner is at most den/num times as large, so it lies in this band or the next.
    for band in {int(np.searchsorted(bounds, n, side="right")) for n in (size, size * den // num)}:
        keys = [rare]
        if missing and bounds[band - 1] < PAIRED_FROM:
            keys.append(common[:missing])
        elif missing:
            count = max(1, round(int(bounds[band]) * (den - num) / den / 2))
            classes = (mix64(common) >> np.uint64(8)) % np.uint64(count)
            repeated = np.ones(len(common), dtype=bool)
            repeated[np.unique(classes, return_index=True)[1]] = False
            end = int(np.searchsorted(np.cumsum(repeated), missing)) + 1
            keys.append(_pairs_in_classes(common[:end], classes[:end]))
        entries.append(mix64(np.concatenate(keys) + np.uint64(band)))
    return np.concatenate(entries)


def sketch_words(size: int, similarity: Similarity) -> int:
    """Length of a set's sketch, a power of two that grows with the set.

    Sketches of unlike sets differ in about half their bits, which must exceed
    what the sketches of similar sets may differ in.
    """
    num, den = similarity
    return max(SKETCH_WORDS, 1 << (5 * size * (den - num) // den // 64).bit_length())


def folded(sketch: bytes, words: int) -> bytes:
    """The sketch of the same set with ``words`` words."""
    bits = np.frombuffer(sketch, np.uint64)
    while len(bits) > words:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits.tobytes()


def parity_sketch(tokens: np.ndarray, words: int) -> bytes:
    """One bit for each of ``64 * words`` buckets (a power of two): whether it
    holds an odd number of the tokens."""
    buckets = np.bincount((tokens & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words)
    return np.packbits(buckets & 1).tobytes()


def _distance(bits: np.ndarray, row: int | np.ndarray, others: np.ndarray) -> np.ndarray:
    """Differing bits of sketches: at most the sets' symmetric difference."""
    return np.bitwise_count(bits[row] ^ bits[others]).sum(axis=1, dtype=np.int64)


_PRINT_SCHEMA = "doc_id long, n_shingles long, digest binary, sketch binary, entries array<long>"


def _fingerprints(width: int, similarity: Similarity, frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches, entries = [], [], [], []
            for tokens in shingle_sets(batch["text"], width):
                sizes.append(len(tokens))
                digests.append(blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None)
                sketches.append(parity_sketch(tokens, sketch_words(len(tokens), similarity)))
                entries.append(signatures(tokens, frequent, similarity).view(np.int64))
            ends = np.cumsum([0, *map(len, entries)]).astype(np.int32)
            flat = np.concatenate(entries) if entries else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(ends, flat)],
                ["doc_id", "n_shingles", "digest", "sketch", "entries"])
    return run


def _links(pairs: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs[0], pa.int64()), pa.array(pairs[1], pa.int64())], ["a", "b"])


def _most_apart(sizes: np.ndarray, others: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Largest symmetric difference of two sets that are still similar enough."""
    num, den = similarity
    total = sizes + others
    return total - 2 * -(-total * num // (num + den))


def _near_pairs(ids: np.ndarray, sizes: np.ndarray, bits: np.ndarray, group: np.ndarray, similarity: Similarity,
                short: int) -> Iterator[np.ndarray]:
    """Links within groups of consecutive rows: all of a short group, spanning ones of a long."""
    def linked(row, others):
        return _distance(bits, row, others) <= _most_apart(sizes[row], sizes[others], similarity)

    starts = np.flatnonzero(np.diff(group, prepend=-1))
    lengths = np.diff(np.append(starts, len(ids)))
    rows = np.flatnonzero(np.repeat(lengths <= short, lengths))
    for lag in range(1, min(short, int(lengths.max()))):
        rows = rows[rows + lag < len(ids)]
        rows = rows[group[rows] == group[rows + lag]]
        near = rows[linked(rows, rows + lag)]
        yield np.stack([ids[near], ids[near + lag]], axis=1)
    for start, length in zip(starts[lengths > short].tolist(), lengths[lengths > short].tolist()):
        links = [(ids[start + a], ids[start + b]) for a, b in spanning_links(
            length, lambda row, others: others[linked(start + row, start + others)])]
        yield np.array(links, np.int64).reshape(-1, 2)


def _sketch_links(similarity: Similarity, short: int = 64):
    """Links between rows of a common index entry whose sketches allow the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ("entry", "_left", "_right")):
            ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
            sketches = table["sketch"].to_pylist()
            own = np.array([len(sketch) // 8 for sketch in sketches])
            lengths = np.diff(np.append(starts, len(ids)))
            group, words = np.repeat(np.arange(len(starts)), lengths), np.minimum.reduceat(own, starts)
            found = [np.empty((0, 2), np.int64)]
            for width in np.unique(words).tolist():
                rows = np.flatnonzero((words == width)[group])
                bits = np.frombuffer(b"".join(
                    sketches[i] if own[i] == width else folded(sketches[i], width) for i in rows.tolist()),
                    np.uint64).reshape(-1, width)
                found += _near_pairs(ids[rows], sizes[rows], bits, group[rows], similarity, short)
            pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            yield _links((pairs[:, 0], pairs[:, 1]))
    return run


def _exact_links(width: int, similarity: Similarity):
    """Links between members of a family whose whole sets are similar enough."""
    num, den = similarity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ("component", "_left", "_right")):
            ids, ends = table["doc_id"].to_numpy(), np.append(starts[1:], table.num_rows)
            texts, found = table["text"].combine_chunks(), []
            for start, end in zip(starts.tolist(), ends.tolist()):
                sets = list(shingle_sets(texts.slice(start, end - start), width))
                sizes = np.array([len(s) for s in sets])
                words = sketch_words(2 * int(sizes.max()), similarity)
                bits = np.frombuffer(b"".join(parity_sketch(s, words) for s in sets), np.uint64).reshape(-1, words)

                def linked(row, others):
                    others = others[_most_apart(sizes[row], sizes[others], similarity) >= abs(sizes[row] - sizes[others])]
                    near = others[_distance(bits, row, others) <= _most_apart(sizes[row], sizes[others], similarity)]
                    shared = np.array([np.count_nonzero(_is_in(sets[row], sets[o])) for o in near.tolist()], np.int64)
                    return near[shared * (num + den) >= (sizes[row] + sizes[near]) * num]

                found += [(ids[start + a], ids[start + b]) for a, b in spanning_links(len(sets), linked)]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield _links((pairs[:, 0], pairs[:, 1]))
    return run


def _with_size(rows: DataFrame, key: str, label: str) -> DataFrame:
    """Rows whose key occurs at least twice, with its number of rows as ``_size``."""
    sizes = stage_table(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1"), label)
    return rows.join(sizes, key)


def similar_documents(documents: DataFrame, width: int = 5, similarity: Similarity = (80, 100)) -> DataFrame:
    """Per document the size of its shingle set and the group of similar documents it is in.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable over links of at least ``similarity`` (a fraction as
    two integers). ``documents`` needs ``doc_id`` and ``text``; other columns
    are ignored. A NULL text counts as empty; documents without words have no
    shingle and are alone. Repeated rows stay repeated. An empty table gives an
    empty result.
    """
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    frequent = frequent_tokens(source, width)
    prints = stage_table(source.mapInArrow(_fingerprints(width, similarity, frequent), _PRINT_SCHEMA), "fingerprints")
    copies = stage_table(prints.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id")), "copies")
    single = prints.join(copies.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    index = single.select(F.explode("entries").alias("entry"), "doc_id", "n_shingles")
    listed = _with_size(index.select("entry", "doc_id"), "entry", "entries")
    listed = listed.join(single.select("doc_id", "n_shingles", "sketch"), "doc_id")
    candidates = in_blocks(listed, "entry", "_size", "doc_id", INDEX_BLOCK).mapInArrow(
        _sketch_links(similarity), "a long, b long")
    families = components(candidates).withColumnRenamed("node", "doc_id")

    members = _with_size(families, "component", "families").join(source, "doc_id")
    links = in_blocks(members, "component", "_size", "doc_id", FAMILY_BLOCK).mapInArrow(
        _exact_links(width, similarity), "a long, b long")
    groups = components(links)

    classes = copies.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first_id").alias("class_id"))
    classes = stage_table(classes, "classes")
    return (prints.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("component_id")))


def near_copies_by_trigrams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90% alike."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), width=3, similarity=(90, 100))


def one_per_group(documents: DataFrame, width: int = 5, similarity: Similarity = (80, 100)) -> DataFrame:
    """The rows of ``documents`` that come first in their group of similar documents."""
    first = similar_documents(documents, width, similarity).where("doc_id = component_id").select("doc_id").distinct()
    return documents.join(first, "doc_id", "left_semi").select(*documents.columns)
