"""Mixing sources to target weights in fixed-length blocks of words.

The words of each source form one long sequence, cut into blocks of equal
length. Every output shard draws how many blocks it takes from each source from
a multinomial distribution over what the targets still leave, so shards differ
by chance while the whole mix meets its targets. The counts are halved down a
tree of shard ranges, so a task finds those of its shards without the others'. The n-th block drawn from a
source is found through a pseudorandom permutation of the source's block
numbers, a new one for each pass over the source: within a pass no block comes
twice. Blocks then meet the documents' words in a join on source and block.

Sources are few, as the table of weights is: their sizes and targets are handled
on the driver, everything about shards and documents in tables. A source of few
words has shorter blocks, so that it meets its target too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateau.llm.shingles import mix64
from plateau.llm.text import WORD, word_count
from plateau.session import stage_table

BLOCK_WORDS = 128
# A source has at least this many blocks, unless it has fewer words.
MIN_BLOCKS = 64
SHARD_BLOCKS = 1 << 16
MAX_PASSES = 2
BUCKET_ROWS = 5_000


def targets(sizes: Sequence[int], weights: Sequence[float], total: float,
            max_passes: int = MAX_PASSES) -> list[float]:
    """Share ``total`` by weight; what exceeds ``max_passes`` times a source's
    size is shared again among the others until no target is above its limit."""
    limits = [float(max_passes * size) for size in sizes]
    found, open_, left = list(limits), set(range(len(sizes))), float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= limits[i]}
        if not full:
            for i in open_:
                found[i] = unit * weights[i]
            break
        open_ -= full
        left -= sum(limits[i] for i in full)
    return found


def _drawn(left: np.ndarray, slots: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks per source for ``slots`` slots, drawn in proportion to what is left of each."""
    counts = np.zeros_like(left)
    while slots > counts.sum():
        rest = left - counts
        counts += np.minimum(rng.multinomial(slots - int(counts.sum()), rest / rest.sum()), rest)
    return counts


def shard_counts(quotas: np.ndarray, shard: int, shard_blocks: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks per source that the shards before ``shard`` take, and those that it takes itself."""
    first, end = 0, -(-int(quotas.sum()) // shard_blocks)
    before, counts = np.zeros_like(quotas), quotas
    while end - first > 1:
        middle = (first + end) // 2
        lower = _drawn(counts, (middle - first) * shard_blocks, np.random.default_rng([seed, first, end]))
        if shard < middle:
            counts, end = lower, middle
        else:
            before, counts, first = before + lower, counts - lower, middle
    return before, counts


def _draw_counts(quotas: np.ndarray, blocks: np.ndarray, shard_blocks: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                before, counts = shard_counts(quotas, shard, shard_blocks, seed)
                source = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(source), shard)), pa.array(source), pa.array(blocks[source]),
                     pa.array(before[source]), pa.array((before + counts)[source] - 1)],
                    ["shard", "source_no", "blocks", "first", "last"])
    return run


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The images of ``index`` under a permutation of 0 to ``size`` - 1 chosen by ``key``.

    Four Feistel rounds permute the next larger power of four; values outside
    the range are permuted again until they fall into it.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.ones(len(index), dtype=bool)
    while todo.any():
        left, right = value[todo] >> half[todo], value[todo] & mask[todo]
        for step in range(4):
            left, right = right, left ^ (mix64(right + mix64(key[todo] + np.uint64(step))) & mask[todo])
        value[todo] = (left << half[todo]) | right
        todo &= value >= size.astype(np.uint64)
    return value.astype(np.int64)


def _draw_blocks(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn, blocks, source = (batch[c].to_numpy() for c in ("drawn", "blocks", "source_no"))
            passes = drawn // blocks
            key = mix64((source * 1_000_003 + passes).astype(np.uint64) + np.uint64(seed))
            block = permuted(drawn % blocks, blocks, key)
            yield pa.RecordBatch.from_arrays(
                [batch["shard"], batch["source_no"], pa.array(passes), pa.array(block)],
                ["shard", "source_no", "pass", "block"])
    return run


def _row_hash() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("_row")


def _numbered(rows: DataFrame) -> DataFrame:
    """Number rows of equal id and text, told by ``_row``, in ``_copy``.

    Both together identify a row even when it shares its id or has none. The
    size parts different texts whose hashes happen to be equal.
    """
    order = (F.col("doc_id").cast("long"), F.col("_size"), F.col("source").cast("string"))
    return rows.withColumn("_copy", F.row_number().over(Window.partitionBy("_row").orderBy(*order)))


def _sized(documents: DataFrame) -> DataFrame:
    return stage_table(_numbered(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text").cast("string")).alias("_size"), _row_hash())).withColumnRenamed("_size", "size"), "sizes")


def _placed(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents with words and the position ``begin`` of their first in the source.

    Positions are running sums within buckets of a source plus the sizes of the
    buckets before, so a large source is spread over many tasks.
    """
    buckets = sized.count() // BUCKET_ROWS + 1
    rows = (sized.where("size > 0").join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "_row", "_copy", "size", "source_no", "width",
                    F.pmod(F.xxhash64("_row", "_copy"), F.lit(buckets)).alias("bucket")))
    before = (Window.unboundedPreceding, -1)
    sums = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("bucket_size"))
    offsets = stage_table(sums.select("source_no", "bucket", F.coalesce(F.sum("bucket_size").over(
        Window.partitionBy("source_no").orderBy("bucket").rowsBetween(*before)), F.lit(0)).alias("offset")), "offsets")
    within = Window.partitionBy("source_no", "bucket").orderBy("_row", "_copy").rowsBetween(*before)
    return (rows.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(offsets, ["source_no", "bucket"])
            .select("doc_id", "_row", "_copy", "size", "source_no", "width", (F.col("offset") + F.col("inner")).alias("begin")))


def mixed_blocks(documents: DataFrame, weights: Sequence[float], total_share: float = 1.5,
                 block_words: int = BLOCK_WORDS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The mix, and the documents with their source's figures.

    ``weights`` go to the sources in order of their names (code points, NULL
    last) and repeat when there are more sources. The mix holds
    ``total_share`` times all words. Its rows are the parts of documents in its
    blocks: ``shard``, ``pass``, ``source_no``, ``block``, ``doc_id``,
    ``begin`` (the document's place in its source), ``first_word`` (counted in
    the document) and ``n_words``. The second table has a row per document:
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target``. In both, ``_row``
    and ``_copy`` identify the document.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. A NULL text has no words. Repeated rows, and rows that share an id or
    have none, count as documents of their own. Without any words the mix is empty.
    """
    spark, sized = documents.sparkSession, _sized(documents)
    named = [(r["source"], r["size"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    named.sort(key=lambda s: (s[0] is None, s[0] or ""))
    sizes = [size for _, size in named]
    shares = targets(sizes, [weights[i % len(weights)] for i in range(len(named))], total_share * sum(sizes))
    widths = [min(block_words, max(1, size // MIN_BLOCKS)) for size in sizes]
    sources = spark.createDataFrame(
        [(name, i, size, share, width) for i, ((name, size), share, width) in enumerate(zip(named, shares, widths))],
        "name string, source_no long, source_size long, target double, width long")
    figures = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "_row", "_copy", "source", "size", "source_size", "target")

    blocks = np.array([-(-size // width) for size, width in zip(sizes, widths)], np.int64)
    whole = [int(share // size) if size else 0 for share, size in zip(shares, sizes)]
    quotas = np.array([w * n + min(round((share - w * size) / width), n if w < MAX_PASSES else 0)
                       for w, n, share, size, width in zip(whole, blocks.tolist(), shares, sizes, widths)], np.int64)
    slots = (spark.range(-(-int(quotas.sum()) // SHARD_BLOCKS))
             .mapInArrow(_draw_counts(quotas, blocks, SHARD_BLOCKS, seed),
                         "shard long, source_no long, blocks long, first long, last long")
             .select("shard", "source_no", "blocks", "last", F.explode(F.expr("sequence(first, last, 4096)")).alias("first"))
             .repartition("source_no", "first")
             .select("shard", "source_no", "blocks",
                     F.explode(F.sequence("first", F.least("last", F.col("first") + 4095))).alias("drawn"))
             .mapInArrow(_draw_blocks(seed), "shard long, source_no long, pass long, block long"))

    width, begin, end = F.col("width"), F.col("begin"), F.col("begin") + F.col("size")
    start = F.greatest(begin, F.col("block") * width)
    parts = (_placed(sized, sources)
             .withColumn("block", F.explode(F.sequence(F.floor(begin / width), F.floor((end - 1) / width))))
             .select("source_no", "block", "doc_id", "_row", "_copy", "begin", (start - begin).alias("first_word"),
                     (F.least(end, (F.col("block") + 1) * width) - start).alias("n_words")))
    # Both sides are made by expanding small tables, whose size says nothing about theirs:
    # without the hint, Spark would broadcast a side that grows with the corpus.
    return slots.join(parts.hint("merge"), ["source_no", "block"]), figures


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by the parts that the mix takes, in reading order."""
    word = re.compile(WORD)
    for batch in batches:
        texts = []
        for text, size, parts in zip(*(batch[c].to_pylist() for c in ("text", "_size", "_parts"))):
            parts = sorted((p["first_word"], p["n_words"]) for p in parts)
            if sum(n for _, n in parts) < size:
                at = [m.start() for m in word.finditer(text)] + [len(text)]
                text = "".join(text[at[first] if first else 0:at[first + n]] for first, n in parts)
            texts.append(text)
        yield batch.drop_columns(["text", "_size", "_parts"]).append_column("text", pa.array(texts, pa.string()))


def mixed_documents(documents: DataFrame, weights: Sequence[float], total_share: float = 1.5) -> DataFrame:
    """The mix as rows of ``documents``: one per document and pass that takes words of it.

    ``text`` holds the words taken in that pass with the white space around
    them, so a document taken whole keeps its text; ``n_chars`` is its length.
    Column names that start with an underscore are reserved.
    """
    mix, figures = mixed_blocks(documents, weights, total_share)
    taken = mix.groupBy("_row", "_copy", "pass").agg(
        F.collect_list(F.struct("first_word", "n_words")).alias("parts"))
    passes = taken.groupBy("_row", "_copy").agg(F.collect_list("parts").alias("_passes"))
    rows = documents.select("*", word_count(F.col("text")).alias("_size"), _row_hash())
    # Numbering equal rows shuffles all texts once more, so it's left out where there are none.
    rows = rows.withColumn("_copy", F.lit(1)) if figures.where("_copy > 1").isEmpty() else _numbered(rows)
    rows = (rows.join(passes, ["_row", "_copy"])
            .withColumn("_parts", F.explode("_passes")).select(*documents.columns, "_size", "_parts"))
    kept = [c for c in documents.columns if c != "text"]
    schema = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in kept)
    cut = rows.mapInArrow(_cut, f"{schema}, text string")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def document_shares_of_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with the targets."""
    mix, figures = mixed_blocks(spark.read.parquet(f"{source_dir}/documents.parquet"), (3, 1, 2))
    taken = mix.groupBy("_row", "_copy").agg(F.sum("n_words").alias("taken"))
    return (figures.join(taken, ["_row", "_copy"], "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
