"""Token counts that follow edits without encoding whole documents again.

Each document keeps a segment tree over its text. A leaf is a stretch of some
hundred characters that starts with white space after a character that is none;
the tokeniser always starts a new piece there, so leaves are encoded by
themselves and their token counts add up to the document's. Every inner node
holds the characters and tokens below it.

An edit descends by character sums to the leaves it touches. If it changes a
leaf's edge so that the rule above no longer holds there, the neighbouring leaf
joins as context. Only this region is encoded again, and only the sums on its
paths to the root are updated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateau.llm.byte_bpe import ByteBpe, codec, rank_file

LEAF_CHARS = 256
_CUT = regex.compile(r"(?<=\S)\s")


def _cuts(text: str, leaf_chars: int) -> list[str]:
    """``text`` in leaves of ``leaf_chars`` characters or a little more."""
    leaves, start = [], 0
    while len(text) - start > leaf_chars:
        cut = _CUT.search(text, start + leaf_chars)
        if cut is None:
            break
        leaves.append(text[start:cut.start()])
        start = cut.start()
    leaves.append(text[start:])
    return leaves


class TokenTree:
    """Segment tree of characters and tokens over one text.

    ``sums`` has a row (characters, tokens) per node: the root is row 1, the
    children of row n are rows 2n and 2n + 1, and the leaves fill the last half.
    """

    def __init__(self, codec: ByteBpe, text: str, sums: np.ndarray | None = None, leaf_chars: int = LEAF_CHARS):
        self.codec, self.text, self.leaf_chars, self.encoded_chars = codec, text, leaf_chars, 0
        if sums is None:
            self._build()
        else:
            self.sums, self.width = sums, len(sums) // 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _build(self) -> None:
        leaves = _cuts(self.text, self.leaf_chars)
        self.width = 1 << (len(leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), dtype=np.int64)
        for i, leaf in enumerate(leaves):
            self.sums[self.width + i] = self._measured(leaf)
        for node in range(self.width - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    def _measured(self, leaf: str) -> tuple[int, int]:
        self.encoded_chars += len(leaf)
        return len(leaf), self.codec.count(leaf)

    def _leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if char >= start + self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters ``start`` to ``end`` (cut to the text's length)."""
        size = len(self.text)
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        first, low = self._leaf_at(start)
        last, high = self._leaf_at(max(end - 1, start))
        high += int(self.sums[self.width + last, 0])
        self.text = self.text[:start] + replacement + self.text[end:]
        high += len(replacement) - (end - start)
        while low > 0 and not (low < high and self.text[low].isspace() and not self.text[low - 1].isspace()):
            first -= 1
            low -= int(self.sums[self.width + first, 0])
        while high < len(self.text) and not (self.text[high].isspace() and not self.text[high - 1].isspace()):
            last += 1
            high += int(self.sums[self.width + last, 0])
        leaves = _cuts(self.text[low:high], self.leaf_chars)
        if len(leaves) > last - first + 1 and high - low > 4 * self.leaf_chars * (last - first + 1):
            self._build()
            return
        leaves[last - first:] = ["".join(leaves[last - first:])]
        changed = range(self.width + first, self.width + last + 1)
        for node, leaf in zip(changed, [*leaves, *[""] * len(changed)]):
            self.sums[node] = self._measured(leaf)
        nodes = set(changed)
        while nodes != {1}:
            nodes = {max(1, node // 2) for node in nodes}
            for node in nodes:
                if node < self.width:
                    self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]


_TREE = "doc_id long, text string, sums array<long>"


def token_trees(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``text``, ``sums`` (the tree's rows, flattened) and every other column.

    ``documents`` needs ``doc_id`` and ``text``. A NULL text counts as empty.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(rank_file(documents.sparkSession, ranks_path))
    others = [c for c in documents.columns if c not in ("doc_id", "text", "sums")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            sums = [TokenTree(codec(ranks.value), text).sums.ravel() for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), pa.array(sums, pa.list_(pa.int64())),
                 *(batch[c] for c in others)], ["doc_id", "text", "sums", *others])

    kinds = "".join(f", `{c}` {documents.schema[c].dataType.simpleString()}" for c in others)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                            *others).mapInArrow(run, _TREE + kinds)


def edited_trees(trees: DataFrame, ranks_path: str) -> DataFrame:
    """Apply each document's ``edits`` to its text and tree.

    ``trees`` comes from :func:`token_trees` and has the column ``edits``, an
    array of ``start``, ``end`` (characters of the text as the edits before
    leave it) and ``replacement``; NULL means none. Returns ``doc_id``,
    ``text``, ``sums``, ``tokens_before``, ``tokens`` and ``encoded_chars``,
    the characters that had to be encoded again.
    """
    ranks = trees.sparkSession.sparkContext.broadcast(rank_file(trees.sparkSession, ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, sums, edits in zip(*(batch[c].to_pylist() for c in ("text", "sums", "edits"))):
                tree = TokenTree(codec(ranks.value), text, np.array(sums, np.int64).reshape(-1, 2))
                before = tree.tokens
                for e in edits or ():
                    tree.edit(e["start"] or 0, e["end"] or 0, e["replacement"] or "")
                rows.append((tree.text, tree.sums.ravel(), before, tree.tokens, tree.encoded_chars))
            texts, sums, *counts = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), pa.array(sums, pa.list_(pa.int64())),
                 *(pa.array(c, pa.int64()) for c in counts)],
                ["doc_id", "text", "sums", "tokens_before", "tokens", "encoded_chars"])

    return trees.select("doc_id", "text", "sums", "edits").mapInArrow(
        run, _TREE + ", tokens_before long, tokens long, encoded_chars long")
