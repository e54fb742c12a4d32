"""Byte-level BPE encoding and decoding by tree reduction.

Encoding a text is a reduction over its halves: each half is encoded by itself,
and joining two neighbours only re-encodes a window around their seam. The
split pattern cuts a text into pieces from left to right, and where a piece
ends depends on nothing before its start. So once a piece that starts left of
the seam and one of the right half's own pieces end at the same place, all
tokens after that place stay as they are. The window grows until this holds.
On the left the window starts two pieces before the seam, since the pattern
looks at most one character past the white space after a piece.

Decoding concatenates the bytes of the tokens up the same kind of tree.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1 << 14
WINDOW_CHARS = 64


@dataclass(frozen=True)
class Encoded:
    """Tokens of the characters ``start`` to ``end`` of a text, and where their pieces end."""
    start: int
    end: int
    ends: np.ndarray
    ids: np.ndarray


def read_ranks(lines: Iterator[bytes]) -> dict[bytes, int]:
    """Token ranks from lines of a base64 token and its rank."""
    return {b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteBpe:
    """Encoder and decoder for one table of token ranks."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._pieces = regex.compile(SPLIT_PATTERN)
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._leaf = leaf_chars

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text), dtype=np.uint32)

    def count(self, text: str) -> int:
        """How many tokens a text has."""
        return len(self._encoding.encode_ordinary(text))

    def _ends(self, text: str, start: int, end: int) -> np.ndarray:
        return np.fromiter((m.end() for m in self._pieces.finditer(text, start, end)), np.int64)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text (uint32)."""
        if len(text) <= self._leaf:
            return self._ids(text)
        return self._reduce(text, 0, len(text)).ids

    def _reduce(self, text: str, start: int, end: int) -> Encoded:
        if end - start <= self._leaf:
            return Encoded(start, end, self._ends(text, start, end), self._ids(text[start:end]))
        middle = (start + end) // 2
        return self.join(text, self._reduce(text, start, middle), self._reduce(text, middle, end))

    def join(self, text: str, left: Encoded, right: Encoded) -> Encoded:
        """The tokens of two neighbouring stretches of ``text`` taken as one."""
        begin = int(left.ends[-3]) if len(left.ends) > 2 else left.start
        window = WINDOW_CHARS
        while True:
            stop = min(right.end, right.start + window)
            seam = self._ends(text, begin, stop)
            # A piece is certain once the two characters after it are in view.
            certain = seam if stop == right.end else seam[seam <= stop - 2]
            common = np.intersect1d(certain[certain > right.start], right.ends, assume_unique=True).tolist()
            # After white space a cut could change the piece before it, so the seam ends elsewhere.
            at = next((end for end in common if end == right.end or not text[end - 1].isspace()), None)
            if at is not None:
                break
            window *= 2
        kept = len(left.ids) - len(self._ids(text[begin:left.end]))
        passed = len(self._ids(text[right.start:at]))
        return Encoded(
            left.start, right.end,
            np.concatenate([left.ends[left.ends <= begin], seam[seam <= at], right.ends[right.ends > at]]),
            np.concatenate([left.ids[:kept], self._ids(text[begin:at]), right.ids[passed:]]))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a sequence of ids."""
        if len(ids) <= self._leaf:
            return b"".join(map(self._bytes.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@cache
def codec(ranks_file: bytes) -> ByteBpe:
    """The encoder of a rank file's content, kept by each worker for later batches."""
    return ByteBpe(read_ranks(iter(ranks_file.splitlines())))


def rank_file(spark: SparkSession, path: str) -> bytes:
    """The content of a rank file, which every task gets with its function."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encoded_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (array of int): the tokens of every whole text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A
    NULL text counts as empty and has no tokens. Repeated rows stay repeated.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(rank_file(documents.sparkSession, ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks.value)
        for batch in batches:
            ids = [bpe.encode(text or "") for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate(ids).view(np.int32) if ids else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(ends, flat)], ["doc_id", "ids"])

    return documents.selectExpr("cast(doc_id AS long) doc_id", "cast(text AS string) text").mapInArrow(
        run, "doc_id long, ids array<int>")


def round_trips(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Token counts and digests of encoded documents: ``n_tokens``, ``ids_sha256``
    over the ids as little-endian 32-bit integers, ``decoded_sha256`` over the
    bytes that the ids decode to."""
    ranks = encoded.sparkSession.sparkContext.broadcast(rank_file(encoded.sparkSession, ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks.value)
        for batch in batches:
            lists = batch["ids"]
            ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
            ids = [flat[a:b].astype("<u4") for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([sha256(i.tobytes()).hexdigest() for i in ids]),
                 pa.array([sha256(bpe.decode(i)).hexdigest() for i in ids])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests_of_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return counts and digests."""
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trips(encoded_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), ranks_path), ranks_path)
