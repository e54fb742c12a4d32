"""Comparing the rows that share a key, inside tasks and in bounded blocks.

A key may hold any number of rows. :func:`in_blocks` cuts a large one into
blocks and gives every two blocks a group of their own, so that each pair of
rows meets in some group and no group exceeds two blocks. :func:`spanning_links`
then searches a group breadth first and reports only links that join something
new: a group of n rows yields fewer than n links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, key: str, size: str, row_id: str, block_rows: int) -> DataFrame:
    """Rows sorted by groups ``(key, _left, _right)`` of at most about two blocks.

    ``size`` is a column with the number of rows of the key.
    """
    blocks = F.ceil(F.col(size) / F.lit(block_rows)).cast("int")
    own = F.pmod(F.xxhash64(row_id), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda other: (other != own) | (blocks == 1))
    paired = rows.select("*", F.explode(F.transform(others, lambda other: F.struct(
        F.least(own, other).alias("_left"), F.greatest(own, other).alias("_right")))).alias("_pair"))
    return (paired.select(*rows.columns, "_pair.*").repartition(key, "_left", "_right")
            .sortWithinPartitions(key, "_left", "_right"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no group is cut: a table and its groups' first rows."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        starts = _group_starts(table, keys)
        if held and _row_key(held[-1], -1, keys) != _row_key(table, 0, keys):
            ready = pa.concat_tables(held).combine_chunks()
            yield ready, _group_starts(ready, keys)
            held = []
        if held and len(starts) == 1:
            held.append(table)
            continue
        if len(starts) > 1:
            ready = pa.concat_tables([*held, table.slice(0, starts[-1])]).combine_chunks()
            yield ready, _group_starts(ready, keys)
        held = [table.slice(starts[-1])]
    if held:
        ready = pa.concat_tables(held).combine_chunks()
        yield ready, _group_starts(ready, keys)


def _row_key(table: pa.Table, row: int, keys: tuple[str, ...]) -> tuple:
    return tuple(table[k][row].as_py() for k in keys)


def _group_starts(table: pa.Table, keys: tuple[str, ...]) -> np.ndarray:
    changed = np.zeros(table.num_rows, dtype=bool)
    changed[0] = True
    for k in keys:
        values = table[k].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected among rows 0 to ``count`` - 1.

    ``linked(row, others)`` gives those of ``others`` that link with ``row``.
    """
    unseen = np.arange(count)
    while len(unseen) > 1:
        frontier, unseen = [int(unseen[0])], unseen[1:]
        while frontier and len(unseen):
            row = frontier.pop()
            found = linked(row, unseen)
            if len(found):
                yield from ((row, other) for other in found.tolist())
                frontier += found.tolist()
                unseen = np.setdiff1d(unseen, found, assume_unique=True)
