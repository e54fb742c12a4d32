"""Rendering conversations after the cheapest repair of their turns.

A legal conversation may open with a system turn, then user and assistant turns
alternate, the user first. Each given turn is either kept, given another role,
or merged into the turn before it; empty turns may be inserted where one is
missing. Dynamic programming over the automaton of legal turns finds the
cheapest combination, and the repaired turns are rendered with role markers.

A conversation of any length is cut into blocks of turns. A block is summarised
by the cost of getting from each state to each other state; the cheapest path
through the summaries fixes the states between blocks, and every block is then
repaired by itself. A turn's rendering holds the marks that close the turn
before it, so no merged turn ever has to be gathered into one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.llm.runs import whole_groups
from plateau.session import stage_table

ROLES = ("system", "user", "assistant")
START = 3                       # the state before any turn; otherwise a state is the last turn's role
MERGE, RELABEL, INSERT = 1.0, 2.5, 2.0
# Roles that may follow each state, and the empty turns that bridge any other step.
FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
BLOCK_TURNS = 1024
OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"

Step = tuple[float, bool, tuple[int, ...], int]


@cache
def steps(state: int, given: int) -> tuple[Step, ...]:
    """Ways to place a turn: cost, whether it merges, roles inserted before it, its role.

    ``given`` is the turn's role, or -1 for a missing or unknown one, which may
    take any role at no cost.
    """
    found = []
    for role in range(3):
        relabel = 0.0 if given in (role, -1) else RELABEL
        if state == role:
            found.append((MERGE + relabel, True, (), role))
        if role in FOLLOWS[state]:
            found.append((relabel, False, (), role))
        else:
            for between in FOLLOWS[state]:
                if role in FOLLOWS[between] and between != 0:
                    found.append((INSERT + relabel, False, (between,), role))
    return tuple(found)


def repair(given: list[int], entry: int, leave: int | None = None) -> list[Step]:
    """The cheapest steps for a run of turns from state ``entry``, ending in ``leave`` if given."""
    costs, back = {entry: 0.0}, []
    for role in given:
        best: dict[int, tuple[float, int, Step]] = {}
        for state, cost in costs.items():
            for step in steps(state, role):
                total = cost + step[0]
                if step[3] not in best or total < best[step[3]][0]:
                    best[step[3]] = (total, state, step)
        back.append(best)
        costs = {state: total for state, (total, _, _) in best.items()}
    state = min(costs, key=lambda s: (costs[s], s)) if leave is None else leave
    path = []
    for best in reversed(back):
        _, before, step = best[state]
        path.append(step)
        state = before
    return path[::-1]


def block_costs(given: list[int]) -> np.ndarray:
    """Cost from each state before a run of turns to each state after it."""
    costs = np.full((4, 4), np.inf)
    np.fill_diagonal(costs, 0)
    tables: dict[int, np.ndarray] = {}
    for role in given:
        if role not in tables:
            table = np.full((4, 4), np.inf)
            for state in range(4):
                for cost, _, _, after in steps(state, role):
                    table[state, after] = min(table[state, after], cost)
            tables[role] = table
        costs = (costs[:, :, None] + tables[role][None]).min(axis=1)
    return costs


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_groups(batches, ("conv_id", "block")):
        roles, ends = table["role_no"].to_pylist(), [*starts[1:].tolist(), table.num_rows]
        costs = [block_costs(roles[a:b]).ravel() for a, b in zip(starts.tolist(), ends)]
        yield pa.RecordBatch.from_arrays(
            [table["conv_id"].combine_chunks().take(pa.array(starts)), table["block"].combine_chunks().take(pa.array(starts)),
             pa.array(costs, pa.list_(pa.float64()))], ["conv_id", "block", "costs"])


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states before and after each block on the cheapest way through all blocks."""
    for table, starts in whole_groups(batches, ("conv_id",)):
        entries, leaves, last = [], [], []
        costs = np.array(table["costs"].to_pylist()).reshape(-1, 4, 4)
        for begin, end in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows]):
            reached, back = np.array([np.inf, np.inf, np.inf, 0.0]), []
            for block in costs[begin:end]:
                total = reached[:, None] + block
                back.append(total.argmin(axis=0))
                reached = total.min(axis=0)
            states = [int(reached.argmin())]
            for choice in reversed(back):
                states.append(int(choice[states[-1]]))
            states.reverse()
            entries += states[:-1]
            leaves += states[1:]
            last += [False] * (end - begin - 1) + [True]
        yield pa.RecordBatch.from_arrays(
            [table["conv_id"].combine_chunks(), table["block"].combine_chunks(), pa.array(entries, pa.int32()),
             pa.array(leaves, pa.int32()), pa.array(last)], ["conv_id", "block", "entry", "leave", "closes"])


def _rendered(step: Step, text: str, first: bool) -> str:
    _, merges, inserted, role = step
    if merges:
        return "\n" + text
    empties = "".join(OPEN.format(ROLES[r]) + CLOSE for r in inserted)
    return ("" if first else "\n" + CLOSE) + empties + OPEN.format(ROLES[role]) + text


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_groups(batches, ("conv_id", "block")):
        columns = {c: table[c].to_pylist() for c in ("role_no", "text", "entry", "leave", "closes")}
        roles, inserted, merged, rendered = [], [], [], []
        for begin, end in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows]):
            entry = columns["entry"][begin]
            path = repair(columns["role_no"][begin:end], entry, columns["leave"][begin])
            for i, step in enumerate(path):
                piece = _rendered(step, columns["text"][begin + i] or "", entry == START and i == 0)
                if columns["closes"][begin] and i == len(path) - 1:
                    piece += "\n" + CLOSE
                roles.append(ROLES[step[3]])
                inserted.append(len(step[2]))
                merged.append(step[1])
                rendered.append(piece)
        yield pa.RecordBatch.from_arrays(
            [table["conv_id"].combine_chunks(), table["turn"].combine_chunks(), pa.array(roles), pa.array(merged),
             pa.array(inserted, pa.int32()), pa.array(rendered)],
            ["conv_id", "turn", "role", "merged", "inserted", "rendered"])


def rendered_turns(conversations: DataFrame) -> DataFrame:
    """One row per given turn: its repaired ``role``, whether it is ``merged``
    into the turn before, the empty turns ``inserted`` before it, and its
    ``rendered`` text. Joined in order of ``turn``, the renderings of a
    conversation are its whole formatted text.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Roles are compared without case and outer blanks; a
    NULL or unknown role takes whichever fits best. A NULL text is an empty
    turn. Rows equal in all four columns are one turn; turns with the same
    number follow each other by role and text, and a NULL number comes last.
    Rows without ``conv_id`` belong to no conversation and are left out.
    """
    name = F.lower(F.btrim(F.col("role").cast("string")))
    number = F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1))
    turns = stage_table(conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        (F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), name), F.lit(0)) - 1).cast("int").alias("role_no"),
        F.col("text").cast("string").alias("text"),
        F.floor(number / BLOCK_TURNS).alias("block")).distinct(), "turns")
    order = ("conv_id", "block", "turn", "role_no", "text")
    by_turn = [F.col(c).asc_nulls_last() if c == "turn" else F.col(c) for c in order]
    summaries = (turns.repartition("conv_id", "block").sortWithinPartitions(*by_turn)
                 .select("conv_id", "block", "role_no")
                 .mapInArrow(_summaries, "conv_id long, block long, costs array<double>"))
    borders = stage_table(summaries.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
        _borders, "conv_id long, block long, entry int, leave int, closes boolean"), "borders")
    return (turns.join(borders, ["conv_id", "block"]).repartition("conv_id", "block").sortWithinPartitions(*by_turn)
            .mapInArrow(_render, "conv_id long, turn long, role string, merged boolean, inserted int, rendered string"))


def formatted_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every turn of every conversation, repaired and rendered."""
    return rendered_turns(spark.read.parquet(f"{source_dir}/conversations.parquet"))
