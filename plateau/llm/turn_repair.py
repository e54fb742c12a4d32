"""Repairing the structure of damaged conversations at the least cost.

A sound conversation may open with a system turn, then user and assistant turns
alternate and the assistant has the last word. Each given turn is kept (K), given
the role of user or assistant (R) or deleted (D); empty turns may be inserted (I).
Blank turns and turns that repeat an earlier one must go. The edits of a
conversation form a lattice: a node says how many turns are dealt with and which
role came last, an edge is one edit.

Dijkstra's search runs over the lattice from both ends at once. It goes on until no
cheaper or equally cheap path can be left, and of all places where the two searches
meet at the least cost it takes the one with the smallest list of edits.

Turns are sorted into blocks of rows, so that a conversation of any length spreads
over many tasks. Each block is searched between all states that may lie at its ends,
and the cheapest way through the blocks of a conversation is put together from the
results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateau.llm.runs import whole_groups
from plateau.llm.text import has_word
from plateau.session import drop_staged, stage_table

RELABEL, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
BLOCK_BITS = 10                 # a block has up to 2**10 turns

# States: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
ENDS = (START, ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua"
LEGAL = {"su", "ua", "au"}

# What the search needs to know of a turn: its role, whether it must go, whether it breaks off.
Turn = tuple[int, bool, bool]
Edit = tuple[int, str, int, int]
INSERTS = tuple((before, "I", INSERT, after) for before, roles in FOLLOWS.items() for after in roles if after in NAMES)


@cache
def edits(turn: Turn) -> tuple[Edit, ...]:
    """Edits that deal with a turn: state before, letter, cost, state after."""
    role, must_go, breaks_off = turn
    found = [(state, "D", DELETE, state) for state in FOLLOWS]
    if not must_go:
        for before, roles in FOLLOWS.items():
            found += [(before, "K", UNFINISHED * breaks_off, after) for after in roles if after == role]
            found += [(before, "R", RELABEL + UNFINISHED * breaks_off, after) for after in roles
                      if after in NAMES and after != role]
    return tuple(found)


@cache
def _moves(turn: Turn | None, side: int) -> dict[int, list[tuple[str, int, int]]]:
    """Letter, cost and next state by state, forwards (side 0) or backwards (side 1)."""
    moves: dict[int, list[tuple[str, int, int]]] = {state: [] for state in FOLLOWS}
    for before, letter, cost, after in INSERTS if turn is None else edits(turn):
        here, there = (after, before) if side else (before, after)
        moves[here].append((letter, cost, there))
    return moves


def cheapest_edits(turns: list[Turn], entry: int, leave: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits from state ``entry`` to one of ``leave``.

    Of equally cheap ones, the letters that sort first; None if there is no way.
    """
    count = len(turns)
    labels = ({(0, entry): (0, "")}, {(count, state): (0, "") for state in leave})
    heaps = ([(0, 0, entry)], [(0, 0, state) for state in leave])
    settled: tuple[set, set] = (set(), set())
    best = inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0] < heaps[0][0])
        # Of equal costs, fewer turns go first: an edit without cost then never improves a settled node.
        cost, done, state = heappop(heaps[side])
        place = count - done if side else done
        if (place, state) in settled[side]:
            continue
        settled[side].add((place, state))
        letters = labels[side][place, state][1]
        for step in (0, 1):
            if step and done == count:
                continue
            turn = turns[place - side] if step else None
            there = place - step if side else place + step
            for letter, price, after in _moves(turn, side)[state]:
                label = (cost + price, letter + letters if side else letters + letter)
                if label < labels[side].get((there, after), (inf,)):
                    labels[side][there, after] = label
                    heappush(heaps[side], (label[0], done + step, after))
                    best = min(best, label[0] + labels[1 - side].get((there, after), (inf,))[0])
    return min(((label[0] + labels[1][node][0], label[1] + labels[1][node][1])
                for node, label in labels[0].items() if node in labels[1]), default=None)


def _ends(starts, total: int) -> list[tuple[int, int]]:
    return list(zip(starts.tolist(), [*starts[1:].tolist(), total]))


BLOCK_PATHS = ("conv_id long, block long, entry int, leave int, cost long, audit string, first string, last string, "
               "illegal long")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of every block between all states that its ends may have."""
    for table, starts in whole_groups(batches, ("conv_id", "block")):
        columns = {c: table[c].to_pylist() for c in table.column_names}
        rows = []
        for begin, end in _ends(starts, table.num_rows):
            initials = columns["initial"][begin:end]
            turns = [(INITIALS.find(initial) + 1 if initial else START, *flags) for initial, *flags in zip(
                initials, columns["must_go"][begin:end], columns["breaks_off"][begin:end])]
            illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
            for entry in (START,) if columns["opens"][begin] else FOLLOWS:
                for leave in (ENDS,) if columns["closes"][begin] else ((state,) for state in FOLLOWS):
                    found = cheapest_edits(turns, entry, leave)
                    if found:
                        rows.append((columns["conv_id"][begin], columns["block"][begin], entry, leave[-1], *found,
                                     initials[0], initials[-1], illegal))
        yield _batch(rows, BLOCK_PATHS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


CHOSEN = "conv_id long, block long, entry int, cost long, audit string, illegal long"


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest way through all blocks of each conversation, block by block."""
    for table, starts in whole_groups(batches, ("conv_id",)):
        columns, rows = [table[c].to_pylist() for c in table.column_names], []
        for begin, end in _ends(starts, table.num_rows):
            paths = list(zip(*(column[begin:end] for column in columns)))
            # By state: cost and letters so far, and the chain of blocks that lead there.
            reached, last = {START: (0, "", None)}, None
            for _, block in groupby(paths, lambda path: path[1]):
                after: dict[int, tuple] = {}
                for conv_id, number, entry, leave, cost, audit, first, final, illegal in block:
                    if entry in reached:
                        before = reached[entry]
                        total = (before[0] + cost, before[1] + audit)
                        if leave not in after or total < after[leave][:2]:
                            border = int(last is not None and last + first not in LEGAL)
                            after[leave] = (*total, (before[2], (conv_id, number, entry, cost, audit, illegal + border)))
                reached, last = after, final
            chain = min(reached.values(), key=lambda path: path[:2])[2]
            while chain:
                chain, row = chain
                rows.append(row)
        yield _batch(rows, CHOSEN)


REPAIRED = "conv_id long, block long, place int, edit string, role string, text string"


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of each block after its edits, inserted ones included."""
    for table, starts in whole_groups(batches, ("conv_id", "block")):
        columns, rows = {c: table[c].to_pylist() for c in table.column_names}, []
        for begin, _ in _ends(starts, table.num_rows):
            state, at = columns["entry"][begin], begin
            for place, edit in enumerate(columns["audit"][begin]):
                if edit == "K":
                    state, role = INITIALS.index(columns["role"][at][0]) + 1, columns["role"][at]
                elif edit != "D":
                    state = FOLLOWS[state][-1]
                    role = NAMES[state]
                if edit != "D":
                    rows.append((columns["conv_id"][begin], columns["block"][begin], place, edit, role,
                                 "" if edit == "I" else columns["text"][at]))
                at += edit != "I"
        yield _batch(rows, REPAIRED)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, read as a stream sorted by conversation."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        rows = []
        for conv_id, lines in groupby(zip(*(batch[c].to_pylist() for c in ("conv_id", "line"))), lambda row: row[0]):
            text = "\n".join(line for _, line in lines)
            if conv_id == current:
                text = "\n" + text
            else:
                if current is not None:
                    rows.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            digest.update(text.encode())
        yield _batch(rows, "conv_id long, repaired_sha256 string")
    if current is not None:
        yield _batch([(current, digest.hexdigest())], "conv_id long, repaired_sha256 string")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """The turns with their place ``seq`` in the order of all conversations, and its ``block``.

    Turns follow each other by ``turn``, a NULL number first; equal numbers by role
    and text. A NULL role or text counts as one space.
    """
    blank_if_null = {c: F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text")}
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(value.alias(c) for c, value in blank_if_null.items()), F.monotonically_increasing_id().alias("given"))
    order = ("conv_id", "turn", "role", "text", "given")
    return (turns.repartitionByRange(*order).sortWithinPartitions(*order).drop("given")
            .withColumn("seq", F.monotonically_increasing_id()).withColumn("block", F.shiftright("seq", BLOCK_BITS)))


def turn_faults(turns: DataFrame) -> DataFrame:
    """For each of :func:`ordered_turns` its first fault: ``blank`` (no word),
    ``duplicate`` (role and text of an earlier turn of the conversation),
    ``truncated`` (the last character is no full stop, exclamation or question
    mark) or NULL; texts are left out."""
    marked = turns.select(
        "conv_id", "seq", "block", "turn", F.substring("role", 1, 1).alias("initial"),
        F.unhex(F.md5(F.concat_ws("\n", "role", "text").cast("binary"))).alias("digest"),
        (~has_word(F.col("text"))).alias("_blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("_open"))
    first = marked.groupBy("conv_id", "digest").agg(F.min("seq").alias("first_seq"))
    return marked.join(first, ["conv_id", "digest"]).select(
        "conv_id", "seq", "block", "turn", "initial",
        F.when(F.col("_blank"), "blank").when(F.col("seq") > F.col("first_seq"), "duplicate")
        .when(F.col("_open"), "truncated").alias("fault"))


def _count_of(fault: str):
    return F.count_if(F.col("fault") == fault).alias(fault)


def repair_report(conversations: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the result.

    ``gaps`` counts missing turn numbers between the smallest and the largest;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    ``illegal`` counts neighbouring turns whose roles may not follow each other.
    ``cost`` and ``audit`` (the letters K, R, D and I in order) describe the edits,
    ``repaired_sha256`` the repaired turns as ``role:text`` lines.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. NULLs are treated as :func:`ordered_turns` says; repeated
    rows are duplicates; rows without ``conv_id`` are left out. Conversations of
    ``expected`` (column ``conv_id``) without a turn get zeros, no edits and the
    digest of an empty text. An empty table gives no other rows.
    """
    turns = stage_table(ordered_turns(conversations), "ordered-turns")
    faults = stage_table(turn_faults(turns), "turn-faults")
    numbers = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    totals = stage_table(faults.groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).alias("gaps"), *map(_count_of, ("blank", "duplicate", "truncated")),
        F.min("block").alias("_first"), F.max("block").alias("_last")), "conversation-totals")
    paths = (faults.join(totals.select("conv_id", "_first", "_last"), "conv_id").select(
        "conv_id", "block", "seq", "initial", F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("must_go"),
        F.coalesce(F.col("fault") == "truncated", F.lit(False)).alias("breaks_off"),
        (F.col("block") == F.col("_first")).alias("opens"), (F.col("block") == F.col("_last")).alias("closes"))
        .repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "seq").mapInArrow(_search, BLOCK_PATHS))
    chosen = stage_table(paths.repartition("conv_id").sortWithinPartitions("conv_id", "block")
                         .mapInArrow(_choose, CHOSEN), "chosen-edits")
    repaired = (turns.join(chosen.select("conv_id", "block", "entry", "audit"), ["conv_id", "block"])
                .repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "seq")
                .select("conv_id", "block", "entry", "audit", "role", "text").mapInArrow(_apply, REPAIRED))
    digests = (repaired.select("conv_id", "block", "place", F.concat("role", F.lit(":"), "text").alias("line"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "block", "place")
               .mapInArrow(_digests, "conv_id long, repaired_sha256 string"))
    letters = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "audit"))), lambda b: b["audit"]), "")
    edited = chosen.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), letters.alias("audit"))
    found = totals.join(edited, "conv_id").join(digests, "conv_id", "left")
    if expected is not None:
        found = expected.select(F.col("conv_id").cast("long").alias("conv_id")).where(
            "conv_id IS NOT NULL").distinct().join(found, "conv_id", "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    result = stage_table(found.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")), "repairs")
    drop_staged(turns, faults, totals, chosen)
    return result
