"""Near-duplicate embeddings by NN-descent.

Equal vectors are merged first. A first neighbour graph comes from random
projections: vectors sorted by the signs of their projections are compared with
those next to them, for several sets of projections. The graph then improves in
rounds that compare neighbours of neighbours. Edges below the cosine that two
vectors with a common duplicate must reach are not kept, since no path of
duplicates leads over them.

Duplicates found so far form groups. A list of closest neighbours fills up with
members of the vector's own group, so each vector has a second list for vectors
outside it, and links between groups join them whatever the lists hold. Within
a group all links are counted: vectors within half the duplicate angle of the
group's first one are known to be duplicates of each other, all others are
compared in blocks.

A pair without other neighbours is found by the projections alone, so their
number follows the rows per label. Recall is audited on vectors compared with
all others, until enough of them have few duplicates (members of large groups are easily
found and say nothing about small ones) or a fixed number of passes is made: where
duplicates are that rare, the number of projections vouches for them. While recall
is too low, more projections and rounds follow. No vector is audited twice and
duplicates that an audit finds are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateau.llm.components import components
from plateau.llm.runs import in_blocks, spanning_links, whole_groups
from plateau.session import stage_table

NEIGHBOURS = 10
PROJECTIONS = 6
LEAF_ROWS = 96
ROUNDS = 2
PAIR_RECALL = 0.999
AUDITED = 4096
AUDITED_SMALL = 200
AUDIT_BLOCK = 1024
AUDIT_PASSES = 4
LEAST_RECALL = 0.99
GROUP_BLOCK = 1024
_LINKS = "a long, b long, cosine double"


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long float lists as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 1))


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, ``unit``: vectors of length 1 in double precision.

    Left out are rows that can have no duplicate: a NULL id or label, and a
    vector that is NULL, empty or zero or has a NULL or non-finite component.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("v", F.abs))
    # Dividing by the largest component first keeps the squares in range.
    scaled = F.transform("v", lambda x: x / F.col("largest"))
    norm = F.sqrt(F.aggregate("s", F.lit(0.0), lambda total, x: total + x * x))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(value) > 0) & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), "label", value.alias("v"))
            .withColumn("largest", largest).where("largest > 0").withColumn("s", scaled).withColumn("norm", norm)
            .select("vec_id", "label", F.transform("s", lambda x: x / F.col("norm")).alias("unit")))


def merged_copies(vectors: DataFrame) -> DataFrame:
    """One row per distinct vector of a label: its smallest ``vec_id`` and the number of ``copies``."""
    return vectors.groupBy("label", "unit").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))


def _signs(seeds: range):
    """Codes of projection signs: vectors with a small angle mostly share leading bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _matrix(batch["unit"])
            for seed in seeds:
                planes = np.random.default_rng([seed, units.shape[1]]).standard_normal((units.shape[1], 62))
                codes = ((units @ planes) > 0) @ (1 << np.arange(61, -1, -1, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(codes), seed, np.int32)), batch["vec_id"], batch["label"], batch["unit"],
                     pa.array(codes, pa.int64())], ["seed", "vec_id", "label", "unit", "code"])
    return run


def _closest(ids: np.ndarray, cosines: np.ndarray, least: float, threshold: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Each row's closest others with at least the cosine ``least``.

    When duplicates fill a row's list, links that join all duplicates among the
    rows follow, and each row's closest others that no duplicates join it to.
    """
    def best(cosines: np.ndarray) -> tuple[np.ndarray, ...]:
        near = np.argsort(-cosines, axis=1)[:, :NEIGHBOURS]
        found = np.take_along_axis(cosines, near, axis=1)
        row, column = np.nonzero(found >= least)
        return ids[row], ids[near[row, column]], found[row, column]

    np.fill_diagonal(cosines, -2)
    yield best(cosines)
    linked = cosines >= threshold
    if (linked.sum(axis=1) >= NEIGHBOURS).any():
        group = np.arange(len(ids))
        joins = []
        for row, other in spanning_links(len(ids), lambda row, others: others[linked[row, others]]):
            group[other] = group[row]
            joins.append((row, other))
        row, other = np.array(joins).T
        yield ids[row], ids[other], cosines[row, other]
        yield best(np.where(group[:, None] == group[None], -2, cosines))


def _link_batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    a, b, cosine = (np.concatenate([f[i] for f in found]) if found else np.empty(0) for i in range(3))
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(cosine, pa.float64())],
                                      ["a", "b", "cosine"])


def projection_sets(label_rows: int, threshold: float) -> int:
    """Sets of projections that find a pair at the ``threshold`` with the probability ``PAIR_RECALL``.

    A pair meets in a leaf when its codes share the leading bits that narrow
    the ``label_rows`` vectors of its label down to half a leaf.
    """
    same_sign = 1 - math.acos(threshold) / math.pi
    met = same_sign ** math.log2(max(2 * label_rows / LEAF_ROWS, 2))
    return max(PROJECTIONS, math.ceil(math.log(1 - PAIR_RECALL) / math.log(1 - met)))


def _leaf_links(least: float, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ("seed", "label")):
            ids, units = table["vec_id"].to_numpy(), _matrix(table["unit"])
            for begin, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
                found = []
                for at in range(begin, max(end - LEAF_ROWS // 2, begin + 1), LEAF_ROWS // 2):
                    leaf = slice(at, min(at + LEAF_ROWS, end))
                    found += _closest(ids[leaf], units[leaf] @ units[leaf].T, least, threshold)
                yield _link_batch(found)
    return run


def _projected_links(units: DataFrame, seeds: range, least: float, threshold: float) -> DataFrame:
    """Close pairs among vectors next to each other in the order of their sign codes."""
    label = units.schema["label"].dataType.simpleString()
    coded = units.mapInArrow(_signs(seeds), f"seed int, vec_id long, label {label}, unit array<double>, code long")
    order = ["seed", "label", "code", "vec_id"]
    return (coded.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_leaf_links(least, threshold), _LINKS))


def _compared(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """Cosines of pairs ``a``, ``b`` of vectors with the same label."""
    side = [units.select(F.col("vec_id").alias(c), F.col("label").alias(f"label_{c}"), F.col("unit").alias(f"unit_{c}"))
            for c in ("a", "b")]
    product = F.aggregate(F.zip_with("unit_a", "unit_b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return (pairs.join(side[0], "a").join(side[1], "b").where("label_a = label_b")
            .select("a", "b", product.alias("cosine")))


def _kept_neighbours(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Each vector's closest neighbours inside and outside its group, from links in either direction."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))
    both = both.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    for end in ("a", "b"):
        side = groups.select(F.col("vec_id").alias(end), F.col("component").alias(f"group_{end}"))
        both = both.join(side, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    listed = Window.partitionBy("a", F.col("group_a") == F.col("group_b")).orderBy(F.desc("cosine"), "b")
    return both.withColumn("rank", F.row_number().over(listed)).where(F.col("rank") <= NEIGHBOURS).drop("rank")


def _groups(duplicates: DataFrame) -> DataFrame:
    return components(duplicates.select("a", "b")).withColumnRenamed("node", "vec_id")


def linked_groups(units: DataFrame, threshold: float, seeds: range,
                  known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Links ``a``, ``b``, ``cosine`` between close vectors, and the groups that duplicates form.

    ``known`` holds links of an earlier search. Every duplicate that was found
    counts for the groups; the neighbour lists only guide the search.
    """
    least = max(-1.0, 2 * threshold ** 2 - 1)
    links = stage_table(_projected_links(units, seeds, least, threshold), "links")
    links = links if known is None else links.unionByName(known)
    duplicates = links.where(F.col("cosine") >= threshold)
    groups = _groups(duplicates)
    for _ in range(ROUNDS):
        graph = stage_table(_kept_neighbours(links, groups), "neighbours")
        onward = graph.select(F.col("a").alias("via"), F.col("b").alias("c"), F.col("group_b").alias("group_c"))
        # Members of one group need no comparison: their links are counted later.
        pairs = (graph.select("a", "group_a", F.col("b").alias("via")).join(onward, "via").where("group_a <> group_c")
                 .select(F.least("a", "c").alias("a"), F.greatest("a", "c").alias("b")).distinct()
                 .join(graph.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"))
        closer = stage_table(_compared(pairs, units).where(F.col("cosine") >= least), "closer")
        duplicates = duplicates.unionByName(closer.where(F.col("cosine") >= threshold))
        links = graph.select("a", "b", "cosine").unionByName(closer)
    return links.unionByName(duplicates), _groups(duplicates)


def _group_counts(threshold: float):
    """Links of each member of a group to the members it meets in a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ("component", "_left", "_right")):
            ids, units = table["vec_id"].to_numpy(), _matrix(table["unit"])
            own, near, copies = (table[c].to_numpy() for c in ("own", "near", "copies"))
            left, right = table["_left"].to_numpy(), table["_right"].to_numpy()
            counts = np.zeros(len(ids), np.int64)
            for begin, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
                part = slice(begin, end)
                far = np.flatnonzero(~near[part])
                if not len(far):
                    continue
                linked = units[part][far] @ units[part].T >= threshold
                linked[np.arange(len(far)), far] = False
                if left[begin] != right[begin]:
                    # Members of one block meet in every group of that block; count them in one.
                    same = own[part][far][:, None] == own[part][None]
                    home = np.where(own[part] == 0, 1, 0)
                    other = np.where(own[part][far] == left[begin], right[begin], left[begin])
                    linked &= ~same | (other == home[far])[:, None]
                counts[part][far] = linked @ copies[part]
                counts[part] += np.where(near[part], copies[part][far] @ linked, 0)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts)], ["vec_id", "links"])
    return run


def link_counts(units: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``vec_id``, ``n_links`` for the members of groups (``vec_id``, ``component``).

    Counted are the copies of all linked members, without the member's own.
    """
    sizes = stage_table(groups.groupBy("component").agg(F.count(F.lit(1)).alias("_size")), "group-sizes")
    first = units.select(F.col("vec_id").alias("component"), F.col("unit").alias("first"))
    members = groups.join(sizes, "component").join(units, "vec_id").join(
        first.join(sizes.select("component"), "component"), "component")
    cosine = F.aggregate(F.zip_with("unit", "first", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    half = math.cos(math.acos(threshold) / 2) + 1e-9
    blocks = F.ceil(F.col("_size") / F.lit(GROUP_BLOCK)).cast("int")
    members = stage_table(members.select(
        "vec_id", "component", "_size", "unit", "copies", (cosine >= half).alias("near"),
        F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("own")), "members")
    near = stage_table(members.where("near").groupBy("component").agg(
        F.count(F.lit(1)).alias("n_near"), F.sum("copies").alias("near_copies")), "near")
    # Groups whose members all lie close together need no comparison at all.
    open_groups = near.join(sizes, "component").where("n_near < _size").select("component")
    compared = in_blocks(members.join(stage_table(open_groups, "open-groups"), "component"),
                         "component", "_size", "vec_id", GROUP_BLOCK).mapInArrow(
        _group_counts(threshold), "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))
    return (members.select("vec_id", "component", "near", "copies").join(near, "component").join(compared, "vec_id", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.when(
                F.col("near"), F.col("near_copies") - F.col("copies")).otherwise(0))
                    .alias("n_links")))


def _audit(sample: pa.Table, threshold: float):
    """Duplicates of sampled vectors: a link to each group that holds some, and their number ``n``."""
    ids, labels, groups = (sample[c].to_numpy() for c in ("vec_id", "label", "component"))
    known = _matrix(sample["unit"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, AUDIT_BLOCK):
                batch = whole.slice(at, AUDIT_BLOCK)
                others, other_labels, other_groups = (
                    batch[c].to_numpy(zero_copy_only=False) for c in ("vec_id", "label", "component"))
                cosines = known @ _matrix(batch["unit"]).T
                row, column = np.nonzero(cosines >= threshold)
                true = (labels[row] == other_labels[column]) & (ids[row] != others[column])
                row, column = row[true], column[true]
                if not len(row):
                    continue
                _, first, n = np.unique(np.stack([row, other_groups[column]]), axis=1, return_index=True, return_counts=True)
                row, column = row[first], column[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row]), pa.array(others[column]), pa.array(cosines[row, column]), pa.array(n, pa.int64()),
                     pa.array(groups[row] == other_groups[column])], ["a", "b", "cosine", "n", "joined"])
    return run


def audited_recall(units: DataFrame, groups: DataFrame, threshold: float, parts: int,
                   part: int = 0) -> tuple[float, int, list[DataFrame]]:
    """Share of their duplicates that audited vectors have in their group, on average.

    The vectors are dealt into ``parts``, which are compared with all vectors
    one after the other from ``part`` on, until ``AUDITED_SMALL`` vectors with
    at most ``NEIGHBOURS`` duplicates were met, in ``AUDIT_PASSES`` passes at most. Returned are the lower of the
    shares among those and among all, the next part, and the links between groups.
    """
    members = stage_table(units.join(groups, "vec_id", "left").select(
        "vec_id", "label", "unit", F.coalesce("component", "vec_id").alias("component")), "audited")
    missed, total, small = [], np.zeros(2), np.zeros(2)
    last = min(parts, part + AUDIT_PASSES)
    while part < last and small[0] < AUDITED_SMALL:
        sample = members.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow()
        part += 1
        if not sample.num_rows:
            continue
        found = stage_table(members.mapInArrow(_audit(sample, threshold), f"{_LINKS}, n long, joined boolean"), "audit")
        share = (F.sum(F.when(F.col("joined"), F.col("n")).otherwise(0)) / F.sum("n")).alias("share")
        few = F.col("n") <= NEIGHBOURS
        sums = found.groupBy("a").agg(share, F.sum("n").alias("n")).agg(
            F.count("share"), F.sum("share"), F.count_if(few), F.sum(F.when(few, F.col("share")))).first()
        total += [sums[0], sums[1] or 0]
        small += [sums[2], sums[3] or 0]
        missed.append(found.where("NOT joined").select("a", "b", "cosine"))
    return min(found / count if count else 1.0 for count, found in (total, small)), part, missed


def duplicate_vectors(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Per vector its duplicates and the group they form.

    Returns ``vec_id``, ``n_links`` (other vectors with the same label and at
    least the cosine ``threshold``), ``component_id`` (the smallest ``vec_id``
    reachable over such links) and ``kept`` (whether it is that one).
    ``embeddings`` needs ``vec_id``, ``label`` and ``embedding``; other columns
    are ignored. Rows that :func:`unit_vectors` leaves out are alone. Vectors
    of one label must have the same length.
    """
    vectors = stage_table(unit_vectors(embeddings), "unit-vectors")
    units = stage_table(merged_copies(vectors), "distinct-vectors")
    rows, label_rows = units.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    parts = math.ceil((rows or 0) / AUDITED)
    links, tried, part = None, 0, 0
    sets = projection_sets(label_rows or 0, threshold)
    while True:
        links, groups = linked_groups(units, threshold, range(tried, sets), links)
        recall, part, missed = audited_recall(units, groups, threshold, parts, part)
        for found in missed:
            links = links.unionByName(found)
        if recall >= LEAST_RECALL or part == parts:
            break
        tried, sets = sets, 2 * sets
    if recall < 1:
        groups = _groups(links.where(F.col("cosine") >= threshold))
    counts = stage_table(link_counts(units, groups, threshold), "link-counts")
    repeated = units.where("copies > 1").select("label", "unit", F.col("vec_id").alias("first"), "copies")
    firsts = vectors.join(repeated, ["label", "unit"], "left").select(
        "vec_id", F.coalesce("first", "vec_id").alias("first"), F.coalesce("copies", F.lit(1)).alias("copies"))
    found = firsts.join(groups.withColumnRenamed("vec_id", "first"), "first", "left").join(
        counts.withColumnRenamed("vec_id", "first"), "first", "left").select(
        "vec_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component"))
    everyone = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"))
    return (everyone.join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.93 or more."""
    return duplicate_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
