"""Running values along each entity's ordered events, safe under heavy skew.

A window partitioned by entity alone puts all of one entity's events in one
task; a placeholder name that covers a third of the rows would then be a third
of the job in a single task. This module computes the same running values in
three bounded steps:

1. Events are grouped into *blocks* ``(entity, date, id // block_rows)``. A
   block is a contiguous run of the entity's order (date, then id) and holds
   at most ``block_rows`` events. Within-block running values use a window
   partitioned by the block key.
2. Each block is summed up in one row (count, maximum, last two events), and
   a window over the blocks of one entity and day carries those on.
3. Each day is summed up the same way, and a window partitioned by entity
   carries the days on. It sees one row per day, however many events there are
   and however scattered their ids. The carried values are joined back to the
   events on the block key.

The block summaries are written as a table, since they are read twice and events
should not be summed up twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateau.session import stage_table
from plateau.sources.lookups import checked_broadcast

_BLOCK = "_scan_block"


def ordered_scan(events: DataFrame, entity: str, date: str, row_id: str,
                 lag_cols: Sequence[str] = (), max_cols: Sequence[str] = (),
                 block_rows: int = 100_000,
                 entity_attrs: DataFrame | None = None) -> DataFrame:
    """Add running values along each entity's events ordered by ``(date, row_id)``.

    Added columns:

    * ``pos``: 1-based position of the event in its entity's order;
    * ``prev_<c>`` and ``prev2_<c>`` for each ``c`` in ``lag_cols``: the value
      one and two events earlier (NULL when there is no such event);
    * ``prior_max_<c>`` for each ``c`` in ``max_cols``: the maximum over all
      earlier events, NULLs skipped;
    * every column of ``entity_attrs`` (a table keyed by ``entity``), attached
      through the block summaries so the join never sees a skewed key.

    ``row_id`` must be unique; ``date`` and ``entity`` must not be NULL.
    """
    block_keys = [entity, date, _BLOCK]
    rows = events.withColumn(_BLOCK, F.floor(F.col(row_id) / F.lit(block_rows)))

    in_block = Window.partitionBy(*block_keys).orderBy(row_id)
    before_in_block = in_block.rowsBetween(Window.unboundedPreceding, -1)
    whole_block = Window.partitionBy(*block_keys)
    local = {"_rn": F.row_number().over(in_block),
             "_n": F.count(F.lit(1)).over(whole_block)}
    for c in lag_cols:
        local[f"_l1_{c}"] = F.lag(c, 1).over(in_block)
        local[f"_l2_{c}"] = F.lag(c, 2).over(in_block)
    for c in max_cols:
        local[f"_m_{c}"] = F.max(c).over(before_in_block)
    rows = rows.withColumns(local)

    lag_struct = F.struct(*[F.col(c) for c in lag_cols]) if lag_cols else F.struct(F.lit(0).alias("_"))
    summary = rows.groupBy(*block_keys).agg(
        F.count(F.lit(1)).alias("_bn"),
        F.first(F.when(F.col("_rn") == F.col("_n"), lag_struct), ignorenulls=True).alias("_last"),
        F.first(F.when(F.col("_rn") == F.col("_n") - 1, lag_struct), ignorenulls=True).alias("_last2"),
        *[F.max(c).alias(f"_bm_{c}") for c in max_cols])

    blocks = stage_table(_carried(summary, [entity, date], _BLOCK, max_cols, "_b"), "scan-blocks")
    days = _carried(day_summaries(blocks, entity, date, max_cols), [entity], date, max_cols, "_d")
    if entity_attrs is not None:
        days = days.join(entity_attrs, entity, "left")
    attr_cols = [c for c in entity_attrs.columns if c != entity] if entity_attrs is not None else []
    carries = blocks.join(days.drop("_bn", "_last", "_last2", *[f"_bm_{c}" for c in max_cols]),
                          [entity, date]).select(
        *block_keys, *attr_cols,
        (F.col("_b_offset") + F.col("_d_offset")).alias("_offset"),
        F.coalesce("_b_last", "_d_last").alias("_p_last"),
        F.coalesce("_b_last2", F.when(F.col("_b_last").isNotNull(), F.col("_d_last"))
                   .otherwise(F.col("_d_last2"))).alias("_p_last2"),
        *[F.greatest(f"_b_max_{c}", f"_d_max_{c}").alias(f"_cm_{c}") for c in max_cols])

    joined = rows.join(carries, block_keys, "inner")
    first, second = F.col("_rn") == 1, F.col("_rn") == 2
    out = {"pos": (F.col("_offset") + F.col("_rn")).cast("long")}
    for c in lag_cols:
        out[f"prev_{c}"] = F.when(first, F.col(f"_p_last.{c}")).otherwise(F.col(f"_l1_{c}"))
        out[f"prev2_{c}"] = (F.when(first, F.col(f"_p_last2.{c}"))
                             .when(second, F.col(f"_p_last.{c}"))
                             .otherwise(F.col(f"_l2_{c}")))
    for c in max_cols:
        out[f"prior_max_{c}"] = F.greatest(F.col(f"_cm_{c}"), F.col(f"_m_{c}"))
    helper = [c for c in joined.columns if c.startswith("_")]
    return joined.withColumns(out).drop(*helper)


def _carried(summary: DataFrame, group: Sequence[str], order: str, max_cols: Sequence[str],
             prefix: str) -> DataFrame:
    """Add what the earlier summaries of a group hold: their number of events,
    the last and second-last event and the maxima, named by ``prefix``."""
    rows = Window.partitionBy(*group).orderBy(order)
    earlier = rows.rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(
        "*", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias(f"{prefix}_offset"),
        F.lag("_last", 1).over(rows).alias(f"{prefix}_last"),
        F.coalesce(F.lag("_last2", 1).over(rows), F.lag("_last", 2).over(rows)).alias(f"{prefix}_last2"),
        *[F.max(f"_bm_{c}").over(earlier).alias(f"{prefix}_max_{c}") for c in max_cols])


def day_summaries(blocks: DataFrame, entity: str, date: str, max_cols: Sequence[str]) -> DataFrame:
    """One row per entity and day from the day's blocks and what they carry."""
    return blocks.groupBy(entity, date).agg(
        F.sum("_bn").alias("_bn"), F.max_by("_last", _BLOCK).alias("_last"),
        F.max_by(F.coalesce("_last2", "_b_last"), _BLOCK).alias("_last2"),
        *[F.max(f"_bm_{c}").alias(f"_bm_{c}") for c in max_cols])


# Rows of one range in running totals: what one task sorts.
RANGE_ROWS = 2_000_000


def running_totals_before(df: DataFrame, group_cols: Sequence[str], order_col: str,
                          value_cols: Sequence[str], buckets: int | None = None,
                          few_groups: bool = False) -> DataFrame:
    """Add ``before_<v>``: the sum of ``v`` over rows of the same group with a
    smaller ``order_col`` (numeric, unique within a group).

    Each group's order is cut into about ``buckets`` ranges at approximate
    quantiles (a table of groups x buckets values). Unless given, their number
    follows the row count, so that a range stays within ``RANGE_ROWS`` rows. Per-range totals give each
    range its offset through a window over ranges, and a window within each
    range adds the local running sum, so no task holds more than one range.
    Bucket edges are a deterministic function of the value, so a retried task
    lands every row in the same range.

    With ``few_groups`` (the caller knows the groups are a handful, such as
    features or feature-repeat pairs) the edge and offset tables, of groups x
    buckets rows, are broadcast; a shuffle join on a few keys would put each
    group in one task.
    """
    buckets = buckets or max(8, -(-df.count() // RANGE_ROWS) * 2)
    fractions = [i / buckets for i in range(1, buckets)]
    edges = df.groupBy(*group_cols).agg(
        F.percentile_approx(order_col, fractions, 10 * buckets).alias("_edges"))
    small = F.broadcast if few_groups else (lambda t: t)
    ranged = df.join(small(edges), list(group_cols), "inner").withColumn(
        "_range", F.size(F.filter("_edges", lambda e: e <= F.col(order_col)))).drop("_edges")
    totals = ranged.groupBy(*group_cols, "_range").agg(
        *[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    earlier_ranges = (Window.partitionBy(*group_cols).orderBy("_range")
                      .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*group_cols, "_range", *[
        F.coalesce(F.sum(f"_t_{v}").over(earlier_ranges), F.lit(0)).alias(f"_o_{v}")
        for v in value_cols])
    earlier_rows = (Window.partitionBy(*group_cols, "_range").orderBy(order_col)
                    .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumns({
        f"_w_{v}": F.coalesce(F.sum(v).over(earlier_rows), F.lit(0)) for v in value_cols})
    joined = local.join(small(offsets), [*group_cols, "_range"], "inner")
    return joined.withColumns({
        f"before_{v}": F.col(f"_o_{v}") + F.col(f"_w_{v}") for v in value_cols
    }).drop("_range", *[f"_{p}_{v}" for p in ("o", "w") for v in value_cols])


def ranked(df: DataFrame, order: Sequence[Column], group: Sequence[str] = ()) -> DataFrame:
    """Add ``position``: the row's place from 1 without gaps in ``order``, within ``group`` if given.

    Rows are sorted into ranges over all tasks, so neither the whole table nor a
    large group has to fit into one. Each range counts its rows per group, and a
    window over those counts, of about as many rows as there are ranges and
    groups, tells where the range begins. ``order`` should leave no ties, and
    group values must not be NULL.
    """
    keys = [*map(F.col, group), *order]
    ranges = stage_table(df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()), "ranked-ranges")
    counts = ranges.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select(*group, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, "_range").orderBy(*order)
    return (ranges.withColumn("_place", F.row_number().over(within)).join(checked_broadcast(begins), [*group, "_range"])
            .withColumn("position", F.col("_before") + F.col("_place")).drop("_range", "_before", "_place"))
