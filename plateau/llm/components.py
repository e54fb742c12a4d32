"""Connected components of a graph whose links lie in a table.

Each round maps every node to the smallest node next to it, rewrites the links
in those terms and drops the ones that became loops, so the graph shrinks until
no link is left. The maps are applied one after the other at the end. Nodes and
links stay in tables; joins read staged tables on both sides, so adaptive
execution can split a node that holds a large part of all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateau.session import drop_staged, stage_table


def _relabel(table: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``table`` with ``column`` replaced by its parent, where it has one."""
    lookup = parents.select(F.col("node").alias("_node"), F.col("parent").alias("_parent"))
    return (table.join(lookup, F.col(column) == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_parent", column)).drop("_node", "_parent"))


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (long): the smallest node reachable from each node.

    ``links`` has the columns ``a`` and ``b``, in any direction and repeated at
    will; rows with a NULL are ignored. Only nodes that occur in a link with
    another node are returned; an empty table gives no rows.
    """
    links = stage_table(links.where("a <> b").select(
        F.least("a", "b").cast("long").alias("a"), F.greatest("a", "b").cast("long").alias("b"))
        .distinct(), "links")
    rounds = []
    while not links.isEmpty():
        ends = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stage_table(ends.groupBy(F.col("a").alias("node"))
                              .agg(F.least("node", F.min("b")).alias("parent")), "parents")
        rounds.append(parents)
        joined = _relabel(_relabel(links, "a", parents), "b", parents).where("a <> b")
        shorter = stage_table(joined.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                              .distinct(), "links")
        drop_staged(links)
        links = shorter
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    drop_staged(links)
    found = rounds[0].select("node", F.col("parent").alias("component"))
    for parents in rounds[1:]:
        found = _relabel(found, "component", parents)
    result = stage_table(found, "components")
    drop_staged(*rounds)
    return result
