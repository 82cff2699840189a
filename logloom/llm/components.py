"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from logloom.llm.tables import stored


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; the component is its smallest node.

    In each step every node points at the neighbour, or itself, with the lowest priority, follows
    one more pointer, and only the links between different targets are kept. Priorities are
    hashes that change with each step, so whatever the order of the ids, about three nodes of four
    drop out of a chain; a star collapses at once. Only links and pointers move between machines;
    nothing is gathered in one place. No links give an empty table. Links from a node to itself, repeated
    links and links with a null end are ignored (a node known only from those has no row).
    """
    links = stored(links.select(F.col(left).alias("a"), F.col(right).alias("b"))
                   .filter("a <> b").distinct(), "links")
    labels, step = None, 0
    while labels is None or not links.isEmpty():
        def ranked(node: str, salt: int = step):
            return F.struct(F.xxhash64(F.lit(salt), node).alias("priority"), F.col(node).alias("node"))

        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(ranked("b")).alias("near")) \
            .select(F.col("a").alias("node"), F.least(ranked("a"), "near")["node"].alias("target"))
        nearest = stored(nearest, "pointers")
        onward = nearest.select(F.col("node").alias("target"), F.col("target").alias("next"))
        pointers = stored(nearest.join(onward, "target")
                          .select("node", F.col("next").alias("target")), "pointers")
        if labels is None:
            labels = pointers.withColumnRenamed("target", "component")
        else:
            moved = pointers.select(F.col("node").alias("component"), "target")
            labels = stored(labels.join(moved, "component", "left")
                            .select("node", F.coalesce("target", "component").alias("component")), "labels")
        to_a = pointers.select(F.col("node").alias("a"), F.col("target").alias("ta"))
        to_b = pointers.select(F.col("node").alias("b"), F.col("target").alias("tb"))
        links = stored(links.join(to_a, "a").join(to_b, "b").filter("ta <> tb")
                       .select(F.col("ta").alias("a"), F.col("tb").alias("b")).distinct(), "links")
        step += 1
    smallest = labels.groupBy("component").agg(F.min("node").alias("least"))
    return stored(labels.join(smallest, "component").select("node", F.col("least").alias("component")), "components")
