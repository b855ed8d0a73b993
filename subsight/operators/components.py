"""Connected components of a graph of any shape, by randomised contraction.

Each round gives every node a random rank and lets it choose the node of smallest
rank among its neighbours and itself. The graph then shrinks to the chosen nodes: an
edge joins two of them if it joined nodes that chose them. A constant share of the nodes
goes each round, on a long path as on a star, so the number of rounds grows with the
logarithm of the graph. The loop ends when no edge is left and never before, so no
unfinished component is returned. The choices of all rounds are then followed back, from
the last and smallest one to the first.

A round is one aggregation with map-side combine and two joins on node keys: a hub with
many edges is combined early, and its part of a join can be split. Every round is
written to shared storage, so lost executors cost no more than the round they worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.session import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (the smallest node reachable, itself included).

    ``edges`` has columns ``a`` and ``b`` of one orderable type. Direction, repeated
    edges and their order don't matter. A node named only in an edge to itself is a
    component of its own; edges with a null end are ignored. No edges give no rows.
    """
    scratch = Scratch(edges.sparkSession)
    known = edges.select("a", "b").where("a is not null and b is not null")
    links = scratch.store(
        known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links-0"
    )
    chosen: list[DataFrame] = []
    while not links.isEmpty():
        k = len(chosen)

        def rank(node: str) -> F.Column:
            return F.struct(F.xxhash64(F.col(node), F.lit(k)).alias("rank"), F.col(node).alias("node"))

        choice = links.groupBy("a").agg(F.least(F.min(rank("b")), rank("a"))["node"].alias("to"))
        chosen.append(scratch.store(choice.select(F.col("a").alias("node"), "to"), f"choice-{k}"))
        ends_a = chosen[k].select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        ends_b = chosen[k].select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        left = links.join(ends_a, "a").join(ends_b, "b").where("to_a != to_b")
        links = scratch.store(left.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), f"links-{k + 1}")
        scratch.drop(f"links-{k}")
    if not chosen:
        return known.select(F.col("a").alias("node"), F.col("b").alias("component"))
    root = chosen[-1]
    for k in range(len(chosen) - 2, -1, -1):
        after = root.select(F.col("node").alias("to"), F.col("to").alias("root"))
        root = chosen[k].join(after, "to", "left").select("node", F.coalesce("root", "to").alias("to"))
        if k % 8 == 0:
            root = scratch.store(root, f"roots-{k}")
    smallest = root.groupBy("to").agg(F.min("node").alias("component"))
    return root.join(smallest, "to").select("node", "component")
