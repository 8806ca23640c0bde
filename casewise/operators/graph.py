"""Iterative graph operators run as Spark jobs: transitive closure of a
parent relation and connected components.

Both iterate joins and aggregates to a fixed point. Each round's result is
checkpointed (``DataFrame.checkpoint`` into the session's checkpoint folder)
so lineage stays short and a lost executor recomputes one round, not all of
them. Nothing is collected to the driver except one emptiness or change
count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.session import checkpoint_root


def ancestor_closure(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """All (node, ancestor, hops) pairs reachable through one or more parent
    links, with the shortest hop count.

    Breadth-first: round k adds pairs first reached with k links, so the first
    time a pair appears is its shortest path. Pairs already reached, and a
    node reaching itself, stop a path (cycles end there), so the rounds end by
    themselves after the longest chain.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.filter(F.col(child).isNotNull() & F.col(parent).isNotNull()).select(
        F.col(child).alias("_c"), F.col(parent).alias("_p")).distinct()
    frontier = (e.filter(F.col("_c") != F.col("_p"))
                .select(F.col("_c").alias("node"), F.col("_p").alias("ancestor"), F.lit(1).alias("hops"))
                .checkpoint())
    reached = frontier
    while True:
        step = (frontier.join(e, frontier["ancestor"] == e["_c"])
                .select("node", F.col("_p").alias("ancestor"), (F.col("hops") + 1).alias("hops"))
                .filter(F.col("node") != F.col("ancestor"))
                .join(reached.select("node", "ancestor"), ["node", "ancestor"], "left_anti")
                .distinct()
                .checkpoint())
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
    return reached


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Components of a bipartite graph of nodes linked through shared keys.

    Returns (node, component) where component is the smallest node id of the
    component. Nodes without any key are not in ``edges``; callers add them as
    singletons. Each key first becomes links from its nodes to its smallest
    one. Then every round links all larger neighbours of a node to its smallest
    neighbour, and after that each node's smaller neighbours to the smallest of
    them, so long chains shrink by a factor in each round. The rounds end when
    every node is either linked to one smaller node or to larger ones only:
    each then points at its component. Keys that already settle this take no round.
    All grouping is by partially aggregated minimum and all pairing by joins,
    which adaptive execution splits where one node has very many links.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col(node).alias("_n"), F.col(key).alias("_k")).where("_n IS NOT NULL")
    nodes = e.select(F.col("_n").alias("a")).distinct()
    least = e.where("_k IS NOT NULL").groupBy("_k").agg(F.min("_n").alias("_m"))
    links = (e.join(least, "_k").where(F.col("_n") != F.col("_m"))
             .select(F.col("_n").alias("a"), F.col("_m").alias("b")).distinct().checkpoint())
    while not _settled(links):
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = (both.where(F.col("b") > F.col("a")).join(nearest, "a")
                 .where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(smallest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), "m")
                 .union(smallest).toDF("a", "b").distinct().checkpoint())
    return (nodes.join(links, "a", "left")
            .select(F.col("a").alias(node), F.coalesce("b", "a").alias("component")))


def _settled(links: DataFrame) -> bool:
    """Whether each node has either one smaller neighbour or only larger ones."""
    ends = links.select("a", F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("a").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return nodes.where("smaller > 0 AND smaller + larger > 1").count() == 0
