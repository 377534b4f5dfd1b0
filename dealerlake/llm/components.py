"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """A row (node, root) for each node that occurs in ``links``; nodes of one component share their root.

    ``links`` has two long columns, ``a`` and ``b``; loops, repeats and either
    direction are fine, rows with a null are ignored.  In each pass every node moves to the
    neighbour that a fresh hash ranks lowest, and links are rewritten between
    the nodes that remain, so their number shrinks geometrically whatever the
    shape of a component.  Only minima of a group are taken, which Spark
    combines before the shuffle; a node with very many links stays spread out.
    """
    edges = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    moves = []
    while not edges.isEmpty():
        seed = F.lit(len(moves))
        both = edges.union(edges.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(c, seed).alias("h"), F.col(c).alias("to"))
        move = stored(
            both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("best"))
            .select("node", F.least("best", F.struct(F.xxhash64("node", seed).alias("h"), F.col("node").alias("to")))["to"].alias("to")),
            "moves",
        )
        moves.append(move)
        edges = (
            edges.join(move.toDF("a", "a2"), "a").join(move.toDF("b", "b2"), "b").where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct()
        )
        edges = stored(edges, "links")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves.pop()
    while moves:
        earlier = moves.pop()
        later = roots.toDF("to", "root")
        roots = earlier.join(later, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    return roots.toDF("node", "root")
