"""Connected components of a graph that only exists as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storelens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every node in ``links`` (long columns ``a`` and ``b``).

    Nodes share a root exactly when links connect them. In each pass every node
    moves to the neighbour that comes first in an order drawn anew for that
    pass, and the links move with it, so a chain shrinks by a constant factor
    and the passes grow with the logarithm of the nodes. Each pass writes its
    tables to the shared folder, which cuts the lineage.
    """
    links = stored(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    roots = None
    turn = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        rank = F.struct(F.xxhash64(F.lit(turn), "b"), F.col("b"))
        moves = both.groupBy(F.col("a").alias("node")).agg(F.min(rank).alias("best"))
        own = F.struct(F.xxhash64(F.lit(turn), "node"), F.col("node"))
        root = F.when(own < F.col("best"), F.col("node")).otherwise(F.col("best.b"))
        moves = stored(moves.select("node", root.alias("root")), "moves")
        roots = moves if roots is None else stored(
            roots.join(moves.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
            .select("node", F.coalesce("next", "root").alias("root")), "roots")
        a = moves.select(F.col("node").alias("a"), F.col("root").alias("x"))
        b = moves.select(F.col("node").alias("b"), F.col("root").alias("y"))
        moved = links.join(a, "a").join(b, "b").filter("x != y")
        links = stored(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        turn += 1
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
