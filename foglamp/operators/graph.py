"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foglamp.sources.publish import written


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): every node of an edge and the smallest node reachable from it.

    Each round hangs a node's larger neighbours, then its smaller ones, under the smallest neighbour. Paths shorten by
    a constant factor, so the rounds grow with the logarithm of the longest path; they go on until a round changes
    nothing. Edges are plain rows throughout: nothing is collected, and a node with very many edges is only ever
    aggregated and joined. Each round is written to the shared checkpoint folder. Self-links and null ends are ignored,
    repeated links count once.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    now = written(edges.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct())
    seen = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hung = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        linked = hung.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = written(linked.union(least.select("u", F.col("m").alias("v"))).distinct())
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = now.select(F.col("v").alias("node")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
