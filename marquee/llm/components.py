"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import written


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step on edges ``(u, v)`` with ``u > v``.

    The large step ties every larger neighbour of a node to the node's smallest
    neighbour; the small step does so for the node itself and its smaller neighbours.
    """
    around = edges
    if large:
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = around.groupBy("u").agg(F.min("v").alias("least"))
    least = least.withColumn("least", F.least("u", "least"))
    tied = around.join(least, "u")
    if large:
        out = tied.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        out = (tied.select(F.col("v").alias("u"), F.col("least").alias("v"))
               .unionByName(least.select("u", F.col("least").alias("v"))))
    return out.where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has two integer columns ``a`` and ``b``. Returns ``node, component``.
    Alternates star contractions (a logarithmic number of passes, each of the size of the
    edge list) until every edge points at its component's smallest node. No edges give
    no rows.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("u > v").distinct(), "edges")
    while True:
        # In a finished star no node is both a centre and a leaf, and no leaf has two centres.
        state = (edges.select("u", F.lit(1).alias("up"), F.lit(0).alias("down"))
                 .unionByName(edges.select(F.col("v").alias("u"), F.lit(0).alias("up"),
                                           F.lit(1).alias("down")))
                 .groupBy("u").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                 .where("up > 1 or (up = 1 and down = 1)"))
        if state.isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        edges = written(_star(_star(edges, large=True), large=False), "edges")
