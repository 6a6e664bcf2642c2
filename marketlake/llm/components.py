"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import attach, save


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge with the least neighbour of its ``node``, or the node itself if lesser."""
    least = edges.groupBy("node").agg(F.least("node", F.min("to")).alias("least"), F.count(F.lit(1)).alias("degree"))
    return attach(edges, least, "node", "degree")


def _pairs(edges: DataFrame, node: str, to: str) -> DataFrame:
    return edges.select(F.col(node).alias("node"), F.col(to).alias("to")).filter("node <> to")


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of the links ``a`` - ``b``.

    Alternates two steps until nothing changes: every node hangs its greater neighbours on
    its least one, then hangs itself and its lesser neighbours there.  Both keep all
    components whole and shorten every chain by a factor, so rounds grow with the logarithm
    of the longest chain.  Links of a node to itself are left out.
    """
    edges = save(_pairs(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "a", "b")
                 .distinct(), "edges")
    before = None
    while (state := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()) != before:
        before = state
        around = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        large = save(_pairs(_with_least(around).filter("to > node"), "to", "least").distinct(), "edges")
        small = _with_least(large)
        edges = save(_pairs(small, "to", "least").unionByName(_pairs(small, "node", "least")).distinct(), "edges")
    tops = edges.select(F.col("to").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select("node", F.col("to").alias("component")).unionByName(tops)
