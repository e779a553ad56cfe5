"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (``a``, ``b``): ``node`` and its least node, ``component``.

    Edges count both ways; nulls, repeated edges and loops do no harm, but a node with loops
    only is not returned. Each round points the neighbours of a node to the least of them,
    first the larger neighbours, then the smaller ones. Components shrink to stars in a number
    of rounds that grows with the logarithm of their size. A node's least neighbour is an
    aggregate that combines before the shuffle, and a much linked node meets its edges in an
    ordinary join, which adaptive execution can split. Every round is written to the shared
    folder, so a lost executor repeats one round only.
    """
    links = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = materialize(both.groupBy("a").agg(F.min("b").alias("least")), "least")
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")
        )
        links = materialize(larger.distinct(), "links")
        least = materialize(links.groupBy("a").agg(F.min("b").alias("least")), "least")
        smaller = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(smaller.union(least).distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
