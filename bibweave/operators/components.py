"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibweave.session import checkpoint


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node it is connected with) for every node of ``edges`` (a, b).

    Each step first ties a node's larger neighbours to its smallest one and then
    does the same with its smaller neighbours.  That keeps the components and about
    halves all distances, so a chain of n nodes takes some log2(n) steps; they end
    when nothing changes.  Each step is checkpointed.  Edges with a null and loops
    are left out, so a node that has nothing else doesn't appear.
    """
    edges = checkpoint(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.col("a").isNotNull().alias("x"), F.col("b").isNotNull().alias("y"))
        .where("x and y and a <> b")
        .select("a", "b")
        .distinct()
    )
    seen = None
    while (now := _fingerprint(edges)) != seen:
        seen = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = checkpoint(smaller.select("e.a", "e.b").where("a <> b").distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
