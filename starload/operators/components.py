"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each vertex, for edges ``a``, ``b``; columns ``vertex``, ``component``.

    Alternates two steps until nothing changes: each vertex ties its larger
    neighbours to its smallest one, then its smaller ones. Every component ends
    as a star around its smallest vertex, after a number of rounds that grows
    with the logarithm of its size. Edges never outnumber those given; minima are
    taken before rows are shuffled. Each round is written to the checkpoint
    folder, so a lost executor repeats one round at most. Loops, repeated edges
    and edges with a NULL end say nothing and are ignored.
    """
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        )
        stars = small.select("e.a", "e.b").where("a <> b").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = stars.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(roots)
