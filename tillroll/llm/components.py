"""Connected components of a graph that is kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def _pairs(edges: DataFrame) -> DataFrame:
    return materialize(edges.where("a > b").distinct())


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: node, component.

    ``edges`` has two long columns, a and b.  Nodes that are their own component
    (the smallest of it) are not listed.  Each round links neighbours to the
    smallest node they know, first upwards and then downwards, so the number of
    rounds grows with the logarithm of the longest chain.  Smallest nodes are
    found by aggregation before anything is joined, and joins on a node with very
    many edges can be split.
    """
    stars = _pairs(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    seen = None
    while True:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        upper = _pairs(both.where("b > a").join(least, "a")
                       .select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = upper.groupBy("a").agg(F.min("b").alias("m"))
        stars = _pairs(upper.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionAll(least.select("a", F.col("m").alias("b"))))
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
