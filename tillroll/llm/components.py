"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; the result has ``node`` and ``component``.
    Nodes without a link to another node do not appear. Links are re-hung in alternating
    steps, larger neighbours then smaller ones onto the least neighbour, until every
    component is a star; the number of steps grows with the logarithm of its size. Each
    step's links are written to the shared checkpoint folder.
    """
    links = checkpointed(_downward(links))
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        least = least.select("a", F.least("a", "m").alias("m"))
        large = _downward(both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("m").alias("b")))
        centre = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(centre, "a")
        links = checkpointed(_downward(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                                       .union(centre.select("a", "m"))))
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one, without loops."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a > b").distinct()
