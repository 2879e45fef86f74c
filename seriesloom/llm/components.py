"""Connected components of a link table, by alternating star rewrites.

Every round points each node's larger neighbours at the smallest node it sees
(large star), then its smaller neighbours likewise (small star). The table
never has more rows than the links it began with, no node's neighbours are
collected, and the number of rounds grows with the logarithm of the size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest node.

    ``links`` has two columns of integer nodes, in any direction; repeated
    links, links to itself and links with a null are allowed and add nothing.
    A table without links gives an empty table.
    """
    a, b = links.columns
    known = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = known.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    now = stored(pairs.where("a > b").distinct(), "links")
    state = _state(now)
    while state[0]:
        after = stored(_small_star(_large_star(now).distinct()).distinct(), "links")
        new = _state(after)
        now, done = after, new == state
        state = new
        if done:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
