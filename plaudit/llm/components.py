"""Connected components of a graph held in a DataFrame.

Every round first hangs each node's larger neighbours on its smallest one, then
each node's smaller neighbours on the smallest of them, until nothing changes.
Trees shrink to stars in a number of rounds that grows with the logarithm of
their size.  Minima are aggregated before they meet the links again, so a node
with very many links is never gathered in one place, and each round is
checkpointed so that lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Self-links, repeats and links in either direction are fine; an empty table has no nodes.
    """
    links = links.where(F.col("a") != F.col("b"))
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where(F.col("a") != F.col("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.union(smallest.select("a", F.col("m").alias("b")))
        links = materialize(small.where(F.col("a") != F.col("b")).distinct())
        new = _state(links)
        if new == state:
            break
        state = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
