"""Connected components of a graph too large for one machine.

Every round moves the neighbours of each node to the smallest node next to it, first those above the
node and then those below, until only stars around the smallest node of each component are left. Rounds grow with
the logarithm of the longest path. Each round is written to the checkpoint folder, so a lost executor
costs no more than that round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.session import checkpoint_root


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, from links ``a``, ``b`` in either direction.

    Repeated links and links from a node to itself are allowed; a node with no other link is left out.
    """
    checkpoint_root(links.sparkSession)
    # Each link once, its larger node first.
    edges = (links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before, now = None, _digest(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        moved = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = moved.groupBy("a").agg(F.min("b").alias("m"))
        pulled = moved.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = pulled.unionByName(least.withColumnRenamed("m", "b")).distinct().checkpoint()
        before, now = now, _digest(edges)
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
