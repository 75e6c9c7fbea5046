"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.session import checkpointed


def _with_least(links: DataFrame) -> DataFrame:
    """Links (a, b) with ``least``: the smallest neighbour of a, or a itself."""
    least = links.groupBy("a").agg(F.min("b").alias("_b")).select(F.col("a").alias("_a"), F.least("_a", "_b").alias("least"))
    return links.join(least, F.col("a") == F.col("_a")).select("a", "b", "least")


def _only_stars(links: DataFrame) -> bool:
    """Whether each node ``a`` hangs on one ``b`` only, which hangs on none itself."""
    hangs = links.select("a", F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
    holds = links.select(F.col("b").alias("a"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))
    nodes = hangs.unionByName(holds).groupBy("a").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return nodes.agg(F.count_if((F.col("hangs") > 1) | (F.col("hangs") * F.col("holds") > 0))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node of ``links``, whose two columns are joined nodes.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node it knows, until only stars are left; the number of
    rounds grows with the logarithm of the longest path. A node with very many
    neighbours is added up before the shuffle, and Spark can split its rows in the join.
    """
    a, b = links.columns
    links = checkpointed(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct())
    while not _only_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _with_least(large)
        hung = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b")))
        links = checkpointed(hung.where("a <> b").distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
