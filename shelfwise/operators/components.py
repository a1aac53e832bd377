"""Connected components of a graph by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import written


def _stars(links: DataFrame) -> DataFrame:
    """Each node with the least of its neighbours: node, least."""
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))


def _checksum(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its least node) of every node that has a link.

    links: a, b. In turn, every node hands its larger neighbours, then its
    smaller ones, to the least node it knows. Each step is a minimum per node and
    a join, and writes its links; the number of steps grows with the logarithm of
    the longest path. A table without links gives an empty result.
    """
    current = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .filter("a <> b").distinct(), "links")
    before = _checksum(current)
    while before[0]:
        # Large star: link every larger neighbour to the least node nearby.
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _stars(both).withColumn("least", F.least("node", "least"))
        large = (both.filter("b > a").join(least, F.col("a") == F.col("node"))
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        large = written(large, "links")
        # Small star: link every smaller neighbour and the node itself to the least one.
        least = _stars(large)
        moved = (large.join(least, F.col("a") == F.col("node")).filter("b <> least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        current = written(moved.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
                          .distinct(), "links")
        after = _checksum(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
