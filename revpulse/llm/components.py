"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link.

    ``links`` has two integer columns, ``a`` and ``b``. Alternating star contractions (Kiveris
    et al., 2014) hang every node under ever smaller neighbours until each hangs under the
    smallest of its component, which takes a number of rounds in the order of the logarithm of
    the longest chain. Each round is written to the checkpoint folder, so a lost executor costs
    at most one round, and a node with very many links is summed up before it is joined.
    """
    checkpoint_dir(links.sparkSession)
    now = _downward(links).distinct().checkpoint()
    seen = None
    while (state := _summary(now)) != seen:
        seen = state
        now = _small_star(_large_star(now)).checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _downward(links: DataFrame) -> DataFrame:
    return links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves under the node's smallest neighbour."""
    lowest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.select(F.col("b").alias("a"), F.col("a").alias("up")).join(lowest, "a", "left")
    return moved.select(F.col("up").alias("a"), F.coalesce("m", "a").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours all move under the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(lowest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return lowest.select("a", F.col("m").alias("b")).union(moved).distinct()


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first())
