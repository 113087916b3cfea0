"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b): every node with ``component``, the smallest node it reaches.

    Each round hangs the larger neighbours of every node on the smallest one, then the
    smaller ones, until every node hangs on the smallest of its component. The number
    of rounds grows with the logarithm of the longest chain. All steps are aggregates
    and joins, so a node with very many links is no burden, and each round is
    checkpointed.
    """

    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("high != low").distinct()

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    edges = tidy(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    ).checkpoint()
    before, now = None, state(edges)
    while now != before:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select("low", "high")
        )
        large = tidy(
            both.join(smallest(both), "node")
            .where("other > node")
            .select(F.col("other").alias("high"), "low")
        )
        down = large.select(F.col("high").alias("node"), F.col("low").alias("other"))
        lowest = smallest(down)
        small = tidy(
            down.join(lowest, "node")
            .select(F.col("other").alias("high"), "low")
            .union(lowest.select("node", "low"))
        )
        edges = small.checkpoint()
        before, now = now, state(edges)
    roots = edges.select("low").distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        roots.select("low", "low")
    )
