"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.sources.tables import stored


def _least(links: DataFrame) -> DataFrame:
    """For each `a`, the smallest number among itself and its neighbours `b`."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b: numbers or texts); the component
    is the smallest node reachable.

    Each pass links the larger neighbours of every node, then the smaller ones,
    to the smallest neighbour, until every component is a star around its
    smallest node. The number of passes grows with the logarithm of the
    longest path; a node with very many links is summed up before each shuffle.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct())
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stored(larger.distinct())
        least = _least(larger)
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.unionByName(least.withColumnRenamed("least", "b")).where("a <> b").distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
