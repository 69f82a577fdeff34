"""Groups of linked rows: a distributed union-find over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.session import checkpoint_dir


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))


def _hang_up(links: DataFrame) -> DataFrame:
    """One step: greater neighbours, then smaller ones, are hung on the smallest neighbour."""
    both = _both_ways(links)
    larger = (both.join(_least_neighbour(both), "a").where("b > a")
              .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
    return (larger.join(_least_neighbour(larger), "a")
            .select(F.explode(F.array(F.struct(F.col("a"), F.col("least").alias("b")),
                                      F.struct(F.col("b").alias("a"),
                                               F.col("least").alias("b")))).alias("link"))
            .select("link.*").where("a <> b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to over any number of links.

    ``links`` has integer columns ``a`` and ``b``; either order and repeated links are fine.
    Only nodes with a link to another node are returned; links with a missing end are ignored.
    The number of steps grows with the logarithm of the longest chain. Each step is written to
    the checkpoint folder, so a lost executor costs one step at most, and what any step makes is
    no more than the links it got, twice.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    seen = None
    while True:
        # The whole table in three figures: it is settled when a step leaves them as they were.
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")),
                        F.sum(F.hash("b", "a").cast("long"))).first()
        if now == seen or now[0] == 0:
            return links.select(F.explode(F.array("a", "b")).alias("node"),
                                F.col("b").alias("component")).distinct()
        seen = now
        links = _hang_up(links).checkpoint()
