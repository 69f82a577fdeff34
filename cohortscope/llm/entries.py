"""Comparing what stands under the same entry of an index, however many members an entry has."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lists_to_compare(postings: DataFrame, entry: list[str], part_size: int) -> DataFrame:
    """Lists of ``members`` in which every two different members of an entry meet once or more.

    ``postings`` has the columns of ``entry`` and a ``member``. An entry of more than
    ``part_size`` postings is cut into parts, and each two parts make a list of their own, so no
    task holds a whole entry. Entries with a single member are left out.
    """
    code = F.xxhash64("member")
    sizes = postings.groupBy(*entry).agg(
        F.count("*").alias("size"), F.min(code).alias("least"),
        F.max(code).alias("greatest")).where("least <> greatest").select(*entry, "size")
    shared = (postings.join(sizes, entry).distinct()
              .withColumn("parts", F.ceil(F.col("size") / part_size).cast("int"))
              .withColumn("part", F.pmod(F.xxhash64("member"), F.col("parts")).cast("int"))
              .groupBy(*entry, "parts", "part").agg(F.collect_list("member").alias("members")))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    pairs = (shared.where("parts > 1").select(*entry, "part", "members", other)
             .groupBy(*entry, F.least("part", "other").alias("first"),
                      F.greatest("part", "other").alias("second"))
             .agg(F.flatten(F.collect_list("members")).alias("members")))
    return shared.where("parts = 1").select("members").unionByName(pairs.select("members"))


def tree_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what a symmetric matrix of links connects, without any circle."""
    free, links = np.ones(len(linked), bool), []
    for start in range(len(linked)):
        reached = [start] if free[start] else []
        free[start] = False
        for node in reached:
            if not free.any():
                return links
            fresh = np.flatnonzero(linked[node] & free)
            free[fresh] = False
            reached += fresh.tolist()
            links += [(node, other) for other in fresh.tolist()]
    return links
