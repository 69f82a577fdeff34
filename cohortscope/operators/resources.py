"""How students find their way through the resources of a course: common orders of first use, and
suggestions from what students with similar use opened."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.config import COHORT, ENROLMENT
from cohortscope.functions.labels import flag
from cohortscope.operators.joins import broadcast_if_small
from cohortscope.session import checkpoint_dir

# Percentage of passing enrolments that must follow a path for it to be listed.
COMMON_PERCENT = 20


def _longer(paths: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Paths one kind longer whose beginning and end are both among ``paths``."""
    by_start: dict[tuple, list[int]] = {}
    for path in paths:
        by_start.setdefault(path[:-1], []).append(path[-1])
    return [path + (last,) for path in paths for last in by_start.get(path[1:], [])
            if last not in path]


def _count_followers(orders: DataFrame, n_kinds: int, paths: list[tuple[int, ...]]) -> dict:
    """For each of ``paths`` that anyone follows, the passing and the other followers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(paths), 2), np.int64)
        for batch in batches:
            used = np.diff(batch["kinds"].offsets.to_numpy())
            first = np.full((n_kinds, batch.num_rows), np.inf)
            first[batch["kinds"].flatten().to_numpy(),
                  np.repeat(np.arange(batch.num_rows), used)] = batch["days"].flatten().to_numpy()
            people = np.stack([batch["n_passing"].to_numpy(), batch["n_others"].to_numpy()], 1)
            for i, path in enumerate(paths):
                follows = np.isfinite(first[path[-1]])
                for one, following in zip(path, path[1:]):
                    follows &= first[one] < first[following]
                found[i] += people[follows].sum(0)
        kept = np.flatnonzero(found.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(kept), pa.array(found[kept, 0]), pa.array(found[kept, 1])],
            ["path", "n_passing", "n_others"])

    counted = orders.mapInArrow(count, "path bigint, n_passing bigint, n_others bigint")
    return {paths[row[0]]: (row[1], row[2]) for row in counted.groupBy("path").agg(
        F.sum("n_passing"), F.sum("n_others")).collect()}


def common_resource_paths(student_info: DataFrame, vle: DataFrame,
                          student_vle: DataFrame) -> DataFrame:
    """Orders in which at least a fifth of passing students first turn to kinds of material, and the
    shares of passing and of other students who do so.

    Enrolments are reduced to their first day per kind, and equal ones to a count. Paths grow by one
    kind at a time: a path can only be common if it is without its first and without its last kind,
    so each pass over the counts tries few. Only common paths, the result, reach the driver.
    """
    spark = student_info.sparkSession
    checkpoint_dir(spark)
    students = student_info.groupBy(*ENROLMENT).agg(
        F.max(flag(F.col("final_result").isin("Pass", "Distinction"))).alias("passing"))
    n_passing, n_all = students.agg(F.coalesce(F.sum("passing"), F.lit(0)), F.count("*")).first()
    firsts = (student_vle.groupBy(*ENROLMENT, "id_site").agg(F.min("date").alias("day"))
              .join(broadcast_if_small(vle.select(*COHORT, "id_site", "activity_type").distinct()),
                    [*COHORT, "id_site"])
              .groupBy(*ENROLMENT, "activity_type").agg(F.min("day").alias("day"))
              .join(students, ENROLMENT).checkpoint())
    kinds = sorted(row[0] for row in firsts.select("activity_type").distinct().collect())
    number = spark.createDataFrame(list(enumerate(kinds)), "kind int, activity_type string")
    orders = (firsts.join(F.broadcast(number), "activity_type").groupBy(*ENROLMENT, "passing")
              .agg(F.array_sort(F.collect_list(F.struct("kind", "day"))).alias("uses"))
              .groupBy(F.col("uses.kind").alias("kinds"), F.col("uses.day").alias("days"))
              .agg(F.sum("passing").alias("n_passing"), F.count_if(F.col("passing") == 0)
                   .alias("n_others")).checkpoint())
    n_others = n_all - n_passing
    common, paths = [], [(kind,) for kind in range(len(kinds))] if n_passing else []
    while paths:
        counts = {path: n for path, n in _count_followers(orders, len(kinds), paths).items()
                  if 100 * n[0] >= COMMON_PERCENT * n_passing}
        common += [(" > ".join(kinds[kind] for kind in path), len(path), passing,
                    passing / n_passing, others / n_others if n_others else None)
                   for path, (passing, others) in counts.items() if len(path) > 1]
        paths = _longer(sorted(counts))
    return spark.createDataFrame(common, "path string, n_kinds int, n_passing bigint, "
                                         "share_passing double, share_others double")


SUGGESTIONS = 10
# Enrolments of a cohort that one task handles at once.
BLOCK_SIZE = 2048
# Scores closer than this share of their size differ by rounding only.
SAME_SCORE = 1e-9


def _opened(sites: np.ndarray, lists: pd.Series) -> np.ndarray:
    """One row per list, with a 1 for each of the (sorted) ``sites`` in it."""
    found = np.zeros((len(lists), len(sites)))
    found[np.repeat(np.arange(len(lists)), lists.map(len)),
          np.searchsorted(sites, np.concatenate(lists.to_list()))] = 1
    return found


def _opened_together(block: pd.DataFrame) -> pd.DataFrame:
    """How many enrolments of a block opened both of two resources, or one (given twice)."""
    sites = np.unique(np.concatenate(block["sites"].to_list()))
    opened = _opened(sites, block["sites"])
    both = opened.T @ opened
    a, b = np.nonzero(both)
    return pd.DataFrame({**{name: block[name].iloc[0] for name in COHORT}, "id_site": sites[a],
                         "other": sites[b], "n": both[a, b].astype(np.int64)})


def _best_unopened(block: pd.DataFrame, likeness: pd.DataFrame) -> pd.DataFrame:
    """Suggestions for each enrolment of a block, from the likeness of its cohort's resources."""
    columns = [*COHORT, "id_student", "position", "id_site", "score"]
    if block.empty:
        return pd.DataFrame(columns=columns)
    sites = np.sort(likeness["id_site"].to_numpy())
    alike = np.zeros((len(sites), len(sites)))
    for site, others, values in zip(likeness["id_site"], likeness["others"], likeness["values"]):
        alike[np.searchsorted(sites, site), np.searchsorted(sites, others)] = values
    opened = _opened(sites, block["sites"])
    scores = np.where(opened > 0, 0, opened @ alike)
    order = np.argsort(-scores, axis=1, kind="stable")
    ranked = np.take_along_axis(scores, order, 1)
    lower = ranked[:, :-1] - ranked[:, 1:] >= SAME_SCORE * ranked[:, :-1]
    level = np.pad(np.cumsum(lower, 1), ((0, 0), (1, 0)))
    # Within a level of equal scores, the lower site comes first.
    order = np.take_along_axis(order, np.argsort(level * len(sites) + order, 1), 1)[:, :SUGGESTIONS]
    best = np.take_along_axis(scores, order, 1)
    row, place = np.nonzero(best)
    return pd.DataFrame({**{name: block[name].to_numpy()[row] for name in [*COHORT, "id_student"]},
                         "position": place + 1, "id_site": sites[order[row, place]],
                         "score": best[row, place]})[columns]


def _resources_used(student_vle: DataFrame, vle: DataFrame) -> DataFrame:
    """The resources of its cohort that each enrolment opened, each once. A number stands for the
    cohort and resource meanwhile, which keeps what a task must remember of its clicks small."""
    sites = broadcast_if_small(vle.select(*COHORT, "id_site").distinct().withColumn(
        "place", F.monotonically_increasing_id()).checkpoint())
    return (student_vle.join(sites, [*COHORT, "id_site"]).select("id_student", "place").distinct()
            .join(sites, "place").drop("place"))


def resource_suggestions(student_info: DataFrame, vle: DataFrame,
                         student_vle: DataFrame) -> DataFrame:
    """For each enrolment, up to ten resources of its course that it has not opened and that are
    most like those it has. Two resources are alike if the same students open them.

    A cohort's enrolments are dealt into blocks of bounded size. Each block adds up which resources
    its students opened together, as one matrix product instead of a row per student and pair; the
    sums make the likeness that every block is then scored with.
    """
    checkpoint_dir(student_info.sparkSession)
    lists = (_resources_used(student_vle, vle)
             .join(student_info.select(*ENROLMENT).distinct(), ENROLMENT, "left_semi")
             .groupBy(*ENROLMENT).agg(F.collect_list("id_site").alias("sites")).checkpoint())
    blocks = broadcast_if_small(lists.groupBy(*COHORT).agg(
        F.ceil(F.count("*") / BLOCK_SIZE).alias("blocks")))
    dealt = lists.join(blocks, COHORT).withColumn(
        "block", F.pmod(F.xxhash64("id_student"), "blocks")).drop("blocks")
    together = (dealt.groupBy(*COHORT, "block").applyInPandas(
        _opened_together, "code_module string, code_presentation string, id_site bigint, "
                          "other bigint, n bigint")
        .groupBy(*COHORT, "id_site", "other").agg(F.sum("n").alias("n")).checkpoint())
    alone = together.where("id_site = other")
    likeness = (together.join(alone.select(*COHORT, "id_site", F.col("n").alias("own")),
                              [*COHORT, "id_site"])
                .join(alone.select(*COHORT, "other", F.col("n").alias("others")),
                      [*COHORT, "other"])
                .withColumn("alike", F.when(F.col("id_site") == F.col("other"), 0.0).otherwise(
                    F.col("n") / F.sqrt(F.col("own") * F.col("others"))))
                .groupBy(*COHORT, "id_site")
                .agg(F.collect_list("other").alias("others"),
                     F.collect_list("alike").alias("values"))
                .join(blocks, COHORT)
                .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                          F.col("blocks") - 1))))
    keys = [*COHORT, "block"]
    return dealt.groupBy(*keys).cogroup(likeness.groupBy(*keys)).applyInPandas(
        _best_unopened, "code_module string, code_presentation string, id_student bigint, "
                        "position int, id_site bigint, score double")
