"""Data for people outside: an extract in which no enrolment stands out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.config import COHORT, ENROLMENT
from cohortscope.functions import labels

# Personal attributes in the order in which they are blanked.
PERSONAL = ("region", "imd_band", "highest_education", "age_band", "disability", "gender")
# Fewest enrolments that may share all their released attributes.
SMALLEST_GROUP = 5


def _released(name: str, rounds: Column) -> Column:
    """An attribute as it is after so many rounds of blanking."""
    return F.when(rounds <= PERSONAL.index(name), F.col(name))


def blanking_rounds(profiles: DataFrame) -> DataFrame:
    """Per profile (a cohort's set of attributes with its number of enrolments ``n``) how many
    attributes are blanked until its group is large enough; NULL if it never is."""
    found = profiles.withColumn("n_blanked", F.lit(None).cast("int"))
    for done in range(len(PERSONAL) + 1):
        group = Window.partitionBy(*COHORT, *PERSONAL[done:])
        waiting = F.when(F.col("n_blanked").isNull(), F.col("n"))
        found = found.withColumn("_size", F.sum(waiting).over(group)).withColumn(
            "n_blanked", F.coalesce("n_blanked", F.when(
                F.col("_size") >= SMALLEST_GROUP, F.lit(done)))).drop("_size")
    return found


def research_release(student_info: DataFrame, student_vle: DataFrame, secret: str) -> DataFrame:
    """One row per enrolment that can be shared, with outcome and clicks but no student id.

    In each round the enrolments that share all attributes with fewer than four others lose one
    more attribute; those still alone at the end are left out. ``release_id`` is a digest of the
    row and ``secret``, so only who holds the secret can trace it.
    """
    info = student_info.distinct().withColumns({
        "imd_band": labels.normalize_band("imd_band"),
        "final_result": labels.canonical_outcome("final_result"),
        "release_id": F.sha2(F.concat(F.lit(secret), F.to_json(F.struct(*student_info.columns))),
                             256)})
    profile = [*COHORT, *PERSONAL]
    rounds = blanking_rounds(info.groupBy(*profile).agg(F.count(F.lit(1)).alias("n"))).select(
        *[F.col(c).alias(f"_{c}") for c in profile], "n_blanked").where("n_blanked IS NOT NULL")
    same = F.lit(True)
    for c in profile:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    clicks = student_vle.groupBy(*ENROLMENT).agg(F.sum("sum_click").alias("_clicks"))
    return (info.join(rounds, same).join(clicks, ENROLMENT, "left").select(
        "release_id", *COHORT, *[_released(name, F.col("n_blanked")).alias(name)
                                 for name in PERSONAL],
        "n_blanked", "final_result",
        F.coalesce("_clicks", F.lit(0)).cast("long").alias("total_clicks")))


def small_groups(release: DataFrame) -> DataFrame:
    """Groups of a release with too few enrolments; a correct release has none."""
    return release.groupBy(*COHORT, *PERSONAL, "n_blanked").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") < SMALLEST_GROUP)
