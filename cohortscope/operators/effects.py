"""What early coursework changes, estimated from students who are otherwise alike."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.config import COHORT, EARLY_CUTOFF_DAY, ENROLMENT
from cohortscope.operators.joins import broadcast_if_small
from cohortscope.session import checkpoint_dir

# What may make a student both submit early and complete.
BACKGROUND = ("early_active_days", "is_repeat_attempt", "imd_rank", "education_rank",
              "date_registration")
# Weight of half the sum of squared coefficients. It keeps the fit finite where a cohort's early
# submitters can be told exactly.
PENALTY = 0.0001


def _chance_of_early(rows: DataFrame) -> DataFrame:
    """``rows`` with ``chance``, the fitted chance of early coursework given the background."""
    medians = rows.agg(*[F.median(name).alias(name) for name in BACKGROUND]).first()
    filled = rows.withColumns({name: F.coalesce(F.col(name), F.lit(medians[name]), F.lit(0))
                              .cast("double") for name in BACKGROUND})
    spread = filled.agg(*[F.stddev(name).alias(name) for name in BACKGROUND]).first()
    varied = [name for name in BACKGROUND if spread[name]]
    scaled = filled.withColumns({name: F.col(name) / F.lit(spread[name]) for name in varied}
                                | {"cohort": F.to_json(F.struct(*COHORT))})
    model = Pipeline(stages=[
        StringIndexer(inputCol="cohort", outputCol="cohort_number"),
        OneHotEncoder(inputCol="cohort_number", outputCol="cohort_flags", dropLast=False),
        VectorAssembler(inputCols=[*varied, "cohort_flags"], outputCol="features"),
        LogisticRegression(labelCol="early", regParam=PENALTY, standardization=False,
                           maxIter=1000, tol=1e-10),
    ]).fit(scaled)
    return model.transform(scaled).withColumn("chance", vector_to_array("probability")[1])


def effect_of_early_coursework(risk: DataFrame, student_registration: DataFrame,
                               cutoff_day: int = EARLY_CUTOFF_DAY) -> DataFrame:
    """How much more often early submitters fail to complete than others: as counted, and among
    students of like background (negative: they complete more often).

    Each early submitter weighs as much as its chance of not being one, and each other student as
    its chance of being one. Both sides then have the same mean background, and students whose like
    is missing on the other side hardly count. Who left within the window could not choose, and a
    cohort in which all or none submit early compares nobody, so both stay out.
    """
    checkpoint_dir(risk.sparkSession)
    left = student_registration.where(F.col("date_unregistration") <= cutoff_day)
    present = risk.distinct().join(left, ENROLMENT, "left_anti").select(
        *COHORT, *BACKGROUND, F.col("has_early_assessment").cast("double").alias("early"),
        F.col("did_not_complete").cast("double").alias("lost")).checkpoint()
    mixed = present.groupBy(*COHORT).agg(F.avg("early").alias("share")).where(
        "share > 0 AND share < 1").select(*COHORT)
    rows = present.join(broadcast_if_small(mixed), COHORT).checkpoint()
    scored = (rows.withColumn("chance", F.lit(None).cast("double")) if rows.isEmpty()
              else _chance_of_early(rows))
    early, other = F.col("early") == 1, F.col("early") == 0

    def mean(of: Column, weight: Column) -> Column:
        return F.sum(F.when(of, weight * F.col("lost"))) / F.sum(F.when(of, weight))

    one, chance = F.lit(1.0), F.col("chance")
    return scored.agg(
        F.count_if(early).alias("n_early"), F.count_if(other).alias("n_other"),
        (mean(early, one) - mean(other, one)).alias("raw_difference"),
        (mean(early, 1 - chance) - mean(other, chance)).alias("adjusted_difference"))
