"""Per-enrolment click and coursework features.

Every aggregate here reduces a fact table to one row per enrolment before anything joins it,
so the large click log is never joined row by row. Sums and counts combine map-side, which
also absorbs enrolments that hold a large share of all clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.config import (
    COURSEWORK_TYPES,
    EARLY_CUTOFF_DAY,
    ENROLMENT,
    FAIL_MARK,
)
from cohortscope.functions.numeric import count_where, days_late
from cohortscope.operators.joins import with_cohort
from cohortscope.schemas import (
    ASSESSMENT_SUMMARY,
    EARLY_ASSESS_FEATURES,
    EARLY_VLE_FEATURES,
    conform,
)


def early_activity(student_vle: DataFrame, cutoff_day: int = EARLY_CUTOFF_DAY) -> DataFrame:
    """Click rows up to ``cutoff_day`` inclusive, with no lower bound (pre-start days count)."""
    return student_vle.where(F.col("date") <= cutoff_day)


def click_totals(clicks: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: total clicks (repeats counted), distinct days, distinct resources.

    Distinct days and resources are sizes of sets merged map-side in one aggregation. Both
    sets are bounded by reference data (the course's day range, the cohort's resources), so
    this avoids the row expansion and second shuffle of two distinct aggregates.
    """
    return clicks.groupBy(*keys).agg(
        F.sum("sum_click").cast("long").alias("total_clicks"),
        F.size(F.collect_set("date")).cast("long").alias("active_days"),
        F.size(F.collect_set("id_site")).cast("long").alias("resources"),
    )


def early_vle_features(student_vle: DataFrame, cutoff_day: int = EARLY_CUTOFF_DAY) -> DataFrame:
    """Click volume, active days and distinct resources per enrolment up to ``cutoff_day``.

    Enrolments without an early row get no row; zero-click rows still count as activity.
    """
    totals = click_totals(early_activity(student_vle, cutoff_day), ENROLMENT)
    out = totals.select(
        *ENROLMENT,
        F.col("total_clicks").alias("early_total_clicks"),
        F.col("active_days").alias("early_active_days"),
        F.col("resources").alias("early_resources_accessed"),
    )
    return conform(out, EARLY_VLE_FEATURES)


def unbanked_submissions(student_assessment: DataFrame, assessments: DataFrame) -> DataFrame:
    """Submissions with their cohort attached, keeping only ``is_banked = 0`` (NULL drops)."""
    unbanked = student_assessment.where(F.col("is_banked") == 0)
    return with_cohort(unbanked, assessments)


def eligible_submissions(
    student_assessment: DataFrame,
    assessments: DataFrame,
    cutoff_day: int | None = None,
    types: tuple[str, ...] | None = None,
) -> DataFrame:
    """Unbanked submissions, optionally submitted by ``cutoff_day`` and of the given types."""
    subs = unbanked_submissions(student_assessment, assessments)
    if cutoff_day is not None:
        subs = subs.where(F.col("date_submitted") <= cutoff_day)
    if types is not None:
        subs = subs.where(F.col("assessment_type").isin(list(types)))
    return subs


def _score_aggregates(prefix_count: str, prefix_avg: str, prefix_fail: str, prefix_late: str):
    late = days_late("date_submitted", "due_day")
    return [
        F.count(F.lit(1)).alias(prefix_count),
        F.avg("score").alias(prefix_avg),
        count_where(F.col("score") < FAIL_MARK).alias(prefix_fail),
        F.avg(late).alias(prefix_late),
    ]


def early_assess_features(
    student_assessment: DataFrame,
    assessments: DataFrame,
    cutoff_day: int = EARLY_CUTOFF_DAY,
) -> DataFrame:
    """Coursework (TMA/CMA) results and lateness per enrolment, submitted by ``cutoff_day``.

    A NULL score counts as a submission but neither as a fail nor in the mean.
    """
    subs = eligible_submissions(student_assessment, assessments, cutoff_day, COURSEWORK_TYPES)
    agg = subs.groupBy(*ENROLMENT).agg(*_score_aggregates(
        "early_assessments_submitted", "early_avg_score", "early_fails", "early_avg_days_late"))
    return conform(agg.withColumn("has_early_assessment", F.lit(1)), EARLY_ASSESS_FEATURES)


def weighted_score(score: str = "score", weight: str = "weight"):
    """Weighted mean score as an aggregate expression.

    A NULL weight counts as 1. A NULL score keeps its weight in the divisor, so it acts as 0;
    the result is NULL when every score is NULL or the weights add up to 0.
    """
    w = F.coalesce(F.col(weight), F.lit(1.0))
    return F.try_divide(F.sum(F.col(score) * w), F.sum(w))


def assessment_summary(student_assessment: DataFrame, assessments: DataFrame) -> DataFrame:
    """Whole-course totals per enrolment over unbanked submissions of any type and day."""
    subs = unbanked_submissions(student_assessment, assessments)
    agg = subs.groupBy(*ENROLMENT).agg(
        *_score_aggregates("total_assessments_submitted", "overall_avg_score",
                           "total_failed_assessments", "overall_avg_days_late"),
        weighted_score().alias("weighted_avg_score"),
    )
    return conform(agg, ASSESSMENT_SUMMARY)


# Feature columns that become 0 when an enrolment has no early row.
ZERO_FILLED = (
    "early_total_clicks",
    "early_active_days",
    "early_resources_accessed",
    "early_assessments_submitted",
    "early_fails",
    "has_early_assessment",
)


def assemble_features(base: DataFrame, vle_features: DataFrame,
                      assess_features: DataFrame) -> DataFrame:
    """Left-join the two early aggregates onto ``base_students``.

    Counts and flags of enrolments without early activity become 0; means stay NULL. One
    output row per ``base_students`` row.
    """
    out = (base
           .join(vle_features, ENROLMENT, "left")
           .join(assess_features, ENROLMENT, "left"))
    out = out.withColumn("has_imd_info", F.col("imd_rank").isNotNull().cast("int"))
    return out.fillna(0, subset=list(ZERO_FILLED))
