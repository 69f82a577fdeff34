"""Engagement queries over a folder of inputs: weekly, daily and per-enrolment profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.config import SWEEP_CUTOFFS
from cohortscope.operators import engagement, funnel, trends
from cohortscope.plans.products import build_stage_flags
from cohortscope.sources.tables import load_inputs


def student_weekly_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment and week: clicks, active days and resources."""
    return trends.student_weekly_clicks(load_inputs(spark, data_dir).student_vle)


def daily_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and day: active students, click rows and clicks."""
    return trends.daily_active_students(load_inputs(spark, data_dir).student_vle)


def activity_type_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly clicks per cohort and kind of resource."""
    t = load_inputs(spark, data_dir)
    return trends.activity_type_weekly(t.student_vle, t.vle)


def top_resources_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-clicked resources of each cohort."""
    t = load_inputs(spark, data_dir)
    return trends.top_resources_per_cohort(t.student_vle, t.vle)


def demo_account_exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the heaviest enrolment moves weekly cohort click totals."""
    return trends.demo_account_exclusion_impact(load_inputs(spark, data_dir).student_vle)


def resource_planned_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned against actual weeks of use per resource."""
    t = load_inputs(spark, data_dir)
    return trends.resource_planned_vs_actual(t.vle, t.student_vle)


def student_week_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment a 43-week list of weekly clicks (weeks -3 to 39)."""
    t = load_inputs(spark, data_dir)
    return engagement.student_week_vector(t.student_info, t.student_vle)


def engagement_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment the longest run of consecutive active days."""
    return engagement.engagement_streaks(load_inputs(spark, data_dir).student_vle)


def inactivity_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment days since last activity as of day 30."""
    t = load_inputs(spark, data_dir)
    return engagement.inactivity_at_cutoff(t.student_info, t.student_vle)


def inactivity_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment every run of 14 or more idle days within days 0 to 30."""
    t = load_inputs(spark, data_dir)
    return engagement.inactivity_gap_alerts(t.student_info, t.student_vle)


def cohort_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and week 0-39 the shares of enrolments active and still engaged."""
    t = load_inputs(spark, data_dir)
    return engagement.cohort_retention_curve(t.student_info, t.student_vle)


def first_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment first and last click day and first submission day."""
    t = load_inputs(spark, data_dir)
    return engagement.first_engagement(t.student_info, t.student_vle, t.student_assessment,
                                       t.assessments, t.courses)


def cohort_click_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enrolment's early clicks as a percentile within its cohort."""
    t = load_inputs(spark, data_dir)
    return engagement.cohort_click_percentile(t.student_info, t.student_vle)


def resource_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment the share of its cohort's resources opened by day 30."""
    t = load_inputs(spark, data_dir)
    return engagement.resource_coverage(t.student_vle, t.vle)


def early_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early click features per enrolment at cutoffs 7, 14, 30, 60 and 90."""
    return engagement.early_window_sweep(load_inputs(spark, data_dir).student_vle,
                                         SWEEP_CUTOFFS)


def funnel_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated active and submitted counts per cohort at cutoffs 7, 14, 30, 60 and 90."""
    t = load_inputs(spark, data_dir)
    return funnel.funnel_cutoff_sweep(t.student_registration, t.student_vle,
                                      t.student_assessment, t.assessments, SWEEP_CUTOFFS)


def funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per cohort, per module and overall."""
    return funnel.funnel_rollup(build_stage_flags(load_inputs(spark, data_dir)))


def funnel_by_imd_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts per cohort and deprivation rank."""
    from cohortscope.operators.cleaning import clean_student_info
    from cohortscope.config import ENROLMENT

    t = load_inputs(spark, data_dir)
    ranks = clean_student_info(t.student_info).select(*ENROLMENT, "imd_rank").distinct()
    return funnel.funnel_by_rank(build_stage_flags(t), ranks)
