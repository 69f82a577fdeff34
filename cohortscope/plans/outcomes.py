"""Outcome, registration and assessment queries over a folder of inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.operators import dashboard, outcomes
from cohortscope.plans.products import (
    build_base_students,
    build_funnel_summary,
    build_scores,
)
from cohortscope.sources.tables import load_inputs


def assessment_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assessment: submissions, mean score, fail and late rates."""
    t = load_inputs(spark, data_dir)
    return outcomes.assessment_difficulty(t.assessments, t.student_assessment)


def score_quartiles_by_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact score quartiles of each assessment."""
    t = load_inputs(spark, data_dir)
    return outcomes.score_quartiles_by_assessment(t.assessments, t.student_assessment)


def submission_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness bands per cohort and assessment type."""
    t = load_inputs(spark, data_dir)
    return outcomes.submission_timeliness(t.assessments, t.student_assessment)


def registration_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration timing and completion per cohort."""
    return outcomes.registration_timing(build_base_students(load_inputs(spark, data_dir)))


def repeat_attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes of first against repeat attempts per module."""
    return outcomes.repeat_attempt_outcomes(load_inputs(spark, data_dir).student_info)


def multi_enrolment_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students by number of enrolments and their non-completion."""
    return outcomes.multi_enrolment_students(load_inputs(spark, data_dir).student_info)


def outcome_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-completion for every subset of gender, age band and disability."""
    return outcomes.outcome_by_demographics(load_inputs(spark, data_dir).student_info)


def module_outcome_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass share per presentation of each module and its change."""
    return outcomes.module_outcome_trend(load_inputs(spark, data_dir).student_info)


def student_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student every enrolment in presentation order with its result."""
    return outcomes.student_history(load_inputs(spark, data_dir).student_info)


def withdrawal_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregistrations per cohort and week."""
    return outcomes.withdrawal_timing(load_inputs(spark, data_dir).student_registration)


def label_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw labels of the coded columns with their cleaned values and ranks."""
    return outcomes.label_vocabulary_audit(load_inputs(spark, data_dir).student_info)


def high_risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-tier enrolments per cohort, ranked by score, with the main reason."""
    return dashboard.high_risk_watchlist(build_scores(load_inputs(spark, data_dir)))


def cohort_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard row per course run."""
    t = load_inputs(spark, data_dir)
    return dashboard.cohort_overview(t.courses, t.student_info, build_funnel_summary(t),
                                     build_scores(t), t.student_vle)


def study_before_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assessment, how clicks before submitting go with the score."""
    t = load_inputs(spark, data_dir)
    return outcomes.study_before_submission(t.assessments, t.student_assessment, t.student_vle)
