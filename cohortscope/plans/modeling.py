"""Model-based queries over a folder of inputs: dropout classifier, calibrated risk weights,
bootstrap intervals of the tier cut points and engagement clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.config import ENROLMENT
from cohortscope.operators import engagement, modeling, resampling
from cohortscope.operators.cleaning import clean_student_info
from cohortscope.plans.products import build_scores
from cohortscope.sources.tables import load_inputs


def dropout_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment the learned probability of not completing, from day-30 features, with
    the held-out ROC area."""
    return modeling.dropout_classifier(build_scores(load_inputs(spark, data_dir)))


def dropout_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day-30 feature of the dropout model its coefficient and odds ratio per deviation."""
    return modeling.dropout_model_coefficients(
        build_scores(load_inputs(spark, data_dir)))


def risk_weight_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six risk components' hand-set points next to points fitted to non-completion."""
    return modeling.risk_weight_calibration(build_scores(load_inputs(spark, data_dir)))


def risk_threshold_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% bootstrap intervals of the p33 and p66 tier cut points (200 replicates)."""
    return resampling.threshold_bootstrap(build_scores(load_inputs(spark, data_dir)))


def _week_vectors(spark: SparkSession, data_dir: str):
    t = load_inputs(spark, data_dir)
    return t, engagement.student_week_vector(t.student_info, t.student_vle)


def engagement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment its weekly-profile cluster (k = 5; -1 without clicks)."""
    _, vectors = _week_vectors(spark, data_dir)
    return modeling.engagement_clusters(vectors)


def engagement_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engagement cluster: size, mean profile and non-completion rate."""
    t, vectors = _week_vectors(spark, data_dir)
    clusters = modeling.engagement_clusters(vectors)
    outcomes = (clean_student_info(t.student_info)
                .where(modeling.labelled()).select(*ENROLMENT, "did_not_complete")
                .dropDuplicates(ENROLMENT))
    return modeling.cluster_profiles(clusters, vectors, outcomes)
