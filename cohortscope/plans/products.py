"""The derived tables and dashboard products, built from a folder of input tables.

Each public function here takes ``(spark, data_dir)``: it binds the seven inputs of
``data_dir`` and returns one lazy DataFrame. The builders in the first half take an
:class:`Inputs` instead, so a job can build them over tables it has already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.config import EARLY_CUTOFF_DAY
from cohortscope.operators import cleaning, features, funnel, reports, scoring, trends
from cohortscope.schemas import STUDENT_RISK
from cohortscope.session import checkpoint_dir
from cohortscope.sources.tables import Inputs, load_inputs

DERIVED_TABLES = ("base_students", "early_vle_features", "early_assess_features",
                  "assessment_summary", "funnel_summary", "cohort_trends")


# -- builders over bound inputs ---------------------------------------------------------------

def build_base_students(t: Inputs, cutoff_day: int = EARLY_CUTOFF_DAY) -> DataFrame:
    return cleaning.base_students(t.student_info, t.student_registration, cutoff_day)


def build_early_vle_features(t: Inputs, cutoff_day: int = EARLY_CUTOFF_DAY) -> DataFrame:
    return features.early_vle_features(t.student_vle, cutoff_day)


def build_early_assess_features(t: Inputs, cutoff_day: int = EARLY_CUTOFF_DAY) -> DataFrame:
    return features.early_assess_features(t.student_assessment, t.assessments, cutoff_day)


def build_assessment_summary(t: Inputs) -> DataFrame:
    return features.assessment_summary(t.student_assessment, t.assessments)


def build_stage_flags(t: Inputs, cutoff_day: int = EARLY_CUTOFF_DAY) -> DataFrame:
    return funnel.stage_flags(t.student_registration, t.student_vle, t.student_assessment,
                              t.assessments, t.student_info, cutoff_day)


def build_funnel_summary(t: Inputs, cutoff_day: int = EARLY_CUTOFF_DAY) -> DataFrame:
    return funnel.funnel_summary(build_stage_flags(t, cutoff_day))


def build_cohort_trends(t: Inputs) -> DataFrame:
    return trends.cohort_trends(t.student_vle, t.student_info)


def build_derived(t: Inputs, cutoff_day: int = EARLY_CUTOFF_DAY) -> dict[str, DataFrame]:
    """The six derived tables, lazily, by name."""
    return {
        "base_students": build_base_students(t, cutoff_day),
        "early_vle_features": build_early_vle_features(t, cutoff_day),
        "early_assess_features": build_early_assess_features(t, cutoff_day),
        "assessment_summary": build_assessment_summary(t),
        "funnel_summary": build_funnel_summary(t, cutoff_day),
        "cohort_trends": build_cohort_trends(t),
    }


def scores_from_derived(derived: dict[str, DataFrame]) -> DataFrame:
    """Score every ``base_students`` row from the stored or lazy derived tables.

    Scoring reads the assembled features three times (scaling statistics, tier cut points,
    the rows themselves), so the assembled table is checkpointed once to the shared
    checkpoint folder, which also cuts the lineage back to the raw click log.
    """
    assembled = features.assemble_features(
        derived["base_students"], derived["early_vle_features"],
        derived["early_assess_features"])
    checkpoint_dir(assembled.sparkSession)
    return scoring.score_enrolments(assembled.checkpoint(eager=True))


def risk_from_derived(derived: dict[str, DataFrame]) -> DataFrame:
    """The risk export from the stored or lazy derived tables."""
    return scoring.student_risk(scores_from_derived(derived), derived["assessment_summary"])


def build_scores(t: Inputs, cutoff_day: int = EARLY_CUTOFF_DAY) -> DataFrame:
    """Scores and tiers with the day-30 features, for reports that need no course summary."""
    return scores_from_derived({
        "base_students": build_base_students(t, cutoff_day),
        "early_vle_features": build_early_vle_features(t, cutoff_day),
        "early_assess_features": build_early_assess_features(t, cutoff_day),
    })


def build_student_risk(t: Inputs, cutoff_day: int = EARLY_CUTOFF_DAY) -> DataFrame:
    return scoring.student_risk(build_scores(t, cutoff_day), build_assessment_summary(t))


# -- queries over a folder of inputs ----------------------------------------------------------

def base_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned enrolments with ranks, flags and registration days."""
    return build_base_students(load_inputs(spark, data_dir))


def early_vle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment click volume, active days and resources up to day 30."""
    return build_early_vle_features(load_inputs(spark, data_dir))


def early_assess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment early coursework results and lateness."""
    return build_early_assess_features(load_inputs(spark, data_dir))


def assessment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment whole-course assessment totals."""
    return build_assessment_summary(load_inputs(spark, data_dir))


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort gated funnel counts, drop-offs and conversion rates."""
    return build_funnel_summary(load_inputs(spark, data_dir))


def funnel_stage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registration row the gated stage flags behind the funnel."""
    return build_stage_flags(load_inputs(spark, data_dir))


def funnel_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts whose funnel rises from one stage to the next (0 when gated)."""
    return funnel.funnel_violations(build_funnel_summary(load_inputs(spark, data_dir)))


def cohort_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly engagement per cohort and final outcome."""
    return build_cohort_trends(load_inputs(spark, data_dir))


def student_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-30 risk export: 38 columns per enrolment row."""
    return build_student_risk(load_inputs(spark, data_dir))


def scored_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enrolment's day-30 features, risk components, total and tier."""
    return build_scores(load_inputs(spark, data_dir))


def risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two exact tier cut points over all risk rows."""
    return scoring.tier_thresholds(scored_enrolments(spark, data_dir))


def approx_risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier cut points from a quantile sketch, for runs where exact quantiles cost too much."""
    return scoring.approx_tier_thresholds(scored_enrolments(spark, data_dir))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_summary(scored_enrolments(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.null_counts(scored_enrolments(spark, data_dir))


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.coverage_counts(scored_enrolments(spark, data_dir))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_distribution(scored_enrolments(spark, data_dir))


def outcome_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.outcome_by_tier(scored_enrolments(spark, data_dir))


def risk_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_by_cohort(scored_enrolments(spark, data_dir))


def risk_component_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_component_profile(scored_enrolments(spark, data_dir))


def risk_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_score_auc(scored_enrolments(spark, data_dir))


def risk_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_score_bands(scored_enrolments(spark, data_dir))


def engagement_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.engagement_by_outcome(scored_enrolments(spark, data_dir))


def risk_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed and needlessly flagged enrolments per group of students."""
    return reports.risk_fairness_audit(scored_enrolments(spark, data_dir))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the inputs, the six derived tables and the risk export.

    Nothing is scored or stored to count it: the risk export has one row for each row of
    ``base_students``, as each table joined to it has one row per enrolment at most.
    """
    t = load_inputs(spark, data_dir)
    shapes = reports.table_shapes({**t.as_dict(), **build_derived(t)})
    own = F.struct("table_name", "n_columns")
    risk = F.struct(F.lit("student_risk").alias("table_name"),
                    F.lit(len(STUDENT_RISK.fields)).alias("n_columns"))
    named = F.when(F.col("table_name") == "base_students", F.array(own, risk)).otherwise(
        F.array(own))
    return shapes.select("n_rows", F.explode(named).alias("of")).select(
        "of.table_name", "n_rows", "of.n_columns")
