"""Declared schemas of the seven input tables and of the four dashboard exports."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "courses": _schema(
        ("code_module", S), ("code_presentation", S), ("module_presentation_length", L)
    ),
    "assessments": _schema(
        ("code_module", S), ("code_presentation", S), ("id_assessment", L),
        ("assessment_type", S), ("date", L), ("weight", D),
    ),
    "vle": _schema(
        ("id_site", L), ("code_module", S), ("code_presentation", S),
        ("activity_type", S), ("week_from", L), ("week_to", L),
    ),
    "student_info": _schema(
        ("code_module", S), ("code_presentation", S), ("id_student", L), ("gender", S),
        ("region", S), ("highest_education", S), ("imd_band", S), ("age_band", S),
        ("num_of_prev_attempts", L), ("studied_credits", L), ("disability", S),
        ("final_result", S),
    ),
    "student_registration": _schema(
        ("code_module", S), ("code_presentation", S), ("id_student", L),
        ("date_registration", L), ("date_unregistration", L),
    ),
    "student_assessment": _schema(
        ("id_assessment", L), ("id_student", L), ("date_submitted", L), ("is_banked", L),
        ("score", D),
    ),
    "student_vle": _schema(
        ("code_module", S), ("code_presentation", S), ("id_student", L), ("id_site", L),
        ("date", L), ("sum_click", L),
    ),
}

INPUT_TABLES = tuple(INPUT_SCHEMAS)

# Live signals: a day on which an enrolment used the platform, and the day on which that was known.
ACTIVITY_FEED = _schema(("code_module", S), ("code_presentation", S), ("id_student", L),
                        ("date", L), ("arrival_day", L))

BASE_STUDENTS = _schema(
    ("code_module", S), ("code_presentation", S), ("id_student", L), ("gender", S),
    ("region", S), ("highest_education", S), ("age_band", S), ("num_of_prev_attempts", L),
    ("studied_credits", L), ("disability", S), ("imd_band", S), ("final_result", S),
    ("imd_rank", I), ("age_rank", I), ("education_rank", I), ("is_repeat_attempt", I),
    ("did_not_complete", I), ("date_registration", L), ("date_unregistration", L),
    ("early_withdrawal", I),
)

EARLY_VLE_FEATURES = _schema(
    ("id_student", L), ("code_module", S), ("code_presentation", S),
    ("early_total_clicks", L), ("early_active_days", L), ("early_resources_accessed", L),
)

EARLY_ASSESS_FEATURES = _schema(
    ("id_student", L), ("code_module", S), ("code_presentation", S),
    ("has_early_assessment", I), ("early_avg_score", D), ("early_assessments_submitted", L),
    ("early_fails", L), ("early_avg_days_late", D),
)

ASSESSMENT_SUMMARY = _schema(
    ("id_student", L), ("code_module", S), ("code_presentation", S),
    ("total_assessments_submitted", L), ("overall_avg_score", D),
    ("overall_avg_days_late", D), ("total_failed_assessments", L), ("weighted_avg_score", D),
)

FUNNEL_SUMMARY = _schema(
    ("code_module", S), ("code_presentation", S), ("n_registered", L), ("n_active", L),
    ("n_submitted", L), ("n_passed", L), ("drop_before_active", L),
    ("drop_before_submitted", L), ("drop_before_pass", L), ("pct_active", D),
    ("pct_submitted_of_active", D), ("pct_passed_of_submitted", D), ("overall_pass_rate", D),
)

COHORT_TRENDS = _schema(
    ("code_module", S), ("code_presentation", S), ("week_number", L), ("final_result", S),
    ("active_students", L), ("total_clicks", L), ("avg_clicks_per_student", D),
)

STUDENT_RISK = _schema(
    ("id_student", L), ("code_module", S), ("code_presentation", S), ("gender", S),
    ("region", S), ("age_band", S), ("age_rank", I), ("highest_education", S),
    ("education_rank", I), ("imd_band", S), ("imd_rank", I), ("has_imd_info", I),
    ("disability", S), ("num_of_prev_attempts", L), ("is_repeat_attempt", I),
    ("studied_credits", L), ("date_registration", L), ("early_total_clicks", L),
    ("early_active_days", L), ("early_resources_accessed", L), ("has_early_assessment", I),
    ("early_assessments_submitted", L), ("early_avg_score", D), ("early_fails", L),
    ("early_avg_days_late", D), ("total_assessments_submitted", L), ("overall_avg_score", D),
    ("weighted_avg_score", D), ("risk_vle", D), ("risk_assess", D), ("risk_timeliness", D),
    ("risk_repeat", D), ("risk_imd", D), ("risk_reg", D), ("risk_score_total", D),
    ("risk_tier", S), ("final_result", S), ("did_not_complete", I),
)

# Schemas of the derived tables, by the name they are stored under.
DERIVED_SCHEMAS: dict[str, T.StructType] = {
    "base_students": BASE_STUDENTS,
    "early_vle_features": EARLY_VLE_FEATURES,
    "early_assess_features": EARLY_ASSESS_FEATURES,
    "assessment_summary": ASSESSMENT_SUMMARY,
    "funnel_summary": FUNNEL_SUMMARY,
    "cohort_trends": COHORT_TRENDS,
}

# Schemas of the four dashboard exports.
EXPORT_SCHEMAS: dict[str, T.StructType] = {
    "student_risk": STUDENT_RISK,
    "funnel_summary": FUNNEL_SUMMARY,
    "cohort_trends": COHORT_TRENDS,
    "assessment_summary": ASSESSMENT_SUMMARY,
}


def conform(df, schema: T.StructType):
    """Select the schema's columns from ``df`` in schema order, cast to the declared types."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
