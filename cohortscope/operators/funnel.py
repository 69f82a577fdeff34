"""Gated conversion funnel: registered -> active -> submitted -> passed.

A stage counts only when every earlier stage was reached, so counts never rise along the
funnel. Stage membership is reduced to distinct enrolment keys before it is joined to the
registration rows, so the click log and submissions never join row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.config import COHORT, EARLY_CUTOFF_DAY, ENROLMENT, PASSING_RESULTS
from cohortscope.functions.numeric import percent
from cohortscope.operators.features import early_activity, eligible_submissions
from cohortscope.schemas import FUNNEL_SUMMARY, conform

STAGES = ("registered", "active", "submitted", "passed")
COUNT_COLUMNS = ("n_registered", "n_active", "n_submitted", "n_passed")


def active_enrolments(student_vle: DataFrame, cutoff_day: int = EARLY_CUTOFF_DAY) -> DataFrame:
    """Distinct enrolments with a click row by ``cutoff_day`` (a zero-click row counts)."""
    return early_activity(student_vle, cutoff_day).select(*ENROLMENT).distinct()


def submitting_enrolments(
    student_assessment: DataFrame, assessments: DataFrame, cutoff_day: int = EARLY_CUTOFF_DAY
) -> DataFrame:
    """Distinct enrolments with an unbanked submission of any type by ``cutoff_day``."""
    subs = eligible_submissions(student_assessment, assessments, cutoff_day)
    return subs.select(*ENROLMENT).distinct()


def passing_rows(student_info: DataFrame) -> DataFrame:
    """``student_info`` rows whose exact final result passes; repeats are kept."""
    return student_info.where(F.col("final_result").isin(list(PASSING_RESULTS))).select(
        *ENROLMENT)


def stage_flags(
    student_registration: DataFrame,
    student_vle: DataFrame,
    student_assessment: DataFrame,
    assessments: DataFrame,
    student_info: DataFrame,
    cutoff_day: int = EARLY_CUTOFF_DAY,
) -> DataFrame:
    """Gated 0/1 stage flags per registration row and matching passing ``student_info`` row.

    Registration rows are not deduplicated and each passing ``student_info`` row pairs with
    them, so repeats count in every stage, as a relational join counts them.
    """
    reg = student_registration.select(*ENROLMENT)
    active = active_enrolments(student_vle, cutoff_day).withColumn("_a", F.lit(1))
    submitted = submitting_enrolments(student_assessment, assessments, cutoff_day).withColumn(
        "_s", F.lit(1))
    passed = passing_rows(student_info).withColumn("_p", F.lit(1))
    joined = (reg.join(active, ENROLMENT, "left")
              .join(submitted, ENROLMENT, "left")
              .join(passed, ENROLMENT, "left"))
    a = F.coalesce(F.col("_a"), F.lit(0))
    s = a * F.coalesce(F.col("_s"), F.lit(0))
    p = s * F.coalesce(F.col("_p"), F.lit(0))
    return joined.select(
        *COHORT, "id_student",
        F.lit(1).cast("int").alias("is_registered"),
        a.cast("int").alias("is_active"),
        s.cast("int").alias("is_submitted"),
        p.cast("int").alias("is_passed"),
    )


def stage_counts(flags: DataFrame, keys: list) -> DataFrame:
    """Sum the stage flags per ``keys`` (column names or grouping expressions)."""
    return flags.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_registered"),
        F.sum("is_active").cast("long").alias("n_active"),
        F.sum("is_submitted").cast("long").alias("n_submitted"),
        F.sum("is_passed").cast("long").alias("n_passed"),
    )


def with_dropoff(counts: DataFrame) -> DataFrame:
    """Differences between adjacent stage counts."""
    return counts.withColumns({
        "drop_before_active": F.col("n_registered") - F.col("n_active"),
        "drop_before_submitted": F.col("n_active") - F.col("n_submitted"),
        "drop_before_pass": F.col("n_submitted") - F.col("n_passed"),
    })


def with_conversion(counts: DataFrame) -> DataFrame:
    """Step conversion rates and the overall rate in percent, 2 places, half away from zero."""
    return counts.withColumns({
        "pct_active": percent("n_active", "n_registered"),
        "pct_submitted_of_active": percent("n_submitted", "n_active"),
        "pct_passed_of_submitted": percent("n_passed", "n_submitted"),
        "overall_pass_rate": percent("n_passed", "n_registered"),
    })


def funnel_summary(flags: DataFrame) -> DataFrame:
    """Per cohort: stage counts, drop-offs and conversion percentages."""
    return conform(with_conversion(with_dropoff(stage_counts(flags, COHORT))), FUNNEL_SUMMARY)


def funnel_rollup(flags: DataFrame) -> DataFrame:
    """Funnel counts and rates per cohort, per module (presentation NULL) and overall."""
    counts = flags.rollup(*COHORT).agg(
        F.count(F.lit(1)).alias("n_registered"),
        F.sum("is_active").cast("long").alias("n_active"),
        F.sum("is_submitted").cast("long").alias("n_submitted"),
        F.sum("is_passed").cast("long").alias("n_passed"),
    )
    return with_conversion(counts).select(
        *COHORT, *COUNT_COLUMNS, "pct_active", "pct_submitted_of_active",
        "pct_passed_of_submitted", "overall_pass_rate")


def funnel_by_rank(flags: DataFrame, ranks: DataFrame) -> DataFrame:
    """Funnel counts per cohort and deprivation rank; ``ranks`` has one row per enrolment."""
    joined = flags.join(ranks, ENROLMENT, "left")
    counts = stage_counts(joined, [*COHORT, "imd_rank"])
    return counts.select(
        *COHORT, "imd_rank", *COUNT_COLUMNS,
        percent("n_passed", "n_registered").alias("overall_pass_rate"))


def funnel_violations(summary: DataFrame) -> DataFrame:
    """Number of cohorts where a later stage exceeds the one before (0 for a gated funnel)."""
    broken = ((F.col("n_active") > F.col("n_registered"))
              | (F.col("n_submitted") > F.col("n_active"))
              | (F.col("n_passed") > F.col("n_submitted")))
    return summary.agg(F.count(F.when(broken, 1)).cast("long").alias("violations"))


def first_stage_days(
    student_vle: DataFrame, student_assessment: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Per enrolment: first click day and first unbanked submission day (any type)."""
    first_click = student_vle.groupBy(*ENROLMENT).agg(F.min("date").alias("first_click_day"))
    first_sub = (eligible_submissions(student_assessment, assessments)
                 .groupBy(*ENROLMENT).agg(F.min("date_submitted").alias("first_submit_day")))
    return first_click.join(first_sub, ENROLMENT, "full")


def funnel_cutoff_sweep(
    student_registration: DataFrame,
    student_vle: DataFrame,
    student_assessment: DataFrame,
    assessments: DataFrame,
    cutoffs: tuple[int, ...],
) -> DataFrame:
    """Gated active and submitted counts per cohort for each early-window cutoff.

    An enrolment is active by cutoff ``c`` when its first click day is at most ``c``, and
    submitted when also its first unbanked submission day is at most ``c``. Each registration
    row counts once; the fan-out is one row per cutoff, a fixed small number.
    """
    firsts = first_stage_days(student_vle, student_assessment, assessments)
    reg = student_registration.select(*ENROLMENT).join(firsts, ENROLMENT, "left")
    swept = reg.withColumn("cutoff_day", F.explode(F.array(*[F.lit(c) for c in cutoffs])))
    active = F.coalesce(F.col("first_click_day") <= F.col("cutoff_day"), F.lit(False))
    submitted = active & F.coalesce(F.col("first_submit_day") <= F.col("cutoff_day"),
                                    F.lit(False))
    return swept.groupBy(*COHORT, "cutoff_day").agg(
        F.count(F.lit(1)).alias("n_registered"),
        F.count(F.when(active, 1)).cast("long").alias("n_active"),
        F.count(F.when(submitted, 1)).cast("long").alias("n_submitted"),
    ).select(*COHORT, F.col("cutoff_day").cast("int"), "n_registered", "n_active",
             "n_submitted")
