"""Outcome, registration and assessment reports over enrolments and submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.config import COHORT, ENROLMENT, FAIL_MARK, PASSING_RESULTS
from cohortscope.functions import labels
from cohortscope.functions.numeric import count_where, days_late, ratio, week_number
from cohortscope.operators.features import unbanked_submissions
from cohortscope.operators.joins import broadcast_if_small


def assessment_difficulty(assessments: DataFrame, student_assessment: DataFrame) -> DataFrame:
    """Per assessment: unbanked submissions, scored ones, mean score, fail and late rates.

    Submissions are reduced per assessment before they meet the (small) assessment table.
    """
    unbanked = student_assessment.where(F.col("is_banked") == 0)
    due = broadcast_if_small(assessments.select("id_assessment", F.col("date").alias("due")))
    per = unbanked.join(due, "id_assessment", "inner").groupBy("id_assessment").agg(
        F.count(F.lit(1)).alias("n_submissions"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("mean_score"),
        count_where(F.col("score") < FAIL_MARK).alias("_fails"),
        count_where(F.col("date_submitted") > F.col("due")).alias("_late"),
    )
    out = assessments.join(per, "id_assessment", "left").fillna(
        0, subset=["n_submissions", "n_scored"])
    late_rate = F.when(F.col("date").isNotNull(), ratio("_late", "n_submissions"))
    return out.select(
        *COHORT, "id_assessment", "assessment_type", "n_submissions", "n_scored",
        "mean_score", ratio("_fails", "n_scored").alias("fail_rate"),
        late_rate.alias("late_rate"))


def score_quartiles_by_assessment(assessments: DataFrame,
                                  student_assessment: DataFrame) -> DataFrame:
    """Exact, interpolated score quartiles per assessment over unbanked, scored rows.
    Submissions to an assessment that ``assessments`` lacks are left out.

    ``percentile`` keeps a value-to-count map; scores are whole numbers 0-100, so the map
    per assessment is small however many rows it has.
    """
    scored = student_assessment.where((F.col("is_banked") == 0) & F.col("score").isNotNull())
    q = F.percentile("score", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    per = scored.groupBy("id_assessment").agg(
        F.count(F.lit(1)).alias("n_scores"), F.min("score").alias("min_score"),
        q.alias("_q"), F.max("score").alias("max_score"))
    return per.join(assessments.select("id_assessment"), "id_assessment", "left_semi").select(
        "id_assessment", "n_scores", F.col("min_score").cast("double"),
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        F.col("max_score").cast("double"))


def submission_timeliness(assessments: DataFrame, student_assessment: DataFrame) -> DataFrame:
    """Per cohort and assessment type: unbanked submissions by lateness band."""
    subs = unbanked_submissions(student_assessment, assessments).where(
        F.col("due_day").isNotNull())
    late = days_late("date_submitted", "due_day")
    return subs.groupBy(*COHORT, "assessment_type").agg(
        F.count(F.lit(1)).alias("n_submissions"),
        count_where(late < 0).alias("n_early"),
        count_where(late == 0).alias("n_on_day"),
        count_where(late.between(1, 7)).alias("n_late_1_7"),
        count_where(late > 7).alias("n_late_over_7"),
        F.avg(late).alias("mean_days_late"),
    )


def registration_timing(base: DataFrame) -> DataFrame:
    """Per cohort: registration-day distribution and completion of late and on-time joiners."""
    day = F.col("date_registration")
    dnc = F.col("did_not_complete")
    return base.groupBy(*COHORT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_where(day.isNull()).alias("n_no_registration_day"),
        F.percentile(day.cast("double"), F.lit(0.5)).alias("median_registration_day"),
        count_where(day > 0).alias("n_late_registration"),
        F.avg(F.when(day > 0, dnc)).cast("double").alias("did_not_complete_rate_late"),
        F.avg(F.when(day <= 0, dnc)).cast("double").alias("did_not_complete_rate_on_time"),
    )


def distinct_info(student_info: DataFrame) -> DataFrame:
    """``student_info`` with exact repeated rows counted once."""
    return student_info.distinct()


def repeat_attempt_outcomes(student_info: DataFrame) -> DataFrame:
    """Cleaned outcomes of first and repeat attempts per module, with shares."""
    rows = distinct_info(student_info).select(
        "code_module",
        labels.flag(F.col("num_of_prev_attempts") > 0).alias("is_repeat_attempt"),
        labels.canonical_outcome("final_result").alias("final_result"))
    counts = rows.groupBy("code_module", "is_repeat_attempt", "final_result").agg(
        F.count(F.lit(1)).alias("n_enrolments"))
    group = Window.partitionBy("code_module", "is_repeat_attempt")
    return counts.withColumn(
        "share", F.col("n_enrolments") / F.sum("n_enrolments").over(group))


def multi_enrolment_students(student_info: DataFrame) -> DataFrame:
    """Students by number of enrolments, with the non-completion share of their enrolments."""
    per_k = distinct_info(student_info).groupBy(*ENROLMENT).agg(
        F.max(labels.non_completion("final_result")).alias("dnc"))
    per_student = per_k.groupBy("id_student").agg(
        F.count(F.lit(1)).alias("n_enrolments"), F.sum("dnc").alias("n_dnc"))
    return per_student.groupBy("n_enrolments").agg(
        F.count(F.lit(1)).alias("n_students"),
        (F.sum("n_dnc") / F.sum("n_enrolments")).cast("double").alias(
            "did_not_complete_rate"))


def outcome_by_demographics(student_info: DataFrame) -> DataFrame:
    """Non-completion for every subset of (gender, age band, disability), subtotals included."""
    rows = distinct_info(student_info).withColumn(
        "did_not_complete", labels.non_completion(labels.canonical_outcome("final_result")))
    return rows.cube("gender", "age_band", "disability").agg(
        (F.grouping("gender") == 1).alias("is_gender_total"),
        (F.grouping("age_band") == 1).alias("is_age_total"),
        (F.grouping("disability") == 1).alias("is_disability_total"),
        F.count(F.lit(1)).alias("n_enrolments"),
        F.avg("did_not_complete").alias("did_not_complete_rate"),
    )


def module_outcome_trend(student_info: DataFrame) -> DataFrame:
    """Pass share per cohort and its change from the module's previous presentation."""
    passing = F.col("final_result").isin(list(PASSING_RESULTS))
    per = distinct_info(student_info).groupBy(*COHORT).agg(
        F.count(F.lit(1)).alias("n_enrolments"),
        F.avg(F.when(passing, 1.0).otherwise(0.0)).alias("pass_share"))
    prev = Window.partitionBy("code_module").orderBy("code_presentation")
    return per.withColumn("change", F.col("pass_share") - F.lag("pass_share").over(prev))


def student_history(student_info: DataFrame) -> DataFrame:
    """Per student: enrolments in presentation order with cleaned results.

    The list per student is bounded by that student's own enrolments.
    """
    rows = distinct_info(student_info).select(
        "id_student", "code_presentation", "code_module",
        labels.canonical_outcome("final_result").alias("result"))
    per = rows.groupBy("id_student").agg(
        F.array_sort(F.collect_list(F.struct("code_presentation", "code_module", "result")))
        .alias("_h"),
        F.count_distinct("code_module", "code_presentation").alias("n_enrolments"))
    results = F.col("_h.result")
    return per.select(
        "id_student", "n_enrolments",
        F.col("_h.code_module").alias("modules"),
        results.alias("results"),
        F.when(F.exists(results, lambda r: r.isin(list(PASSING_RESULTS))), 1).otherwise(0)
        .cast("int").alias("ever_completed"))


def withdrawal_timing(student_registration: DataFrame) -> DataFrame:
    """Unregistrations per cohort and week with the share of registrations lost and the
    running total; the running window runs over weekly counts, not rows."""
    regs = student_registration.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("_n_reg"))
    weekly = (student_registration.where(F.col("date_unregistration").isNotNull())
              .withColumn("week_number", week_number("date_unregistration"))
              .groupBy(*COHORT, "week_number").agg(F.count(F.lit(1)).alias("n_unregistered")))
    running = Window.partitionBy(*COHORT).orderBy("week_number").rowsBetween(
        Window.unboundedPreceding, 0)
    out = weekly.join(regs, COHORT, "inner")
    return out.select(
        *COHORT, "week_number", "n_unregistered",
        ratio("n_unregistered", "_n_reg").alias("share_of_registered"),
        F.sum("n_unregistered").over(running).cast("long").alias("cumulative_unregistered"))


def label_vocabulary_audit(student_info: DataFrame) -> DataFrame:
    """Every raw label of the four coded columns with its cleaned value, rank and row count."""
    audits = {
        "imd_band": (labels.normalize_band, lambda c: labels.imd_rank(c)),
        "age_band": (lambda c: c, labels.age_rank),
        "highest_education": (lambda c: c, labels.education_rank),
        "final_result": (labels.canonical_outcome, lambda c: F.lit(None).cast("int")),
    }
    parts = []
    for column, (clean, rank) in audits.items():
        counts = student_info.groupBy(F.col(column).alias("raw_value")).agg(
            F.count(F.lit(1)).alias("n_rows"))
        cleaned = clean(F.col("raw_value"))
        parts.append(counts.select(
            F.lit(column).alias("column_name"), "raw_value",
            cleaned.alias("clean_value"), rank(cleaned).alias("rank"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STUDY_DAYS = 14


def study_before_submission(assessments: DataFrame, student_assessment: DataFrame,
                            student_vle: DataFrame) -> DataFrame:
    """Per assessment, whether students who click more in the two weeks up to the day they submit
    score higher: the median of those clicks and the rank correlation with the score.

    Clicks are summed per enrolment and day, and each submission looks up its 14 days. Ranks come
    from counts per value, never from a sorted list of an assessment's students.
    """
    days = student_vle.groupBy(*ENROLMENT, "date").agg(F.sum("sum_click").alias("_clicks"))
    cohorts = assessments.select("id_assessment", *COHORT)
    submissions = (student_assessment.where((F.col("is_banked") == 0) & F.col("score").isNotNull())
                   .distinct().join(broadcast_if_small(cohorts), "id_assessment"))
    key = ["id_assessment", *ENROLMENT, "date_submitted", "score"]
    window = F.sequence(F.col("date_submitted") - (STUDY_DAYS - 1), F.col("date_submitted"))
    studied = (submissions.select(*key, F.explode(window).alias("date"))
               .join(days, [*ENROLMENT, "date"], "left")
               .groupBy(*key).agg(F.coalesce(F.sum("_clicks"), F.lit(0)).alias("clicks")))
    pairs = studied.groupBy("id_assessment", "clicks", "score").agg(
        F.count(F.lit(1)).alias("n"))

    def ranks(value: str) -> DataFrame:
        """The mean rank of each value within its assessment, less the mean of all ranks."""
        own = Window.partitionBy("id_assessment")
        counts = pairs.groupBy("id_assessment", value).agg(F.sum("n").alias("_n"))
        up_to = F.sum("_n").over(own.orderBy(value))
        return counts.select("id_assessment", value, (
            up_to - (F.col("_n") - 1) / 2 - (F.sum("_n").over(own) + 1) / 2).alias(f"{value}_rank"))

    ranked = (pairs.join(ranks("clicks"), ["id_assessment", "clicks"])
              .join(ranks("score"), ["id_assessment", "score"]))
    x, y, n = F.col("clicks_rank"), F.col("score_rank"), F.col("n")
    per = ranked.groupBy("id_assessment").agg(
        F.sum("n").cast("long").alias("n_submissions"),
        F.percentile("clicks", F.lit(0.5), F.col("n")).cast("double").alias("median_clicks"),
        F.sum(n * x * y).alias("_xy"), F.sum(n * x * x).alias("_xx"),
        F.sum(n * y * y).alias("_yy"))
    r = F.try_divide(F.col("_xy"), F.sqrt(F.col("_xx")) * F.sqrt(F.col("_yy")))
    return per.select("id_assessment", "n_submissions", "median_clicks", F.when(
        r.isNotNull(), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))).alias("rank_correlation"))
