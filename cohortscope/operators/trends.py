"""Weekly and daily engagement series from the click log.

Clicks are first reduced to one row per enrolment and week (or day); only that reduced table
meets ``student_info``, so a heavy enrolment never makes a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortscope.config import CANONICAL_RESULTS, COHORT, ENROLMENT
from cohortscope.functions.numeric import ratio, week_number
from cohortscope.operators.joins import broadcast_if_small
from cohortscope.schemas import COHORT_TRENDS, conform


def with_week(student_vle: DataFrame) -> DataFrame:
    return student_vle.withColumn("week_number", week_number("date"))


def weekly_enrolment_clicks(student_vle: DataFrame) -> DataFrame:
    """Per enrolment and week: clicks and number of click rows (repeats counted)."""
    return with_week(student_vle).groupBy(*ENROLMENT, "week_number").agg(
        F.sum("sum_click").cast("long").alias("clicks"),
        F.count(F.lit(1)).alias("click_rows"),
    )


def cohort_trends(student_vle: DataFrame, student_info: DataFrame) -> DataFrame:
    """Active students, clicks and mean clicks per click record by cohort, week and outcome.

    Click rows pair with every ``student_info`` row of the enrolment whose raw result is one of
    the four canonical outcomes; a repeated ``student_info`` row doubles its pairs. The mean is
    taken per pair (per click record), not per student.
    """
    outcomes = (student_info.where(F.col("final_result").isin(list(CANONICAL_RESULTS)))
                .select(*ENROLMENT, "final_result"))
    paired = weekly_enrolment_clicks(student_vle).join(outcomes, ENROLMENT, "inner")
    agg = paired.groupBy(*COHORT, "week_number", "final_result").agg(
        F.count_distinct("id_student").alias("active_students"),
        F.sum("clicks").cast("long").alias("total_clicks"),
        F.sum("click_rows").alias("_pairs"),
    )
    out = agg.withColumn("avg_clicks_per_student", ratio("total_clicks", "_pairs"))
    return conform(out, COHORT_TRENDS)


def student_weekly_clicks(student_vle: DataFrame) -> DataFrame:
    """Per enrolment and week with rows: clicks, distinct active days, distinct resources
    (set sizes: at most 7 days and the cohort's resources per group)."""
    return with_week(student_vle).groupBy(*ENROLMENT, "week_number").agg(
        F.sum("sum_click").cast("long").alias("clicks"),
        F.size(F.collect_set("date")).cast("long").alias("active_days"),
        F.size(F.collect_set("id_site")).cast("long").alias("resources"),
    )


def daily_active_students(student_vle: DataFrame) -> DataFrame:
    """Per cohort and day: distinct active students, click rows and clicks."""
    return student_vle.groupBy(*COHORT, "date").agg(
        F.count_distinct("id_student").alias("active_students"),
        F.count(F.lit(1)).alias("click_rows"),
        F.sum("sum_click").cast("long").alias("total_clicks"),
    )


def activity_type_weekly(student_vle: DataFrame, vle: DataFrame) -> DataFrame:
    """Weekly rows, clicks and active students per cohort and kind of resource.

    Click rows take the activity type of their site; rows of unknown sites drop.
    """
    kinds = broadcast_if_small(vle.select("id_site", "activity_type"))
    joined = with_week(student_vle).join(kinds, "id_site", "inner")
    return joined.groupBy(*COHORT, "week_number", "activity_type").agg(
        F.count(F.lit(1)).alias("click_rows"),
        F.sum("sum_click").cast("long").alias("total_clicks"),
        F.count_distinct("id_student").alias("active_students"),
    )


def top_resources_per_cohort(student_vle: DataFrame, vle: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-clicked resources of each cohort (ties by smaller ``id_site``).

    The ranking window runs over per-site totals, whose size is bounded by the cohort's
    resources in ``vle`` rather than by the click log.
    """
    per_site = student_vle.groupBy(*COHORT, "id_site").agg(
        F.sum("sum_click").cast("long").alias("total_clicks"),
        F.count_distinct("id_student").alias("students"),
    )
    w = Window.partitionBy(*COHORT).orderBy(F.desc("total_clicks"), F.asc("id_site"))
    ranked = per_site.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    kinds = broadcast_if_small(vle.select("id_site", "activity_type"))
    return ranked.join(kinds, "id_site", "left").select(
        *COHORT, F.col("rank").cast("int"), "id_site", "activity_type", "total_clicks",
        "students")


def demo_account_exclusion_impact(student_vle: DataFrame) -> DataFrame:
    """Weekly cohort clicks with and without the enrolment that has the most click rows.

    The heaviest enrolment (ties: smallest id, module, presentation) is found by a global
    top-1 over per-enrolment row counts and applied as a one-row scalar subquery.
    """
    per_enrolment = student_vle.groupBy(*ENROLMENT).agg(F.count(F.lit(1)).alias("n"))
    top = (per_enrolment.orderBy(F.desc("n"), *[F.asc(c) for c in ENROLMENT]).limit(1)
           .select(F.struct(*ENROLMENT).alias("top")).scalar())
    is_top = ((F.col("id_student") == top.getField("id_student"))
              & (F.col("code_module") == top.getField("code_module"))
              & (F.col("code_presentation") == top.getField("code_presentation")))
    weekly = with_week(student_vle).groupBy(*COHORT, "week_number").agg(
        F.sum("sum_click").cast("long").alias("total_clicks"),
        F.sum(F.when(is_top, F.lit(0)).otherwise(F.col("sum_click"))).cast("long")
        .alias("clicks_without_top"),
    )
    return weekly.withColumn(
        "top_share", F.lit(1.0) - ratio("clicks_without_top", "total_clicks"))


def resource_planned_vs_actual(vle: DataFrame, student_vle: DataFrame) -> DataFrame:
    """Per resource: actual weeks of use against the planned weeks.

    Clicks are reduced to (site, week) before they meet ``vle``; ``share_in_plan`` is NULL
    without a plan or without clicks.
    """
    per_week = with_week(student_vle).groupBy("id_site", "week_number").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("sum_click").cast("long").alias("clicks"))
    plan = vle.select("id_site", "activity_type", "week_from", "week_to")
    joined = plan.join(per_week, "id_site", "left")
    in_plan = F.col("week_number").between(F.col("week_from"), F.col("week_to"))
    agg = joined.groupBy("id_site", "activity_type", "week_from", "week_to").agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("total_clicks"),
        F.min("week_number").alias("first_week"),
        F.max("week_number").alias("last_week"),
        F.sum(F.when(in_plan, F.col("clicks")).otherwise(F.lit(0))).alias("_in_plan"),
    )
    has_plan = F.col("week_from").isNotNull() & F.col("week_to").isNotNull()
    share = F.when(has_plan, ratio("_in_plan", "total_clicks"))
    return agg.withColumn("share_in_plan", share).drop("_in_plan")
