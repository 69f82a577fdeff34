"""Per-enrolment engagement profiles: weekly vectors, streaks, first and last activity.

Each profile starts from the click log reduced to one row per enrolment and day (or week), so
work per enrolment is bounded by the day range, however many rows an enrolment holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.config import COHORT, EARLY_CUTOFF_DAY, ENROLMENT
from cohortscope.functions.numeric import MASK_BITS, bit_mask, ratio, week_number
from cohortscope.operators.features import early_activity
from cohortscope.operators.joins import broadcast_if_small, with_cohort


def enrolments(student_info: DataFrame) -> DataFrame:
    """Distinct enrolment keys of ``student_info``."""
    return student_info.select(*ENROLMENT).distinct()


def active_days(student_vle: DataFrame) -> DataFrame:
    """Distinct (enrolment, day) pairs with any click row, zero-click rows included."""
    return student_vle.select(*ENROLMENT, "date").distinct()


def student_week_vector(
    student_info: DataFrame, student_vle: DataFrame, first_week: int = -3, last_week: int = 39
) -> DataFrame:
    """Per enrolment a list of weekly clicks for weeks ``first_week`` to ``last_week``.

    Weeks without rows hold 0 and rows outside the range are left out. The list is built from
    at most one (week, clicks) entry per week, so its size is fixed by the range.
    """
    weekly = (student_vle.withColumn("week_number", week_number("date"))
              .where(F.col("week_number").between(first_week, last_week))
              .groupBy(*ENROLMENT, "week_number")
              .agg(F.sum("sum_click").cast("long").alias("clicks")))
    per_enrolment = weekly.groupBy(*ENROLMENT).agg(
        F.map_from_entries(F.collect_list(F.struct("week_number", "clicks"))).alias("_m"))
    joined = enrolments(student_info).join(per_enrolment, ENROLMENT, "left")
    weeks = F.sequence(F.lit(first_week).cast("long"), F.lit(last_week).cast("long"))
    vector = F.transform(weeks, lambda w: F.coalesce(F.element_at(F.col("_m"), w),
                                                     F.lit(0).cast("long")))
    out = joined.withColumn("weekly_clicks", vector)
    total = F.aggregate("weekly_clicks", F.lit(0).cast("long"), lambda acc, x: acc + x)
    return out.select(*ENROLMENT, "weekly_clicks", total.alias("total_clicks"))


def engagement_streaks(student_vle: DataFrame) -> DataFrame:
    """Per enrolment: active days, longest run of consecutive active days, its first day
    (earliest on ties) and the number of runs.

    Runs are found as gaps and islands: ``date - dense_rank`` is constant within a run. The
    window is partitioned by enrolment over distinct days only, so it holds at most one row
    per day of the course.
    """
    days = active_days(student_vle)
    w = Window.partitionBy(*ENROLMENT).orderBy("date")
    islands = days.withColumn("_island", F.col("date") - F.row_number().over(w))
    runs = islands.groupBy(*ENROLMENT, "_island").agg(
        F.count(F.lit(1)).alias("length"), F.min("date").alias("start"))
    best = F.max(F.struct(F.col("length"), (-F.col("start")).alias("neg_start")))
    agg = runs.groupBy(*ENROLMENT).agg(
        F.sum("length").cast("long").alias("active_days"),
        best.alias("_best"),
        F.count(F.lit(1)).alias("n_streaks"),
    )
    return agg.select(
        *ENROLMENT, "active_days",
        F.col("_best.length").cast("long").alias("longest_streak"),
        (-F.col("_best.neg_start")).cast("long").alias("streak_start"),
        "n_streaks")


def inactivity_at_cutoff(
    student_info: DataFrame, student_vle: DataFrame, cutoff_day: int = EARLY_CUTOFF_DAY,
    alert_days: int = 14,
) -> DataFrame:
    """Per enrolment: last active day up to the cutoff, days inactive at the cutoff and a flag
    that is 1 without activity or after ``alert_days`` or more idle days."""
    last = (early_activity(student_vle, cutoff_day).groupBy(*ENROLMENT)
            .agg(F.max("date").alias("last_active_day")))
    out = enrolments(student_info).join(last, ENROLMENT, "left")
    idle = F.lit(cutoff_day).cast("long") - F.col("last_active_day")
    return out.select(
        *ENROLMENT, "last_active_day", idle.alias("days_inactive"),
        F.when(idle.isNull() | (idle >= alert_days), 1).otherwise(0).cast("int")
        .alias("inactive_flag"))



def inactivity_gap_alerts(
    student_info: DataFrame, student_vle: DataFrame, gap_days: int = 14,
    cutoff_day: int = EARLY_CUTOFF_DAY,
) -> DataFrame:
    """Per enrolment, every run of at least ``gap_days`` consecutive days without a click row
    inside days 0 to ``cutoff_day``: the run's first day, the day the alert fires (the
    ``gap_days``-th idle day) and the last active day before it (NULL when the run starts on
    day 0).

    Active days become one bit mask per enrolment, a ``bit_or`` that combines map-side, so the
    click log is shuffled once as at most one row per enrolment and task, whatever share of
    rows one enrolment holds. The roster is left-joined on the same key; runs are read off the
    mask with array functions, bounded by the window's length.
    """
    if not 0 <= cutoff_day <= 61:
        raise ValueError("cutoff_day must lie in 0..61 to fit a day mask")
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("date").cast("int"))
    masks = (student_vle.where(F.col("date").between(0, cutoff_day))
             .groupBy(*ENROLMENT).agg(F.bit_or(day_bit).alias("_mask")))
    joined = enrolments(student_info).join(masks, ENROLMENT, "left")
    mask = F.coalesce(F.col("_mask"), F.lit(0).cast("long"))
    window_days = F.sequence(F.lit(0), F.lit(cutoff_day))
    active = F.concat(
        F.array(F.lit(-1)),
        F.filter(window_days, lambda d: F.getbit(mask, d) == 1),
        F.array(F.lit(cutoff_day + 1)))
    pairs = F.arrays_zip(F.slice(active, 1, F.size(active) - 1).alias("prev"),
                         F.slice(active, 2, F.size(active)).alias("next"))
    gaps = F.filter(pairs, lambda g: g["next"] - g["prev"] - 1 >= gap_days)
    runs = joined.select(*ENROLMENT, F.explode(gaps).alias("_g"))
    prev = F.col("_g.prev").cast("long")
    return runs.select(
        *ENROLMENT, (prev + 1).alias("gap_start"), (prev + gap_days).alias("alert_day"),
        F.when(prev >= 0, prev).alias("last_active_day"))


def cohort_retention_curve(
    student_info: DataFrame, student_vle: DataFrame, first_week: int = 0, last_week: int = 39,
) -> DataFrame:
    """Per cohort and week ``first_week`` to ``last_week``: enrolments of the cohort, those
    with a click row in the week, those still engaged (last click week at or after it) and
    both as shares of the cohort's enrolments.

    One shuffle of the click log gives each enrolment its active weeks, as bit masks that tasks
    combine without sorting their rows, and its last week; counts per cohort and week follow from
    small aggregates, and the running "still engaged" count is a window over at most one row per
    week of a cohort.
    """
    roster = enrolments(student_info)
    weeks = student_vle.withColumn("week_number", week_number("date"))
    starts = range(first_week, last_week + 1, MASK_BITS)
    per_enrolment = (weeks.groupBy(*ENROLMENT).agg(
        F.max("week_number").alias("_last"),
        *[bit_mask("week_number", start).alias(f"_from{i}") for i, start in enumerate(starts)])
        .join(roster, ENROLMENT, "left_semi"))

    def weeks_of(mask: str, start: int) -> Column:
        places = F.sequence(F.lit(0), F.lit(min(MASK_BITS - 1, last_week - start)))
        own = F.filter(places, lambda place: F.getbit(mask, place) == 1)
        return F.transform(own, lambda place: place.cast("long") + start)

    active_weeks = F.concat(*[weeks_of(f"_from{i}", start) for i, start in enumerate(starts)])
    active = (per_enrolment.select(*COHORT, F.explode(active_weeks).alias("week_number"))
              .groupBy(*COHORT, "week_number").agg(F.count(F.lit(1)).alias("n_active")))
    last = (per_enrolment.groupBy(*COHORT, F.col("_last").alias("week_number"))
            .agg(F.count(F.lit(1)).alias("_n_last")))
    size = roster.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("n_enrolments"))
    grid = size.select(*COHORT, "n_enrolments", F.explode(
        F.sequence(F.lit(first_week).cast("long"), F.lit(last_week).cast("long")))
        .alias("week_number"))
    # Enrolments whose last week falls after the range stay engaged through every week of it.
    capped = last.withColumn("week_number", F.greatest(
        F.least(F.col("week_number"), F.lit(last_week).cast("long")),
        F.lit(first_week - 1).cast("long"))).groupBy(*COHORT, "week_number").agg(
        F.sum("_n_last").alias("_n_last"))
    later = Window.partitionBy(*COHORT).orderBy(F.col("week_number").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    out = (grid.join(active, [*COHORT, "week_number"], "left")
           .join(capped, [*COHORT, "week_number"], "left")
           .withColumn("n_retained",
                       F.sum(F.coalesce("_n_last", F.lit(0))).over(later).cast("long"))
           .fillna(0, subset=["n_active"]))
    return out.select(
        *COHORT, "week_number", "n_enrolments", "n_active", "n_retained",
        ratio("n_active", "n_enrolments").alias("active_share"),
        ratio("n_retained", "n_enrolments").alias("retained_share"))

def first_engagement(
    student_info: DataFrame,
    student_vle: DataFrame,
    student_assessment: DataFrame,
    assessments: DataFrame,
    courses: DataFrame,
) -> DataFrame:
    """Per enrolment: first and last click day, first submission day (banked or not) and the
    last click day as a share of the run's length."""
    clicks = student_vle.groupBy(*ENROLMENT).agg(
        F.min("date").alias("first_click_day"), F.max("date").alias("last_click_day"))
    subs = (with_cohort(student_assessment, assessments).groupBy(*ENROLMENT)
            .agg(F.min("date_submitted").alias("first_submission_day")))
    lengths = broadcast_if_small(courses.select(*COHORT, "module_presentation_length"))
    out = (enrolments(student_info).join(clicks, ENROLMENT, "left")
           .join(subs, ENROLMENT, "left").join(lengths, COHORT, "left"))
    return out.select(
        *ENROLMENT, "first_click_day", "last_click_day", "first_submission_day",
        ratio("last_click_day", "module_presentation_length").alias("reach"))


def cohort_click_percentile(
    student_info: DataFrame, student_vle: DataFrame, cutoff_day: int = EARLY_CUTOFF_DAY
) -> DataFrame:
    """Each enrolment's early clicks as a percent rank within its cohort.

    Ties share the lowest rank: ``rank - 1`` is the number of cohort enrolments with fewer
    clicks. That count comes from a per-cohort histogram of click totals, so the ranking
    window runs over distinct values, never over all enrolments of a cohort in one task.
    """
    totals = (early_activity(student_vle, cutoff_day).groupBy(*ENROLMENT)
              .agg(F.sum("sum_click").cast("long").alias("early_total_clicks")))
    per_enrolment = (enrolments(student_info).join(totals, ENROLMENT, "left")
                     .fillna(0, subset=["early_total_clicks"]))
    hist = per_enrolment.groupBy(*COHORT, "early_total_clicks").agg(
        F.count(F.lit(1)).alias("n_at"))
    below = Window.partitionBy(*COHORT).orderBy("early_total_clicks").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*COHORT)
    ranks = hist.select(
        *COHORT, "early_total_clicks",
        F.coalesce(F.sum("n_at").over(below), F.lit(0)).alias("n_below"),
        F.sum("n_at").over(whole).alias("n_cohort"))
    joined = per_enrolment.join(ranks, [*COHORT, "early_total_clicks"], "inner")
    pct = F.when(F.col("n_cohort") <= 1, F.lit(0.0)).otherwise(
        F.col("n_below").cast("double") / (F.col("n_cohort") - 1).cast("double"))
    return joined.select(*ENROLMENT, "early_total_clicks", pct.alias("pct_rank"))


def resource_coverage(
    student_vle: DataFrame, vle: DataFrame, cutoff_day: int = EARLY_CUTOFF_DAY
) -> DataFrame:
    """Per enrolment with early rows: distinct resources of its cohort opened by the cutoff,
    the cohort's listed resources and their ratio."""
    listed = vle.select(*COHORT, "id_site").distinct().withColumn("_listed", F.lit(1))
    early = early_activity(student_vle, cutoff_day).select(*ENROLMENT, "id_site").distinct()
    tagged = early.join(broadcast_if_small(listed), [*COHORT, "id_site"], "left")
    used = tagged.groupBy(*ENROLMENT).agg(F.count("_listed").alias("sites_used"))
    per_cohort = vle.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("cohort_sites"))
    out = used.join(broadcast_if_small(per_cohort), COHORT, "left").fillna(
        0, subset=["cohort_sites"])
    return out.select(*ENROLMENT, "sites_used", F.col("cohort_sites").cast("long"),
                      ratio("sites_used", "cohort_sites").alias("coverage"))


def early_window_sweep(student_vle: DataFrame, cutoffs: tuple[int, ...]) -> DataFrame:
    """Early click features per enrolment at each cutoff day.

    Clicks are reduced to (enrolment, day) totals and (enrolment, resource) first days; each
    reduced row is copied to the cutoffs it falls under (a fixed fan-out of at most
    ``len(cutoffs)``), so distinct counts become plain counts.
    """
    top = max(cutoffs)
    window = student_vle.where(F.col("date") <= top)
    cut = F.array(*[F.lit(c) for c in cutoffs])

    def fan_out(df: DataFrame, day: str) -> DataFrame:
        return (df.withColumn("cutoff_day", F.explode(cut))
                .where(F.col(day) <= F.col("cutoff_day")))

    daily = window.groupBy(*ENROLMENT, "date").agg(F.sum("sum_click").alias("clicks"))
    by_day = fan_out(daily, "date").groupBy(*ENROLMENT, "cutoff_day").agg(
        F.sum("clicks").cast("long").alias("total_clicks"),
        F.count(F.lit(1)).alias("active_days"))
    first_use = window.groupBy(*ENROLMENT, "id_site").agg(F.min("date").alias("first_day"))
    by_site = fan_out(first_use, "first_day").groupBy(*ENROLMENT, "cutoff_day").agg(
        F.count(F.lit(1)).alias("resources"))
    return by_day.join(by_site, [*ENROLMENT, "cutoff_day"], "inner").select(
        *ENROLMENT, F.col("cutoff_day").cast("int"), "total_clicks", "active_days",
        "resources")
