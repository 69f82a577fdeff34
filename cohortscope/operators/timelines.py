"""What was known and what changed as a course went on: standing at due days, survival, turning
points of activity, and active students of any range of weeks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.config import COHORT, ENROLMENT
from cohortscope.functions import labels
from cohortscope.functions.numeric import MASK_BITS, bit_mask, week_number
from cohortscope.operators.features import unbanked_submissions
from cohortscope.operators.joins import broadcast_if_small


def standing_at_deadline(
    student_info: DataFrame, student_registration: DataFrame, assessments: DataFrame,
    student_assessment: DataFrame, student_vle: DataFrame,
) -> DataFrame:
    """Per enrolment and due day of its cohort, what had happened up to and including that day.

    Clicks are first summed per enrolment and day. Then all events of an enrolment and its due days
    stand in one line of time, and running aggregates carry the last known values to each due day.
    """
    due = broadcast_if_small(assessments.where(F.col("date").isNotNull())
                             .select("id_assessment", *COHORT, F.col("date").alias("day")))
    submitted = unbanked_submissions(student_assessment.distinct(), assessments).select(
        *ENROLMENT, F.col("date_submitted").alias("day"), "id_assessment", "score")
    left = student_registration.groupBy(*ENROLMENT).agg(
        F.min("date_unregistration").alias("_left"))
    deadlines = (student_info.select(*ENROLMENT).distinct().join(due, COHORT)
                 .join(submitted.select(*ENROLMENT, "id_assessment", F.col("day").alias("_handed")),
                       [*ENROLMENT, "id_assessment"], "left")
                 .join(left, ENROLMENT, "left")
                 .select(*ENROLMENT, "day", "id_assessment",
                         F.coalesce(F.col("_left") <= F.col("day"), F.lit(False)).cast("int")
                         .alias("left_course"),
                         F.coalesce(F.col("_handed") <= F.col("day"), F.lit(False)).cast("int")
                         .alias("handed_in")))
    clicks = student_vle.groupBy(*ENROLMENT, F.col("date").alias("day")).agg(
        F.sum("sum_click").cast("long").alias("_clicks"), F.max("date").alias("_active"))
    scores = submitted.select(
        *ENROLMENT, "day", F.lit(1).cast("long").alias("_submission"),
        F.when(F.col("score").isNotNull(), F.struct("day", "id_assessment", "score"))
        .alias("_score"))
    so_far = Window.partitionBy(*ENROLMENT).orderBy("day").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (deadlines.unionByName(clicks, allowMissingColumns=True)
            .unionByName(scores, allowMissingColumns=True)
            .select(*ENROLMENT, "id_assessment", F.col("day").alias("due_day"), "left_course",
                    F.max("_active").over(so_far).alias("last_active_day"),
                    F.coalesce(F.sum("_clicks").over(so_far), F.lit(0)).alias("clicks_so_far"),
                    "handed_in",
                    F.coalesce(F.sum("_submission").over(so_far), F.lit(0)).alias("n_submitted"),
                    F.max("_score").over(so_far)["score"].alias("last_score"))
            .where("id_assessment IS NOT NULL")
            .select(*COHORT, "id_student", "id_assessment", "due_day", "left_course",
                    "last_active_day", "clicks_so_far", "handed_in", "n_submitted", "last_score"))


SURVIVAL_ATTRIBUTES = ("code_module", "gender", "disability", "age_band", "highest_education",
                       "imd_band")


def withdrawal_survival(student_info: DataFrame, student_registration: DataFrame,
                        courses: DataFrame) -> DataFrame:
    """Per group of students and week, the chance of still being enrolled at its end.

    Enrolments are at risk from their start to their end; who reaches the end of the course just
    leaves the count. Enrolments are reduced to counts per group and day, and the estimate runs over
    these.
    """
    attributes = F.explode(F.array(*[
        F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value"))
        for name in SURVIVAL_ATTRIBUTES])).alias("_of")
    left, length = F.col("date_unregistration"), F.col("module_presentation_length")
    spans = (student_info.withColumn("imd_band", labels.normalize_band("imd_band"))
             .select(*ENROLMENT, *SURVIVAL_ATTRIBUTES[1:]).distinct()
             .join(student_registration.distinct(), ENROLMENT)
             .join(broadcast_if_small(courses), COHORT)
             .select(attributes, F.greatest(F.coalesce("date_registration", F.lit(0)), F.lit(0))
                     .alias("start"), F.least(left, length).alias("end"),
                     F.coalesce(left <= length, F.lit(False)).cast("long").alias("left"))
             .where("start <= end")
             .groupBy("_of.attribute", "_of.value", "start", "end", "left").count())
    group, none = ["attribute", "value"], F.lit(0).cast("long")

    def events(day: str, starts, ends, leaves) -> DataFrame:
        return spans.select(*group, F.col(day).alias("day"), starts.alias("starts"),
                            ends.alias("ends"), leaves.alias("leaves"))

    every_day = (spans.groupBy(*group).agg(F.max("end").alias("last"))
                 .select(*group, F.explode(F.sequence(none, "last")).alias("day"),
                         none.alias("starts"), none.alias("ends"), none.alias("leaves")))
    daily = (events("start", F.col("count"), none, none)
             .unionByName(events("end", none, F.col("count"), F.col("count") * F.col("left")))
             .unionByName(every_day).groupBy(*group, "day")
             .agg(*[F.sum(name).alias(name) for name in ("starts", "ends", "leaves")]))
    days = Window.partitionBy(*group).orderBy("day")
    up_to = days.rowsBetween(Window.unboundedPreceding, 0)
    counted = daily.select(
        *group, "day", "leaves", F.sum("starts").over(up_to).alias("started"),
        F.coalesce(F.sum("ends").over(days.rowsBetween(Window.unboundedPreceding, -1)), none)
        .alias("ended"))
    stays = 1 - F.coalesce(F.try_divide("leaves", F.col("started") - F.col("ended")), F.lit(0.0))
    return (counted.withColumn("enrolled", F.product(stays).over(up_to))
            .groupBy(*group, week_number("day").alias("week_number"))
            .agg((F.max("started") - F.min("ended")).alias("n_at_risk"),
                 F.sum("leaves").alias("n_left"), F.min("enrolled").alias("still_enrolled")))


# What a further cut must save in squared differences.
CUT_COST = 10.0


def best_cuts(series: np.ndarray) -> np.ndarray:
    """For each row, where to cut it into runs of like values: ``result[row, i]`` says that a run
    starts at ``i``. The sum of squared differences from the runs' means, plus ``CUT_COST`` a cut,
    is the least of all ways; of equal ones, that with fewer cuts, then with the earliest,
    counts."""
    n, size = series.shape
    sums = np.concatenate([np.zeros((n, 1)), np.cumsum(series, 1)], 1)
    squares = np.concatenate([np.zeros((n, 1)), np.cumsum(series**2, 1)], 1)
    cost, cuts = np.zeros((n, size + 1)), np.zeros((n, size + 1))
    following = np.full((n, size + 1), size)
    for start in range(size - 1, -1, -1):  # the best way from here to the end, by the next cut
        ends = np.arange(start + 1, size + 1)
        own = sums[:, ends] - sums[:, [start]]
        total = (squares[:, ends] - squares[:, [start]] - own**2 / (ends - start)
                 + cost[:, ends] + CUT_COST * (ends < size))
        number = cuts[:, ends] + (ends < size)
        number[total > total.min(1, keepdims=True) + 1e-9] = np.inf
        best = number.argmin(1)  # the first of equal ones
        rows = np.arange(n)
        cost[:, start], cuts[:, start] = total[rows, best], number[rows, best]
        following[:, start] = ends[best]
    found, place = np.zeros((n, size + 1), bool), following[:, 0]
    while (place < size).any():
        found[np.arange(n), place] = True
        place = following[np.arange(n), place]
    return found[:, :size]


def engagement_change_points(student_info: DataFrame, courses: DataFrame,
                             student_vle: DataFrame) -> DataFrame:
    """Per enrolment, the weeks in which its number of active days shifts to a lasting new level.

    Active days are kept as bit masks of nine weeks each, which tasks combine without sorting their
    rows.
    """
    weeks = courses.select(*COHORT, F.floor(F.col("module_presentation_length") / 7).alias("weeks"))
    longest = weeks.agg(F.max("weeks")).first()[0] or 0
    starts = range(1, 7 * max(longest, 1) + 1, MASK_BITS)
    masks = [F.coalesce(bit_mask("date", start), F.lit(0).cast("long")) for start in starts]
    days = (student_vle.join(broadcast_if_small(weeks), COHORT)
            .where((F.col("date") >= 1) & (F.col("date") <= 7 * F.col("weeks")))
            .groupBy(*ENROLMENT, "weeks").agg(F.array(*masks).alias("days")))
    # An enrolment without an active day has no shift, so it needs no series.
    known = days.join(student_info.select(*ENROLMENT).distinct(), ENROLMENT, "left_semi")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["weeks"].to_numpy()
            masks = batch["days"].flatten().to_numpy().reshape(batch.num_rows, len(starts), 1)
            in_weeks = masks >> np.arange(0, MASK_BITS, 7) & 127
            series = np.bitwise_count(in_weeks).reshape(batch.num_rows, -1).astype(float)
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                own = series[rows, :size]
                cuts = best_cuts(own)
                row, week = np.nonzero(cuts)
                edges = [np.flatnonzero(np.r_[True, x[1:], True]) for x in cuts]
                means = [np.add.reduceat(x, e[:-1]) / np.diff(e) for x, e in zip(own, edges)]
                yield pa.RecordBatch.from_arrays([
                    *(batch[name].take(pa.array(rows[row])) for name in ENROLMENT),
                    pa.array(week + 1), pa.array(np.concatenate([x[:-1] for x in means])),
                    pa.array(np.concatenate([x[1:] for x in means]))],
                    [*ENROLMENT, "week_number", "level_before", "level_after"])

    return known.select(*ENROLMENT, "weeks", "days").mapInArrow(
        find, "id_student bigint, code_module string, code_presentation string, "
        "week_number bigint, level_before double, level_after double").select(
        *COHORT, "id_student", "week_number", "level_before", "level_after")


def weekly_students(student_vle: DataFrame) -> DataFrame:
    """One small summary per cohort and week (``students``) of who was active, from which the number
    of different students of several weeks can be told."""
    return student_vle.groupBy(*COHORT, week_number("date").alias("week_number")).agg(
        F.hll_sketch_agg("id_student", F.lit(12)).alias("students"))


def merged_weeks(summaries: DataFrame, more: DataFrame) -> DataFrame:
    """Summaries of weeks that hold the students of both tables, such as stored and new ones."""
    return summaries.unionByName(more).groupBy(*COHORT, "week_number").agg(
        F.hll_union_agg("students").alias("students"))


def active_students_in_range(summaries: DataFrame) -> DataFrame:
    """Estimated number of different active students of each cohort for every range between two of
    its weeks. Ranges with one first week grow week by week, each adding one summary to the last."""
    first = summaries.select(*COHORT, F.col("week_number").alias("first_week"))
    ranges = first.join(broadcast_if_small(summaries), COHORT).where("first_week <= week_number")
    so_far = Window.partitionBy(*COHORT, "first_week").orderBy("week_number").rowsBetween(
        Window.unboundedPreceding, 0)
    return ranges.select(
        *COHORT, "first_week", F.col("week_number").alias("last_week"),
        F.hll_sketch_estimate(F.hll_union_agg("students").over(so_far)).cast("double")
        .alias("approx_active_students"))
