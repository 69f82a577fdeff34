"""Standing, survival and turning points of enrolments over a folder of inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.operators import timelines
from cohortscope.session import stable_dir
from cohortscope.sources.store import VersionedTable, fingerprint
from cohortscope.sources.tables import load_inputs, table_path


def standing_at_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each enrolment on each due day."""
    t = load_inputs(spark, data_dir)
    return timelines.standing_at_deadline(t.student_info, t.student_registration, t.assessments,
                                          t.student_assessment, t.student_vle)


def withdrawal_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of still being enrolled after each week, per group of students."""
    t = load_inputs(spark, data_dir)
    return timelines.withdrawal_survival(t.student_info, t.student_registration, t.courses)


def engagement_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which an enrolment's activity shifts to a lasting new level."""
    t = load_inputs(spark, data_dir)
    return timelines.engagement_change_points(t.student_info, t.courses, t.student_vle)


def add_clicks(spark: SparkSession, path: str, clicks: DataFrame, batch_id: str) -> DataFrame:
    """Bring the weekly summaries stored under ``path`` up to date with a batch of clicks, without
    reading older clicks, and return them. A batch that was added before changes nothing."""
    table = VersionedTable(spark, path)
    if batch_id not in table.applied():
        fresh, stored = timelines.weekly_students(clicks), table.current()
        table.commit(fresh if stored is None else timelines.merged_weeks(stored, fresh), batch_id)
    return table.current()


def active_students_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different active students of each cohort for any range of weeks, from stored summaries."""
    log = fingerprint(spark, [table_path(data_dir, "student_vle")])
    summaries = add_clicks(spark, f"{stable_dir(spark, 'weekly_students', data_dir)}/{log}",
                           load_inputs(spark, data_dir).student_vle, "log")
    return timelines.active_students_in_range(summaries)
