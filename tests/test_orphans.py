"""Rows without a parent, counted by hand over small tables made up for the test."""

from __future__ import annotations

from cohortscope.operators.quality import orphan_records

KEY = "code_module string, code_presentation string, id_student bigint"


def test_orphans_by_hand_from_one_pass_per_enrolment(spark):
    info = spark.createDataFrame([("A", "1", 1), ("A", "1", 1), ("A", "1", 2), (None, "1", 3)], KEY)
    registration = spark.createDataFrame([("A", "1", 1), ("A", "1", 4), ("A", "1", 4),
                                          (None, "1", 3)], KEY)
    clicks = spark.createDataFrame([("A", "1", 1, 10), ("A", "1", 1, 11), ("B", "1", 1, 10),
                                    (None, "1", 3, None)], KEY + ", id_site bigint")
    submissions = spark.createDataFrame([(7, 1), (7, 5), (8, 1), (9, 1)],
                                        "id_assessment bigint, id_student bigint")
    assessments = spark.createDataFrame([(7, "A", "1"), (8, "B", "1")], "id_assessment bigint, "
                                        "code_module string, code_presentation string")
    sites = spark.createDataFrame([(10,)], "id_site bigint")
    found = orphan_records(info, registration, submissions, assessments, clicks, sites)
    assert {row[:2]: row[2:] for row in found.collect()} == {
        ("student_registration", "enrolment"): (3, 4), ("student_vle", "enrolment"): (2, 4),
        ("student_vle", "resource"): (2, 4), ("student_assessment", "assessment"): (1, 4),
        ("student_assessment", "enrolment"): (2, 4), ("student_info", "registration"): (2, 4)}
    # Enrolments are told apart by one aggregation; a join would sort and hold them several times.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "id_student" in line]
