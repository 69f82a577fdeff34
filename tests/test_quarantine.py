"""Quarantine reasons against a loop over the plain rows, and every row written once."""

from __future__ import annotations

from collections import Counter

import pytest

from cohortscope.operators import quality
from cohortscope.plans.quality import quarantine_bad_rows, write_quarantine
from cohortscope.sources.tables import load_inputs
from tests.conftest import data_dir
from tests.test_cleaned_tables import key, rows


def reasons_by_hand(folder: str) -> Counter:
    known = {key(row) for row in rows(folder, "student_info")}
    cohort = {row["id_assessment"]: (row["code_module"], row["code_presentation"])
              for row in rows(folder, "assessments")}
    sites = {row["id_site"] for row in rows(folder, "vle")}

    def why(table: str, row: dict) -> str | None:
        if table == "student_assessment":
            if row["id_assessment"] not in cohort:
                return "unknown_assessment"
            if row["is_banked"] is None:
                return "null_banked"
            if (*cohort[row["id_assessment"]], row["id_student"]) not in known:
                return "unknown_enrolment"
        elif table != "student_info" and key(row) not in known:
            return "unknown_enrolment"
        elif table == "student_vle" and row["id_site"] not in sites:
            return "unknown_site"
        return None

    found: Counter = Counter()
    for table in ("student_info", "student_registration", "student_assessment", "student_vle"):
        seen = set()
        for row in rows(folder, table):
            reason = why(table, row)
            if reason is None:
                values = tuple(row.values())
                reason = "repeated_row" if values in seen else "clean"
                seen.add(values)
            found[table, reason] += 1
    return found


@pytest.mark.parametrize("folder, copies", [("sf0.01", 10_000), ("odd", 10_000), ("odd", 2)])
def test_reasons(spark, monkeypatch, folder, copies):
    monkeypatch.setattr(quality, "COPIES_PER_TASK", copies)
    found = {tuple(row)[:2]: row["n_rows"] for row in
             quarantine_bad_rows(spark, data_dir(folder)).collect()}
    assert found == dict(reasons_by_hand(folder))


def test_all_reasons_together_are_the_input(spark, tmp_path):
    t = load_inputs(spark, data_dir("odd"))
    split = quality.quarantine_split(t.student_info, t.student_registration, t.student_assessment,
                                     t.assessments, t.student_vle, t.vle)
    write_quarantine(split, str(tmp_path))
    for name in split:
        stored = spark.read.parquet(f"{tmp_path}/{name}").drop("reason")
        assert stored.exceptAll(t.table(name)).count() == 0
        assert stored.count() == t.table(name).count()


def test_clicks_are_shuffled_once(spark, tmp_path):
    enrolment = "code_module string, code_presentation string, id_student bigint"
    known = spark.createDataFrame([("A", "1", 1)], enrolment)
    spark.createDataFrame([("A", "1", 1, 10, 0, 3)] * 2, enrolment + ", id_site bigint, date bigint"
                          ", sum_click bigint").write.parquet(f"{tmp_path}/student_vle.parquet")
    assessments = spark.createDataFrame([(7, "A", "1")], "id_assessment bigint, code_module string,"
                                        " code_presentation string")
    submissions = spark.createDataFrame([(7, 1, 0)], "id_assessment bigint, id_student bigint, "
                                        "is_banked int")
    clicks = quality.quarantine_split(
        known, known, submissions, assessments, load_inputs(spark, str(tmp_path)).student_vle,
        spark.createDataFrame([(10,)], "id_site bigint"))["student_vle"]
    assert sorted(row.reason for row in clicks.collect()) == ["clean", "repeated_row"]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = clicks.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len([line for line in plan.splitlines()
                if "+- Exchange hashpartitioning" in line and "sum_click" in line]) == 1
