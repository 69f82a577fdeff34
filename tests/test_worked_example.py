"""The hand-worked course run: every product against values worked out by hand."""

from __future__ import annotations

import pytest

from cohortscope.plans import products
from tests.example_tables import WORKED, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("worked")), WORKED)


def by_student(df, *cols):
    return {r["id_student"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_base_students(spark, folder):
    got = by_student(products.base_students(spark, folder),
                     "imd_rank", "did_not_complete", "early_withdrawal", "imd_band",
                     "final_result", "date_unregistration")
    assert got == {1: (2, 0, 0, "10-20%", "Pass", -999),
                   2: (10, 1, 1, "90-100%", "Withdrawn", 30),
                   3: (None, 0, 0, None, "Distinction", -999),
                   4: (6, 0, 0, "50-60%", "Unknown", -1)}


def test_early_vle_features(spark, folder):
    got = by_student(products.early_vle_features(spark, folder), "early_total_clicks",
                     "early_active_days", "early_resources_accessed")
    assert got == {1: (100, 3, 2), 2: (25, 1, 2), 4: (0, 1, 1)}


def test_early_assess_features(spark, folder):
    got = by_student(products.early_assess_features(spark, folder), "early_avg_score",
                     "early_assessments_submitted", "early_fails", "early_avg_days_late")
    assert got == {1: (80.0, 2, 0, 1.5), 2: (39.0, 1, 1, 10.0)}


def test_assessment_summary(spark, folder):
    got = by_student(products.assessment_summary(spark, folder),
                     "total_assessments_submitted", "overall_avg_score",
                     "overall_avg_days_late", "total_failed_assessments", "weighted_avg_score")
    assert got[1][:4] == (3, 70.0, 1.5, 0)
    assert got[1][4] == pytest.approx(6800 / 111)
    assert got[2] == (1, 39.0, 10.0, 1, 39.0)
    assert got[4] == (1, 40.0, None, 0, 40.0)
    assert 3 not in got


def test_student_risk(spark, folder):
    got = by_student(products.student_risk(spark, folder), "risk_vle", "risk_assess",
                     "risk_timeliness", "risk_repeat", "risk_imd", "risk_reg",
                     "risk_score_total", "risk_tier")
    assert got == {
        1: (0.0, 0.0, 0.0, 0.0, 10.0, 0.0, 10.0, "Low"),
        2: (26.25, 25.0, 15.0, 10.0, 0.0, 4.0, 80.2, "Medium"),
        3: (35.0, 25.0, 15.0, 0.0, 5.0, 4.0, 84.0, "High"),
        4: (35.0, 25.0, 15.0, 0.0, 5.0, 5.0, 85.0, "High"),
    }


def test_risk_keeps_missing_features(spark, folder):
    row = products.student_risk(spark, folder).where("id_student = 3").first()
    assert row["imd_rank"] is None and row["early_avg_score"] is None
    assert row["date_registration"] is None and row["has_imd_info"] == 0


def test_thresholds(spark, folder):
    row = products.risk_thresholds(spark, folder).first()
    assert row["n_scores"] == 4
    assert row["p33"] == pytest.approx(79.498)
    assert row["p66"] == pytest.approx(83.924)


def test_funnel_summary(spark, folder):
    row = products.funnel_summary(spark, folder).first().asDict()
    assert (row["n_registered"], row["n_active"], row["n_submitted"], row["n_passed"]) == (
        4, 3, 3, 1)
    assert (row["drop_before_active"], row["drop_before_submitted"],
            row["drop_before_pass"]) == (1, 0, 2)
    assert (row["pct_active"], row["pct_submitted_of_active"],
            row["pct_passed_of_submitted"], row["overall_pass_rate"]) == (75.0, 100.0, 33.33,
                                                                          25.0)


def test_cohort_trends(spark, folder):
    got = {(r["week_number"], r["final_result"]): (r["active_students"], r["total_clicks"],
                                                    r["avg_clicks_per_student"])
           for r in products.cohort_trends(spark, folder).collect()}
    assert got == {(0, "Pass"): (1, 30, 15.0), (5, "Pass"): (1, 70, 70.0),
                   (1, "Withdrawn"): (1, 25, 12.5), (5, "Distinction"): (1, 9, 9.0)}


def test_funnel_violations_zero(spark, folder):
    assert products.funnel_violations(spark, folder).first()["violations"] == 0
