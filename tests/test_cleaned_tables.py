"""Cleaned enrolments, stage flags and the label audit against loops over the plain rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pytest

from cohortscope.plans import outcomes, products
from tests.conftest import data_dir

TENS = [f"{i * 10}-{i * 10 + 10}%" for i in range(10)]
AGES = ["0-35", "35-55", "55<="]
STUDIES = ["No Formal quals", "Lower Than A Level", "A Level or Equivalent", "HE Qualification",
           "Post Graduate Qualification"]


def place(value, levels):
    return levels.index(value) + 1 if value in levels else None


def band(raw):
    text = raw.strip(" ") if raw is not None else None
    return f"{text}%" if f"{text}%" in TENS else text


def outcome(raw):
    return raw if raw in ("Pass", "Fail", "Withdrawn", "Distinction") else "Unknown"


def rows(folder: str, table: str) -> list[dict]:
    result = duckdb.sql(f"SELECT * FROM '{data_dir(folder)}/{table}.parquet'")
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def key(row: dict) -> tuple:
    return row["code_module"], row["code_presentation"], row["id_student"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_base_students(spark, folder):
    registered = defaultdict(list)
    for row in rows(folder, "student_registration"):
        registered[key(row)].append((row["date_registration"], row["date_unregistration"]))
    want = Counter()
    for row in rows(folder, "student_info"):
        result = outcome(row["final_result"])
        for start, end in registered.get(key(row), [(None, None)]):
            want[*key(row), row["gender"], row["region"], row["highest_education"],
                 row["age_band"], row["num_of_prev_attempts"], row["studied_credits"],
                 row["disability"], band(row["imd_band"]), result,
                 place(band(row["imd_band"]), TENS), place(row["age_band"], AGES),
                 place(row["highest_education"], STUDIES),
                 int((row["num_of_prev_attempts"] or 0) > 0), int(result in ("Withdrawn", "Fail")),
                 start, -999 if end is None else end,
                 int(end is not None and 0 <= end <= 30)] += 1
    found = products.base_students(spark, data_dir(folder)).collect()
    assert Counter(map(tuple, found)) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stage_flags(spark, folder):
    active = {key(row) for row in rows(folder, "student_vle") if row["date"] <= 30}
    cohort = {row["id_assessment"]: (row["code_module"], row["code_presentation"])
              for row in rows(folder, "assessments")}
    submitted = {(*cohort[row["id_assessment"]], row["id_student"])
                 for row in rows(folder, "student_assessment")
                 if row["id_assessment"] in cohort and row["is_banked"] == 0
                 and row["date_submitted"] <= 30}
    passed = Counter(key(row) for row in rows(folder, "student_info")
                     if row["final_result"] in ("Pass", "Distinction"))
    want = Counter()
    for row in rows(folder, "student_registration"):
        who = key(row)
        flags = [1, who in active, who in active and who in submitted]
        flags.append(flags[-1] and who in passed)
        want[*who, *map(int, flags)] += max(passed[who], 1)
    found = products.funnel_stage_flags(spark, data_dir(folder)).collect()
    assert Counter(map(tuple, found)) == want


def mean(values: list) -> float | None:
    known = [value for value in values if value is not None]
    return sum(known) / len(known) if known else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coursework_results(spark, folder):
    tasks = {row["id_assessment"]: row for row in rows(folder, "assessments")}
    whole, early = defaultdict(list), defaultdict(list)
    for row in rows(folder, "student_assessment"):
        task = tasks.get(row["id_assessment"])
        if task and row["is_banked"] == 0:
            who = key(task | row)
            late = None if task["date"] is None else row["date_submitted"] - task["date"]
            weight = 1 if task["weight"] is None else task["weight"]
            whole[who].append((row["score"], late, weight))
            if task["assessment_type"] in ("TMA", "CMA") and row["date_submitted"] <= 30:
                early[who].append((row["score"], late))

    def results(own: list[tuple]) -> dict:
        scores = [submission[0] for submission in own]
        return {"submitted": len(own), "score": mean(scores), "late": mean([x[1] for x in own]),
                "fails": sum(score is not None and score < 40 for score in scores)}

    found = {key(row.asDict()): {
        "submitted": row.early_assessments_submitted, "score": row.early_avg_score,
        "late": row.early_avg_days_late, "fails": row.early_fails}
        for row in products.early_assess_features(spark, data_dir(folder)).collect()
        if row.has_early_assessment == 1}
    assert found == {who: pytest.approx(results(own)) for who, own in early.items()}

    found = {key(row.asDict()): {
        "submitted": row.total_assessments_submitted, "score": row.overall_avg_score,
        "late": row.overall_avg_days_late, "fails": row.total_failed_assessments,
        "weighted": row.weighted_avg_score}
        for row in products.assessment_summary(spark, data_dir(folder)).collect()}
    want = {}
    for who, own in whole.items():
        weights = sum(weight for *_, weight in own)
        marked = [score * weight for score, _, weight in own if score is not None]
        want[who] = results(own) | {
            "weighted": sum(marked) / weights if marked and weights else None}
    assert found == {who: pytest.approx(own) for who, own in want.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_label_audit(spark, folder):
    want = Counter()
    for row in rows(folder, "student_info"):
        for name, clean, levels in (("imd_band", band, TENS), ("age_band", str, AGES),
                                    ("highest_education", str, STUDIES),
                                    ("final_result", outcome, [])):
            raw = row[name]
            value = clean(raw) if raw is not None or clean is outcome else None
            want[name, raw, value, place(value, levels)] += 1
    found = outcomes.label_vocabulary_audit(spark, data_dir(folder)).collect()
    assert {tuple(row)[:4]: row["n_rows"] for row in found} == dict(want)
