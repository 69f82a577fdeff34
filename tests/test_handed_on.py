"""Fairness audit, study time, new-course scores and the research extract by loops over rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscope.operators import release as operators
from cohortscope.plans import outcomes, products, release
from tests.conftest import copy_of, data_dir
from tests.test_cleaned_tables import band, key, outcome, rows

FOLDERS = ["sf0.001", "odd"]


def share(part: int, whole: int) -> float | None:
    return part / whole if whole else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_fairness_audit(spark, folder):
    risk = {tuple(row): row for row in products.student_risk(spark, data_dir(folder)).collect()}
    found = {(r.attribute, r.value): tuple(r)[2:] for r in
             products.risk_fairness_audit(spark, data_dir(folder)).collect()}
    groups = defaultdict(list)
    for row in risk.values():
        for name in ("gender", "disability", "age_band", "region", "highest_education",
                     "imd_band"):
            groups[name, row[name]].append(row)
    assert found.keys() == groups.keys()
    for name, own in groups.items():
        left = [r for r in own if r.did_not_complete]
        stayed = [r for r in own if not r.did_not_complete]
        wins = sum((a.risk_score_total > b.risk_score_total)
                   + (a.risk_score_total == b.risk_score_total) / 2 for a in left for b in stayed)
        want = (len(own), share(sum(r.risk_tier == "High" for r in own), len(own)),
                share(len(left), len(own)),
                share(sum(r.risk_tier != "High" for r in left), len(left)),
                share(sum(r.risk_tier == "High" for r in stayed), len(stayed)),
                share(wins, len(left) * len(stayed)))
        assert found[name] == pytest.approx(want), name


def mean_ranks(values: list) -> np.ndarray:
    array = np.array(values, float)
    return np.array([(array < v).sum() + ((array == v).sum() + 1) / 2 for v in array])


@pytest.mark.parametrize("folder", FOLDERS)
def test_study_before_submission(spark, folder):
    cohort = {r["id_assessment"]: (r["code_module"], r["code_presentation"])
              for r in rows(folder, "assessments")}
    clicks = Counter()
    for row in rows(folder, "student_vle"):
        clicks[key(row), row["date"]] += row["sum_click"]
    found = {r.id_assessment: r for r in
             outcomes.study_before_submission(spark, data_dir(folder)).collect()}
    pairs = defaultdict(list)
    for row in {tuple(r.items()) for r in rows(folder, "student_assessment")}:
        row = dict(row)
        if row["is_banked"] == 0 and row["score"] is not None and row["id_assessment"] in cohort:
            who, day = (*cohort[row["id_assessment"]], row["id_student"]), row["date_submitted"]
            pairs[row["id_assessment"]].append(
                (sum(clicks[who, d] for d in range(day - 13, day + 1)), row["score"]))
    assert found.keys() == pairs.keys()
    for name, own in pairs.items():
        x, y = (mean_ranks(list(column)) for column in zip(*own))
        want = None if not x.std() or not y.std() else np.corrcoef(x, y)[0, 1]
        assert found[name].n_submissions == len(own)
        assert found[name].median_clicks == median(c for c, _ in own)
        assert found[name].rank_correlation == pytest.approx(want)


def test_new_course_scores_do_not_depend_on_each_other(spark, tmp_path):
    folder = data_dir("sf0.001")
    whole = {key(r.asDict()): r for r in release.score_new_presentation(spark, folder).collect()}
    newest = max(r["code_presentation"] for r in rows("sf0.001", "student_info"))
    assert {k for k in whole} == {key(r) for r in rows("sf0.001", "student_info")
                                  if r["code_presentation"] == newest}
    some = copy_of("sf0.001", str(tmp_path / "some"), without=("student_info",))
    info = spark.read.parquet(f"{folder}/student_info.parquet")
    info.where((F.col("code_presentation") < newest) | (F.col("id_student") % 3 == 0)
               ).write.parquet(f"{some}/student_info.parquet")
    part = {key(r.asDict()): r for r in release.score_new_presentation(spark, some).collect()}
    assert 0 < len(part) < len(whole)
    assert all(whole[k] == row for k, row in part.items())

    alone = copy_of("sf0.001", str(tmp_path / "alone"), without=("student_info",))
    info.where(F.col("code_presentation") == newest).write.parquet(f"{alone}/student_info.parquet")
    assert release.score_new_presentation(spark, alone).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_research_release(spark, folder):
    attributes = operators.PERSONAL
    clicks = Counter()
    for row in rows(folder, "student_vle"):
        clicks[key(row)] += row["sum_click"]
    waiting = [dict(r) | {"imd_band": band(dict(r)["imd_band"])} for r in
               {tuple(r.items()) for r in rows(folder, "student_info")}]
    want = Counter()
    for done in range(len(attributes) + 1):
        def shown(row):
            return (row["code_module"], row["code_presentation"],
                    *[None if i < done else row[name] for i, name in enumerate(attributes)])
        sizes = Counter(map(shown, waiting))
        for row in waiting:
            if sizes[shown(row)] >= 5:
                want[*shown(row), done, outcome(row["final_result"]), clicks[key(row)]] += 1
        waiting = [row for row in waiting if sizes[shown(row)] < 5]
    written = release.research_release(spark, data_dir(folder))
    found = written.collect()
    assert Counter(tuple(row)[1:] for row in found) == want
    assert len({row.release_id for row in found}) == len(found)
    assert "id_student" not in written.columns
