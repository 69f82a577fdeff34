"""Drift, backtests, effects, paths and suggestions by loops over plain rows."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from cohortscope.operators import effects, presentations, resources
from cohortscope.plans import comparisons, products
from tests.conftest import data_dir
from tests.test_cleaned_tables import key, rows
from tests.test_models import brute_auc

FOLDERS = ["sf0.001", "odd"]


def scored(spark, folder: str) -> list[dict]:
    return [row.asDict() for row in products.student_risk(spark, data_dir(folder)).distinct()
            .collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_early_feature_drift(spark, folder):
    risk = scored(spark, folder)
    names = sorted({row["code_presentation"] for row in risk})
    want = {}
    for name in names[1:]:
        for feature in ("early_total_clicks", "early_avg_score", "early_avg_days_late",
                        "is_repeat_attempt", "imd_rank", "date_registration"):
            sides = [[row[feature] for row in risk if row["code_presentation"] == name],
                     [row[feature] for row in risk if row["code_presentation"] < name]]
            new, past = ([x for x in side if x is not None] for side in sides)
            apart = None
            if new and past:
                apart = max(abs(sum(a <= x for a in new) / len(new)
                                - sum(a <= x for a in past) / len(past)) for x in new + past)
            want[name, feature] = (len(new), len(past), 1 - len(new) / len(sides[0]),
                                   1 - len(past) / len(sides[1]), apart)
    found = {tuple(row)[:2]: tuple(row)[2:]
             for row in comparisons.early_feature_drift(spark, data_dir(folder)).collect()}
    assert found.keys() == want.keys()
    for which, values in want.items():
        assert found[which] == pytest.approx(values, abs=1e-12), which


def test_backtest_learns_from_earlier_presentations_alone(spark):
    risk = products.student_risk(spark, data_dir("sf0.01")).distinct().checkpoint()
    plain = [row.asDict() for row in risk.collect()]
    found = presentations.dropout_model_backtest(risk).collect()
    names = sorted({row["code_presentation"] for row in plain})
    assert [row["code_presentation"] for row in found] == names[1:]
    for row in found:
        own = [x for x in plain if x["code_presentation"] == row["code_presentation"]]
        lost = [x["did_not_complete"] for x in own]
        assert row["n_test"] == len(own)
        assert row["n_train"] == sum(x["code_presentation"] < row["code_presentation"]
                                     for x in plain)
        assert row["non_completion_rate"] == pytest.approx(np.mean(lost))
        assert row["auc_score"] == pytest.approx(
            brute_auc([x["risk_score_total"] for x in own], lost))
        assert row["auc_model"] > 0.6
    without_last = presentations.dropout_model_backtest(
        risk.where(risk["code_presentation"] < names[-1])).collect()
    for row, same in zip(found, without_last, strict=False):
        assert tuple(row) == pytest.approx(tuple(same), abs=1e-6)


def test_effect_of_early_coursework(spark):
    folder = "sf0.01"
    gone = {key(r) for r in rows(folder, "student_registration")
            if r["date_unregistration"] is not None and r["date_unregistration"] <= 30}
    risk = [r for r in scored(spark, folder) if key(r) not in gone]
    cohorts = defaultdict(set)
    for r in risk:
        cohorts[key(r)[:2]].add(r["has_early_assessment"])
    risk = [r for r in risk if len(cohorts[key(r)[:2]]) == 2]
    early = np.array([r["has_early_assessment"] for r in risk], float)
    lost = np.array([r["did_not_complete"] for r in risk], float)
    columns = [np.ones(len(risk))]
    for name in effects.BACKGROUND:
        known = [r[name] for r in risk if r[name] is not None]
        middle = np.median(known) if known else 0
        values = np.array([middle if r[name] is None else r[name] for r in risk], float)
        if values.std():
            columns.append(values / values.std(ddof=1))
    for cohort in sorted({key(r)[:2] for r in risk}):
        columns.append(np.array([key(r)[:2] == cohort for r in risk], float))
    x = np.stack(columns, 1)
    penalty = np.r_[0, np.full(x.shape[1] - 1, 0.0001)]
    weights = np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - early) / len(x) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + np.diag(penalty)
        weights -= np.linalg.lstsq(curve, slope, rcond=None)[0]
    p = 1 / (1 + np.exp(-x @ weights))
    is_early = early == 1
    [found] = comparisons.effect_of_early_coursework(spark, data_dir(folder)).collect()
    assert found[:2] == (is_early.sum(), (~is_early).sum())
    assert found[2] == pytest.approx(lost[is_early].mean() - lost[~is_early].mean())
    assert found[3] == pytest.approx(np.average(lost[is_early], weights=1 - p[is_early])
                                     - np.average(lost[~is_early], weights=p[~is_early]), abs=1e-5)


def test_effect_without_students_to_compare(spark):
    risk = products.student_risk(spark, data_dir("sf0.001"))
    registered = spark.read.parquet(data_dir("sf0.001") + "/student_registration.parquet")
    nobody = risk.where("has_early_assessment = 1")
    [found] = effects.effect_of_early_coursework(nobody, registered).collect()
    assert tuple(found) == (0, 0, None, None)


def opened_on(folder: str) -> dict:
    """Per enrolment, its first day on each resource of its cohort."""
    kinds = {(*key(r | {"id_student": 0})[:2], r["id_site"]) for r in rows(folder, "vle")}
    first = {key(r): {} for r in rows(folder, "student_info")}
    for r in rows(folder, "student_vle"):
        if key(r) in first and (*key(r)[:2], r["id_site"]) in kinds:
            own = first[key(r)]
            own[r["id_site"]] = min(own.get(r["id_site"], math.inf), r["date"])
    return first


@pytest.mark.parametrize("folder", FOLDERS)
def test_common_resource_paths(spark, folder):
    kind = {r["id_site"]: r["activity_type"] for r in rows(folder, "vle")}
    passing = {key(r): r["final_result"] in ("Pass", "Distinction")
               for r in rows(folder, "student_info")}
    sides = {True: [], False: []}
    for who, sites in opened_on(folder).items():
        first = {}
        for site, day in sites.items():
            first[kind[site]] = min(first.get(kind[site], math.inf), day)
        sides[passing[who]].append(first)

    def followers(path: tuple, side: bool) -> int:
        return sum(all(k in first for k in path)
                   and all(first[a] < first[b] for a, b in zip(path, path[1:]))
                   for first in sides[side])

    want, starts = {}, [(k,) for k in set(kind.values())]
    while starts:  # a longer path has no more followers than its beginning
        starts = [path + (k,) for path in starts for k in set(kind.values()) - set(path)]
        starts = [path for path in starts if 5 * followers(path, True) >= len(sides[True])]
        for path in starts:
            n = followers(path, True)
            want[" > ".join(path)] = (len(path), n, n / len(sides[True]),
                                      followers(path, False) / len(sides[False]))
    found = comparisons.common_resource_paths(spark, data_dir(folder)).collect()
    assert len(found) == len(want) > 0
    assert {row[0]: tuple(row)[1:] for row in found} == want


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("block_size", [7, resources.BLOCK_SIZE])
def test_resource_suggestions(spark, folder, block_size, monkeypatch):
    monkeypatch.setattr(resources, "BLOCK_SIZE", block_size)
    by_cohort = defaultdict(dict)
    for who, sites in opened_on(folder).items():
        if sites:
            by_cohort[who[:2]][who] = set(sites)
    want = {}
    for students in by_cohort.values():
        users = defaultdict(set)
        for who, sites in students.items():
            for site in sites:
                users[site].add(who)
        alike = {(a, b): len(users[a] & users[b]) / math.sqrt(len(users[a]) * len(users[b]))
                 for a, b in permutations(users, 2)}
        for who, sites in students.items():
            score = {a: sum(alike[a, b] for b in sites) for a in users if a not in sites}
            best = sorted((-round(s, 9), a) for a, s in score.items() if s > 0)[:10]
            for place, (_, site) in enumerate(best):
                want[*who, place + 1] = (site, score[site])
    found = {tuple(row)[:4]: tuple(row)[4:]
             for row in comparisons.resource_suggestions(spark, data_dir(folder)).collect()}
    assert found.keys() == want.keys()
    for which, (site, score) in want.items():
        assert found[which][0] == site and found[which][1] == pytest.approx(score), which


def test_resources_used_are_told_apart_by_two_numbers(spark):
    vle = spark.createDataFrame([("A", "1", 10), ("A", "1", 11), ("B", "1", 10)],
                                "code_module string, code_presentation string, id_site bigint")
    clicks = spark.createDataFrame(
        [("A", "1", 1, 10)] * 2 + [("B", "1", 1, 10), ("B", "1", 1, 11), (None, "1", 1, 10)],
        "code_module string, code_presentation string, id_student bigint, id_site bigint")
    used = resources._resources_used(clicks, vle)
    assert sorted(used.select("code_module", "id_student", "id_site").collect()) == [
        ("A", 1, 10), ("B", 1, 10)]
    plan = used._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "HashAggregate(keys" in line]
    assert keys and not any("code_module" in line for line in keys)
