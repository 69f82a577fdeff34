"""Standing, survival, turning points and active students by loops over plain rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cohortscope.operators import timelines as operators
from cohortscope.plans import timelines
from tests.conftest import data_dir
from tests.test_cleaned_tables import band, key, rows

FOLDERS = ["sf0.001", "odd"]


def distinct(folder: str, table: str) -> list[dict]:
    return [dict(row) for row in {tuple(row.items()) for row in rows(folder, table)}]


def week(day: int) -> int:
    return int((day + 6) / 7)


@pytest.mark.parametrize("folder", FOLDERS)
def test_standing_at_deadline(spark, folder):
    tasks = {row["id_assessment"]: row for row in rows(folder, "assessments")}
    clicks, submitted = defaultdict(list), defaultdict(list)
    for row in rows(folder, "student_vle"):
        clicks[key(row)].append((row["date"], row["sum_click"]))
    for row in distinct(folder, "student_assessment"):
        if row["is_banked"] == 0 and row["id_assessment"] in tasks:
            submitted[key(tasks[row["id_assessment"]] | row)].append(
                (row["date_submitted"], row["id_assessment"], row["score"]))
    left = {key(row): row["date_unregistration"] for row in rows(folder, "student_registration")}
    want = {}
    for who in {key(row) for row in rows(folder, "student_info")}:
        for number, task in tasks.items():
            day = task["date"]
            if day is None or (task["code_module"], task["code_presentation"]) != who[:2]:
                continue
            seen = [x for x in clicks[who] if x[0] <= day]
            done = sorted(x[:2] + (x[2],) for x in submitted[who] if x[0] <= day)
            scores = [score for *_, score in done if score is not None]
            want[*who, number] = (
                day, int(left.get(who) is not None and left[who] <= day),
                max((x[0] for x in seen), default=None), sum(x[1] for x in seen),
                int(number in [x[1] for x in done]), len(done), scores[-1] if scores else None)
    found = timelines.standing_at_deadline(spark, data_dir(folder)).collect()
    assert len(found) == len(want)
    assert {tuple(row)[:4]: tuple(row)[4:] for row in found} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_withdrawal_survival(spark, folder):
    length = {(r["code_module"], r["code_presentation"]): r["module_presentation_length"]
              for r in rows(folder, "courses")}
    registered = {key(r): (r["date_registration"], r["date_unregistration"])
                  for r in rows(folder, "student_registration")}
    groups = defaultdict(list)
    for who, row in {key(r): r for r in rows(folder, "student_info")}.items():
        if who in registered and who[:2] in length:
            start, left = registered[who]
            end = length[who[:2]] if left is None else min(left, length[who[:2]])
            if max(start or 0, 0) <= end:
                for name in operators.SURVIVAL_ATTRIBUTES:
                    value = band(row[name]) if name == "imd_band" else row[name]
                    groups[name, value].append((max(start or 0, 0), end, left == end))
    want = {}
    for group, spans in groups.items():
        enrolled = 1.0
        for day in range(max(end for _, end, _ in spans) + 1):
            risk = sum(start <= day <= end for start, end, _ in spans)
            leaves = sum(left and end == day for _, end, left in spans)
            enrolled *= 1 - leaves / risk if risk else 1
            inside = [d for d in range(max(0, day - 7), day + 1) if week(d) == week(day)]
            n_risk = sum(start <= day and end >= inside[0] for start, end, _ in spans)
            n_left = sum(left and inside[0] <= end <= day for _, end, left in spans)
            want[*group, week(day)] = pytest.approx((n_risk, n_left, enrolled))
    found = timelines.withdrawal_survival(spark, data_dir(folder)).collect()
    assert {tuple(row)[:3]: tuple(row)[3:] for row in found} == want


def test_best_cuts_of_all_ways():
    rng = np.random.default_rng(5)
    series = np.concatenate([rng.integers(0, 8, (60, 8)),
                             np.repeat(rng.integers(0, 8, (60, 4)), 2, 1),
                             rng.integers(0, 2, (20, 8)) * 7]).astype(float)
    for row, found in zip(series, operators.best_cuts(series)):
        ways = []
        for n_cuts in range(len(row)):
            for cuts in combinations(range(1, len(row)), n_cuts):
                runs = np.split(row, cuts)
                cost = sum(((run - run.mean())**2).sum() for run in runs) + 10 * n_cuts
                ways.append((round(cost, 7), n_cuts, cuts))
        assert tuple(np.flatnonzero(found)) == min(ways)[2]


@pytest.mark.parametrize("folder", FOLDERS)
def test_engagement_change_points(spark, folder):
    weeks = {(r["code_module"], r["code_presentation"]): r["module_presentation_length"] // 7
             for r in rows(folder, "courses")}
    days = defaultdict(set)
    for row in rows(folder, "student_vle"):
        days[key(row)].add(row["date"])
    want = {}
    for who in {key(row) for row in rows(folder, "student_info")}:
        if who[:2] in weeks:
            counts = Counter(week(day) for day in days[who] if day > 0)
            series = np.array([counts[i] for i in range(1, weeks[who[:2]] + 1)], float)
            cuts = np.flatnonzero(operators.best_cuts(series[None])[0])
            levels = [run.mean() for run in np.split(series, cuts)]
            for cut, before, after in zip(cuts, levels, levels[1:]):
                want[*who, cut + 1] = pytest.approx((before, after))
    found = timelines.engagement_change_points(spark, data_dir(folder)).collect()
    assert len(found) > 0 and {tuple(row)[:4]: tuple(row)[4:] for row in found} == want


def test_active_students_in_range(spark, tmp_path):
    folder = "sf0.01"
    active = defaultdict(lambda: defaultdict(set))
    for row in rows(folder, "student_vle"):
        active[row["code_module"], row["code_presentation"]][week(row["date"])].add(
            row["id_student"])
    want = {(*cohort, a, b): len(set().union(*(own[w] for w in own if a <= w <= b)))
            for cohort, own in active.items() for a in own for b in own if a <= b}
    found = {tuple(row)[:4]: row.approx_active_students for row in
             timelines.active_students_in_range(spark, data_dir(folder)).collect()}
    assert found.keys() == want.keys()
    errors = sorted(abs(found[name] / want[name] - 1) for name in want)
    assert errors[-1] <= 0.1 and errors[int(0.95 * len(errors))] <= 0.05

    log = spark.read.parquet(f"{data_dir(folder)}/student_vle.parquet")
    for batch in (0, 1, 1):  # the second batch comes twice
        stored = timelines.add_clicks(spark, str(tmp_path / "weeks"),
                                      log.where(f"id_site % 2 = {batch}"), f"batch{batch}")
    again = {tuple(row)[:4]: row.approx_active_students
             for row in operators.active_students_in_range(stored).collect()}
    assert again == pytest.approx(found, rel=0.02)


def test_active_days_are_combined_without_sorting_rows(spark):
    found = timelines.engagement_change_points(spark, data_dir("sf0.001"))
    assert "ObjectHashAggregate" not in found._jdf.queryExecution().executedPlan().toString()
