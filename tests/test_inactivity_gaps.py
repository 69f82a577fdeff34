"""The batch inactivity rule on constructed edge cases, against a brute-force scan of days."""

from __future__ import annotations

from cohortscope.operators.engagement import inactivity_gap_alerts
from cohortscope.schemas import INPUT_SCHEMAS


def _info(student):
    return ("AAA", "2013J", student, "M", "North", None, None, None, 0, 30, "N", "Pass")


def brute_alerts(days_by_student, roster, gap=14, cutoff=30):
    out = set()
    for s in roster:
        active = {d for d in days_by_student.get(s, []) if 0 <= d <= cutoff}
        run_start = None
        for d in range(cutoff + 2):
            idle = d <= cutoff and d not in active
            if idle and run_start is None:
                run_start = d
            if not idle and run_start is not None:
                if d - run_start >= gap:
                    out.add((s, run_start, run_start + gap - 1,
                             run_start - 1 if run_start > 0 else None))
                run_start = None
    return out


DAYS = {
    1: [0, 15],              # idle 1..14 (exactly 14 days) and 16..30: two alerts
    2: [0, 14],              # idle 1..13 (13 days): none; idle 15..30: one alert
    3: [30],                 # idle 0..29: one alert on day 13
    4: [-10, -1, 31, 200],   # no click inside the window: idle 0..30, one alert
    5: [5, 5, 5, 20],        # repeated rows of day 5; idle 6..19 (14 days) alerts
    6: [0, 16, 31],          # idle 1..15 and 17..30 (14 days): two alerts
    7: [],                   # never active
    8: [3],                  # zero-click row still counts as activity (sum_click 0 below)
    99: [1],                 # clicks of an enrolment missing from the roster: no alert
}


def test_gap_rule_matches_brute_force(spark):
    roster = [1, 2, 3, 4, 5, 6, 7, 8]
    info = spark.createDataFrame([_info(s) for s in roster] + [_info(1)],
                                 INPUT_SCHEMAS["student_info"])
    clicks = [("AAA", "2013J", s, 10, d, 0 if s == 8 else 2)
              for s, days in DAYS.items() for d in days]
    vle = spark.createDataFrame(clicks, INPUT_SCHEMAS["student_vle"])
    got = {(r.id_student, r.gap_start, r.alert_day, r.last_active_day)
           for r in inactivity_gap_alerts(info, vle).collect()}
    assert got == brute_alerts(DAYS, roster)
    assert (1, 1, 14, 0) in got and {r for r in got if r[0] == 2} == {(2, 15, 28, 14)}
    assert {r for r in got if r[0] == 6} == {(6, 1, 14, 0), (6, 17, 30, 16)}
