"""Properties of the products and approximations on the sample tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortscope.config import ENROLMENT
from cohortscope.operators import engagement as operators
from cohortscope.plans import approximate, engagement, products
from tests.conftest import data_dir


def test_funnel_never_rises_and_drops_add_up(spark):
    rows = products.funnel_summary(spark, data_dir("odd")).collect()
    for r in rows:
        assert r.n_registered >= r.n_active >= r.n_submitted >= r.n_passed
        assert (r.drop_before_active + r.drop_before_submitted + r.drop_before_pass
                == r.n_registered - r.n_passed)


def test_components_within_points_and_one_row_per_base_row(spark):
    folder = data_dir("odd")
    risk = products.student_risk(spark, folder)
    assert risk.count() == products.base_students(spark, folder).count()
    bounds = {"risk_vle": 35, "risk_assess": 25, "risk_timeliness": 15, "risk_repeat": 10,
              "risk_imd": 10, "risk_reg": 5, "risk_score_total": 100}
    for col, top in bounds.items():
        lo, hi = risk.agg(F.min(col), F.max(col)).first()
        assert 0 <= lo and hi <= top


def test_result_independent_of_partitioning(spark):
    folder = data_dir("odd")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = products.cohort_trends(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = products.cohort_trends(spark, folder).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_approx_active_students_within_bounds(spark):
    folder = data_dir("sf0.01")
    approx = approximate.approx_weekly_active_students(spark, folder)
    exact = engagement.student_weekly_clicks(spark, folder).groupBy(
        "code_module", "code_presentation", "week_number").agg(F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, ["code_module", "code_presentation", "week_number"]).collect()
    errs = [abs(r.approx_active_students - r.n) / r.n for r in rows]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_click_quantiles_rank_bound(spark):
    folder = data_dir("sf0.01")
    est = {(r.code_module, r.code_presentation): r for r in
           approximate.approx_click_quantiles_by_cohort(spark, folder).collect()}
    x = products.early_vle_features(spark, folder)
    for (m, p), r in est.items():
        vals = sorted(v[0] for v in x.where((F.col("code_module") == m)
                                           & (F.col("code_presentation") == p))
                      .select("early_total_clicks").collect())
        n = len(vals)
        assert n == r.n_enrolments
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            rank = sum(1 for y in vals if y <= v)
            assert abs(rank - q * n) <= max(0.01 * n, 1) + 1


def test_heavy_hitters_exact_shares(spark):
    folder = data_dir("sf0.01")
    out = approximate.heavy_hitter_resources(spark, folder)
    for r in out.collect():
        assert r.est_clicks >= 0.01 * r.cohort_clicks


def test_sample_size_and_determinism(spark):
    folder = data_dir("sf0.1")
    a = approximate.stratified_enrolment_sample(spark, folder)
    b = approximate.stratified_enrolment_sample(spark, folder)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sizes = {(r[0], r[1]): r[2] for r in spark.read.parquet(f"{folder}/student_info.parquet")
             .select(*ENROLMENT).distinct().groupBy("code_module", "code_presentation")
             .count().collect()}
    got = {(r[0], r[1]): r[2] for r in a.groupBy("code_module", "code_presentation")
           .count().collect()}
    for key, n in sizes.items():
        assert abs(got.get(key, 0) - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1
    assert a.count() == a.distinct().count()


def test_plans_have_no_python_udf(spark):
    folder = data_dir("sf0.001")
    for fn in (products.student_risk, products.funnel_summary, products.cohort_trends,
               engagement.engagement_streaks, engagement.inactivity_gap_alerts,
               engagement.cohort_retention_curve, engagement.student_week_vector):
        plan = fn(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
        assert "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    df = products.early_vle_features(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), LessThanOrEqual(date,30)]" in plan
    trends = products.cohort_trends(spark, data_dir("sf0.001"))
    plan = trends._jdf.queryExecution().executedPlan().toString()
    assert ("ReadSchema: struct<code_module:string,code_presentation:string,id_student:bigint,"
            "final_result:string>") in plan


def test_retention_never_rises_and_bounds_activity(spark):
    rows = engagement.cohort_retention_curve(spark, data_dir("odd")).collect()
    by_cohort = {}
    for r in rows:
        assert r.n_active <= r.n_retained <= r.n_enrolments
        by_cohort.setdefault((r.code_module, r.code_presentation), []).append(r)
    for series in by_cohort.values():
        series.sort(key=lambda r: r.week_number)
        assert [r.week_number for r in series] == list(range(0, 40))
        assert all(a.n_retained >= b.n_retained for a, b in zip(series, series[1:]))

def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_active_weeks_beyond_one_mask(spark):
    info = spark.createDataFrame([(1, "A", "J"), (2, "A", "J")], ENROLMENT)
    clicks = spark.createDataFrame([(1, "A", "J", day) for day in (-14, 0, 434, 441, 490)],
                                   [*ENROLMENT, "date"])
    curve = operators.cohort_retention_curve(info, clicks, -2, 69)
    assert "ObjectHashAggregate" not in plan(curve)  # it sorts a task's rows if keys are many
    assert {r.week_number: r.n_active for r in curve.collect()} == {
        week: int(week in (-1, 0, 62, 63)) for week in range(-2, 70)}
