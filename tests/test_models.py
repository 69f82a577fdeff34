"""Dropout classifier, calibrated weights, bootstrap intervals and engagement clusters, checked
against brute-force recomputations and constructed data with a known answer."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscope.config import ENROLMENT
from cohortscope.operators import modeling, resampling
from cohortscope.operators.scoring import tier_thresholds
from cohortscope.plans import modeling as model_plans
from cohortscope.plans import products
from tests.conftest import data_dir


def brute_auc(scores, labels) -> float:
    """Share of (positive, negative) pairs ranked right, ties counting one half."""
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def risk(spark):
    return products.student_risk(spark, data_dir("sf0.01")).cache()


def test_split_is_stable_and_near_fraction(spark, risk):
    keys = risk.select(*ENROLMENT).distinct()
    a = keys.withColumn("s", modeling.split_column()).collect()
    b = keys.repartition(7).withColumn("s", modeling.split_column()).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    share = sum(r.s == "test" for r in a) / len(a)
    assert 0.12 < share < 0.28


def test_classifier_scores_every_enrolment_and_auc_is_exact(spark, risk):
    out = modeling.dropout_classifier(risk).cache()
    n_keys = risk.select(*ENROLMENT).distinct().count()
    assert out.count() == n_keys == out.select(*ENROLMENT).distinct().count()
    lo, hi = out.agg(F.min("p_not_complete"), F.max("p_not_complete")).first()
    assert 0.0 <= lo <= hi <= 1.0
    test = out.where(F.col("split") == "test").collect()
    auc = brute_auc([r.p_not_complete for r in test], [r.did_not_complete for r in test])
    got = out.first().heldout_auc
    assert got == pytest.approx(auc, abs=1e-12)
    # Day-30 features carry signal: clearly better than chance on held-out enrolments.
    assert got > 0.6
    unlabelled = out.where(F.col("split") == "unlabelled")
    assert unlabelled.where(F.col("did_not_complete").isNotNull()).count() == 0


def test_classifier_uses_no_full_course_result():
    names = " ".join(modeling.feature_names())
    for leaked in ("overall", "total_assessments", "weighted", "final_result", "unregistration"):
        assert leaked not in names


def test_calibration_points_sum_to_100_and_hand_set_auc_is_exact(spark, risk):
    rows = modeling.risk_weight_calibration(risk).orderBy("position").collect()
    assert [r.component for r in rows] == ["risk_vle", "risk_assess", "risk_timeliness",
                                           "risk_repeat", "risk_imd", "risk_reg"]
    assert sum(r.calibrated_points for r in rows) == pytest.approx(100.0, abs=0.05)
    assert all(r.coefficient >= 0 for r in rows)
    frame = modeling.component_frame(risk).where(F.col("split") == "test").collect()
    auc = brute_auc([r.risk_score_total for r in frame], [r.label for r in frame])
    assert rows[0].heldout_auc_hand_set == pytest.approx(auc, abs=1e-12)
    assert rows[0].n_test == len(frame)


def test_calibration_recovers_the_only_informative_component(spark):
    # Made-up enrolments: only the click component tracks the outcome.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(4000):
        vle = float(rng.uniform(0, 35))
        y = int(rng.uniform() < 1 / (1 + np.exp(-(vle / 35 * 8 - 4))))
        rows.append((i, "AAA", "2013J", round(vle, 2), float(rng.uniform(0, 25)),
                     float(rng.uniform(0, 15)), 0.0, float(rng.uniform(0, 10)),
                     float(rng.uniform(0, 5)), 0.0, "Fail" if y else "Pass", y))
    cols = ("id_student long, code_module string, code_presentation string, risk_vle double, "
            "risk_assess double, risk_timeliness double, risk_repeat double, risk_imd double, "
            "risk_reg double, risk_score_total double, final_result string, "
            "did_not_complete int")
    df = spark.createDataFrame(rows, cols).withColumn(
        "risk_score_total", F.col("risk_vle") + F.col("risk_assess"))
    out = {r.component: r for r in modeling.risk_weight_calibration(df).collect()}
    assert out["risk_vle"].calibrated_points > 80
    assert out["risk_vle"].heldout_auc_calibrated > out["risk_vle"].heldout_auc_hand_set


@pytest.mark.parametrize("values,counts", [
    ([1.0, 2.0, 3.0, 4.0], [1, 1, 1, 1]),
    ([5.0], [7]),
    ([0.0, 10.0, 10.5, 99.9], [3, 0, 2, 1]),
    ([2.5, 7.5], [1, 1]),
])
def test_weighted_quantiles_match_expanded_multiset(spark, values, counts):
    rows = [(0, v, c) for v, c in zip(values, counts)]
    df = spark.createDataFrame(rows, "replicate int, value double, count long")
    got = resampling.weighted_quantiles(df, (0.33, 0.66)).first()
    expanded = np.repeat(values, counts)
    assert got.n_rows == len(expanded)
    assert got.q0 == pytest.approx(float(np.quantile(expanded, 0.33)), abs=1e-9)
    assert got.q1 == pytest.approx(float(np.quantile(expanded, 0.66)), abs=1e-9)


def test_replicate_counts_are_stable_and_average_to_n(spark):
    hist = spark.createDataFrame([(float(v), 50) for v in range(20)], "value double, n long")
    a = resampling.replicate_counts(hist, 100, seed=1)
    b = resampling.replicate_counts(hist.repartition(5), 100, seed=1)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    mean = a.where(F.col("replicate") >= 0).agg(F.avg("count")).first()[0]
    assert mean == pytest.approx(50.0, abs=1.0)


def test_bootstrap_estimate_is_the_exact_cut_point(spark, risk):
    out = {r.threshold: r for r in resampling.threshold_bootstrap(risk, n_replicates=50)
           .collect()}
    exact = tier_thresholds(risk).first()
    assert out["p33"].estimate == pytest.approx(exact.p33, abs=1e-9)
    assert out["p66"].estimate == pytest.approx(exact.p66, abs=1e-9)
    for r in out.values():
        assert r.n_replicates == 50
        assert r.ci_lower <= r.bootstrap_mean <= r.ci_upper
        assert r.std_error > 0


def test_clusters_recover_two_constructed_shapes(spark):
    # Made-up profiles: half click only in the first weeks, half only in the last weeks.
    rows = []
    for i in range(60):
        early = i % 2 == 0
        weeks = [0] * 43
        for w in (range(3, 8) if early else range(35, 42)):
            weeks[w] = 5 + (i * 7 + w) % 11
        rows.append((i, "AAA", "2013J", weeks, sum(weeks)))
    rows.append((999, "AAA", "2013J", [0] * 43, 0))
    vectors = spark.createDataFrame(
        rows, "id_student long, code_module string, code_presentation string, "
              "weekly_clicks array<long>, total_clicks long")
    out = {r.id_student: r for r in modeling.engagement_clusters(vectors, k=2).collect()}
    assert out[999].cluster == -1 and out[999].peak_week is None
    for i in range(60):
        assert out[i].cluster == (0 if i % 2 == 0 else 1)


def test_cluster_profiles_cover_every_enrolment(spark):
    folder = data_dir("odd")
    profiles = model_plans.engagement_cluster_profiles(spark, folder).collect()
    n = products.base_students(spark, folder).select(*ENROLMENT).distinct().count()
    assert sum(r.n_enrolments for r in profiles) == n
    assert all(len(r.mean_weekly_clicks) == 43 for r in profiles)


def test_clusters_without_any_click_are_all_unassigned(spark):
    rows = [(i, "AAA", "2013J", [0] * 43, 0) for i in range(3)]
    vectors = spark.createDataFrame(
        rows, "id_student long, code_module string, code_presentation string, "
              "weekly_clicks array<long>, total_clicks long")
    out = modeling.engagement_clusters(vectors).collect()
    assert [r.cluster for r in out] == [-1, -1, -1]


def test_bootstrap_rejects_too_few_replicates(spark, risk):
    with pytest.raises(ValueError):
        resampling.threshold_bootstrap(risk, n_replicates=1)


def test_bootstrap_is_reproducible_across_partitionings(spark, risk):
    a = sorted(map(tuple, resampling.threshold_bootstrap(risk, n_replicates=40).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, resampling.threshold_bootstrap(
            risk.repartition(5), n_replicates=40).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_model_coefficients_reproduce_the_probabilities(spark, risk):
    coefs = modeling.dropout_model_coefficients(risk).orderBy("position").collect()
    assert [r.feature for r in coefs] == [
        n.removesuffix("_value") for n in modeling.feature_names()]
    # Rebuild each probability by hand from the coefficients and the imputed features.
    frame, train, model = modeling.fit_dropout_model(risk)
    imputer = model.stages[0]
    filled = imputer.transform(frame.where(F.col("split") == "test")).limit(50).collect()
    names = model.stages[1].getInputCols()
    probs = {(r.id_student, r.code_module, r.code_presentation): r.p_not_complete
             for r in modeling.dropout_classifier(risk).collect()}
    for row in filled:
        z = coefs[0].intercept + sum(c.coefficient * row[n] for c, n in zip(coefs, names))
        key = (row.id_student, row.code_module, row.code_presentation)
        assert probs[key] == pytest.approx(1 / (1 + np.exp(-z)), abs=1e-9)
    for c in coefs:
        if c.coefficient_per_sd is not None:
            assert c.odds_ratio_per_sd == pytest.approx(np.exp(c.coefficient_per_sd))
