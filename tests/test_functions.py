"""Column functions and scoring edge cases on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortscope.config import RiskComponent
from cohortscope.functions import labels, numeric
from cohortscope.operators import funnel, scoring


def one_col(spark, values, type_="bigint"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_week_number_truncates(spark):
    days = [-20, -19, -13, -12, -7, 0, 1, 7, 8]
    got = [r[0] for r in one_col(spark, days).select(numeric.week_number("x")).collect()]
    assert got == [-2, -1, -1, 0, 0, 0, 1, 1, 2]


def test_round_half_even_on_doubles(spark):
    df = one_col(spark, [0.125, 0.545, 1.015, 80.25], "double")
    got = [r[0] for r in df.select(numeric.round_half_even("x", 2)).collect()]
    assert got == [0.12, 0.55, 1.01, 80.25]


def test_percent_half_up_and_zero_divisor(spark):
    df = spark.createDataFrame([(32, 1), (1, 0), (0, 0), (383, 377), (8, 1)], "d bigint, n bigint")
    got = [r[0] for r in df.select(numeric.percent("n", "d")).collect()]
    assert got == [3.13, 0.0, None, 98.43, 12.5]


def test_labels(spark):
    df = spark.createDataFrame(
        [(" 20-30 ", "Pass", "0-35", "HE Qualification"), ("?", "pass", "55<=", "Other"),
         (None, None, None, None), ("90-100%", "Withdrawn ", "35-55 ", "No Formal quals")],
        "b string, r string, a string, e string")
    out = df.select(labels.normalize_band("b").alias("b"), labels.canonical_outcome("r"),
                    labels.age_rank("a"), labels.education_rank("e"))
    out = out.withColumn("rank", labels.imd_rank("b")).collect()
    assert [tuple(r) for r in out] == [
        ("20-30%", "Pass", 1, 4, 3), ("?", "Unknown", 3, None, None),
        (None, "Unknown", None, None, None), ("90-100%", "Unknown", None, 1, 10)]


def test_unknown_fill_strategy_rejected():
    with pytest.raises(ValueError):
        scoring.check_fill("mean")


def _scored(spark, rows, comps):
    df = spark.createDataFrame(rows, "x double, has_early_assessment int")
    stats = scoring.as_struct(scoring.scaling_table(df, comps))
    return [r[0] for r in df.select(scoring.scaled_component(comps[0], stats)).collect()]


def test_constant_column_gives_half_points(spark):
    comp = RiskComponent("risk_vle", "x", 35.0, True, "zero")
    assert _scored(spark, [(5.0, 1), (5.0, 1)], (comp,)) == [17.5, 17.5]


def test_all_missing_column_gives_null(spark):
    comp = RiskComponent("risk_imd", "x", 10.0, True, "median")
    assert _scored(spark, [(None, 1), (None, 1)], (comp,)) == [None, None]


def test_median_fill_and_direction(spark):
    comp = RiskComponent("risk_reg", "x", 5.0, False, "median")
    assert _scored(spark, [(0.0, 1), (None, 1), (10.0, 1), (4.0, 1)], (comp,)) == [
        0.0, 2.0, 5.0, 2.0]


def test_equal_totals_all_low(spark):
    df = spark.createDataFrame([(50.0,), (50.0,), (50.0,)], "risk_score_total double")
    assert {r[0] for r in scoring.assign_tiers(df).select("risk_tier").collect()} == {"Low"}


def test_weighted_score_zero_weights_and_null_scores(spark):
    from cohortscope.operators.features import weighted_score

    df = spark.createDataFrame([(1, 50.0, 0.0), (1, 70.0, 0.0), (2, None, 5.0), (3, 80.0, None),
                                (3, None, 1.0)], "k int, score double, weight double")
    got = {r[0]: r[1] for r in df.groupBy("k").agg(weighted_score()).collect()}
    assert got == {1: None, 2: None, 3: 40.0}


def test_funnel_violations_counts_rising_stage(spark):
    df = spark.createDataFrame([(5, 6, 7, 1), (5, 4, 3, 2)],
                               "n_registered long, n_active long, n_submitted long, n_passed long")
    assert funnel.funnel_violations(df).first()["violations"] == 1


def test_duplicate_registration_counted_twice(spark, tmp_path):
    from tests.example_tables import WORKED, write_tables
    from cohortscope.plans import products

    tables = dict(WORKED)
    tables["student_registration"] = WORKED["student_registration"] + [
        WORKED["student_registration"][0]]
    folder = write_tables(str(tmp_path / "dup"), tables)
    row = products.funnel_summary(spark, folder).first()
    assert (row["n_registered"], row["n_active"], row["n_passed"]) == (5, 4, 2)


def test_orphans_drop_from_joins(spark, tmp_path):
    from tests.example_tables import WORKED, write_tables
    from cohortscope.plans import products

    tables = dict(WORKED)
    tables["student_assessment"] = WORKED["student_assessment"] + [(99, 1, 3, 0, 10.0)]
    tables["student_vle"] = WORKED["student_vle"] + [("AAA", "2013J", 77, 100, 3, 5)]
    folder = write_tables(str(tmp_path / "orph"), tables)
    assert products.assessment_summary(spark, folder).count() == 3
    trends = products.cohort_trends(spark, folder)
    assert trends.agg(F.sum("total_clicks")).first()[0] == 134
