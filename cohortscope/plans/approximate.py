"""Approximate and sampled queries over a folder of inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.operators import approximate
from cohortscope.sources.tables import load_inputs


def approx_weekly_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active students per cohort and week."""
    return approximate.approx_weekly_active_students(load_inputs(spark, data_dir).student_vle)


def approx_click_quantiles_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of early clicks per cohort."""
    return approximate.approx_click_quantiles_by_cohort(
        load_inputs(spark, data_dir).student_vle)


def heavy_hitter_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources holding at least one percent of their cohort's clicks."""
    return approximate.heavy_hitter_resources(load_inputs(spark, data_dir).student_vle)


def stratified_enrolment_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible ten-percent sample of enrolments per cohort."""
    return approximate.stratified_sample(load_inputs(spark, data_dir).student_info)
