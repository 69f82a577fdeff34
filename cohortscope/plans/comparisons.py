"""Comparisons between students and between presentations over a folder of inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.operators import effects, presentations, resources
from cohortscope.plans.products import student_risk
from cohortscope.sources.tables import load_inputs


def early_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the inputs of the risk score lie from those of earlier presentations."""
    return presentations.early_feature_drift(student_risk(spark, data_dir))


def dropout_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a dropout model learned from earlier presentations serves each later one."""
    return presentations.dropout_model_backtest(student_risk(spark, data_dir))


def effect_of_early_coursework(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference in completion between early submitters and otherwise similar students."""
    return effects.effect_of_early_coursework(
        student_risk(spark, data_dir), load_inputs(spark, data_dir).student_registration)


def common_resource_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in which passing students first turn to the kinds of material."""
    t = load_inputs(spark, data_dir)
    return resources.common_resource_paths(t.student_info, t.vle, t.student_vle)


def resource_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unopened resources that students with similar use have opened."""
    t = load_inputs(spark, data_dir)
    return resources.resource_suggestions(t.student_info, t.vle, t.student_vle)
