"""Jobs that hand results on: scores of a running course, and an extract for researchers."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.operators import features, release, scoring
from cohortscope.plans.products import (build_base_students, build_early_assess_features,
                                        build_early_vle_features)
from cohortscope.session import checkpoint_dir, fresh_dir
from cohortscope.sources.tables import load_inputs


def score_new_presentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the newest presentation with scales and tier cut points learned from all earlier
    ones. What is learned is stored first, and the new rows are scored from the stored values."""
    checkpoint_dir(spark)
    t = load_inputs(spark, data_dir)
    rows = features.assemble_features(build_base_students(t), build_early_vle_features(t),
                                      build_early_assess_features(t)).checkpoint()
    newest = rows.agg(F.max("code_presentation")).scalar()
    target = fresh_dir(spark, "risk_scales")
    scales, cuts = scoring.learn_scales(rows.where(F.col("code_presentation") < newest))
    scales.write.parquet(f"{target}/scales")
    cuts.write.parquet(f"{target}/cuts")
    return scoring.score_with(rows.where(F.col("code_presentation") == newest),
                              spark.read.parquet(f"{target}/scales"),
                              spark.read.parquet(f"{target}/cuts"))


def research_release(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Write the extract for researchers, check what was written, and return it.

    Without a ``secret`` a new one is drawn and kept nowhere, so nobody can trace the ids.
    """
    t = load_inputs(spark, data_dir)
    target = fresh_dir(spark, "research_release")
    release.research_release(t.student_info, t.student_vle,
                             secret or secrets.token_hex(32)).write.parquet(target)
    written = spark.read.parquet(target)
    if not release.small_groups(written).isEmpty():
        raise RuntimeError(f"the release in {target} has groups that are too small to share")
    return written
